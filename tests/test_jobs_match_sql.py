"""Check that every job with a SQL equivalent returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlens.jobs import JOBS
from fleetlens.plans import deliveries_sql
from fleetlens.plans.accidents import sql as accidents_sql
from fleetlens.plans.trips import sql as trips_sql
from fleetlens.plans.widgets import sql as widgets_sql
from fleetlens.streaming import sql as streaming_sql
from tests.support import LARGE_SCALE_SETTINGS, assert_same_rows, temporary_conf, sql

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (trips_sql, deliveries_sql, accidents_sql, widgets_sql, streaming_sql)
    for name in JOBS
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected jobs. Small jobs mostly wait, so they run concurrently."""

    def run_job(name, tables, source):
        session = spark.newSession()
        with temporary_conf(
            session, LARGE_SCALE_SETTINGS if tables == "awkward" else {}
        ):
            return JOBS[name](session, source).toArrow()

    items = request.session.items
    selected_cases = [
        item.callspec.params for item in items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, **case, source=request.getfixturevalue(f"{case['tables']}_source")
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(request, results, name, tables):
    expected = sql(request.getfixturevalue(f"{tables}_source"), STATEMENTS[name])
    actual = results[name, tables].result()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    assert actual.num_rows > 0 or tables == "empty"
