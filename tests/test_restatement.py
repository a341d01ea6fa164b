"""Check that restated totals match a full recompute over the updated reports."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from fleetlens.plans import accidents
from fleetlens.plans.accidents.restatement import restate_totals
from fleetlens.plans.accidents.sql import CLEAN, TOTALS
from fleetlens.sources.stored import SnapshotTable
from fleetlens.sources.tables import SCHEMAS, read_table
from tests import awkward
from tests.support import (
    append_input_rows,
    make_arrow_table,
    assert_same_rows,
    make_df,
    capture_task_metrics,
    published,
    sql,
    inject_failure_after,
    list_table_versions,
)

CHANGES_SCHEMA = (
    "row_id bigint, month_ending string, segment string, city string, product string, "
    "miles string, reported_accidents bigint, withdrawn boolean"
)
RECOMPUTED_TOTALS_SQL = (
    f"SELECT month_ending, city, count(*), {TOTALS} FROM {CLEAN} GROUP BY 1, 2"
)
JANUARY = date(2015, 1, 31)


def make_reports_df(spark, *cities_and_miles):
    rows = [
        (n, "1/31/15", "Segment A", f"City {city}", "Product 1", miles, 4, JANUARY)
        for n, (city, miles) in enumerate(cities_and_miles)
    ]
    return make_df(spark, SCHEMAS["accident_reports"], rows)


def test_random_changes_match_recompute_after_failure_and_rerun(
    spark, awkward_source, tmp_path, either_way
):
    rng = random.Random(0)
    reports = awkward.generate_tables()["accident_reports"]
    current_by_id = {row[0]: [*row[:-1], False] for row in reports}
    expected = []
    (tmp_path / "changes").mkdir()
    for batch_id in range(3):
        batch = []
        for row_id in rng.sample(sorted(current_by_id), 600):
            values = [*rng.choice(reports)[1:-1], rng.random() < 0.6]
            batch.append(
                (row_id, *[value if rng.random() < 0.3 else None for value in values])
            )
            current_by_id[row_id] = [
                old if new is None else new
                for old, new in zip(current_by_id[row_id], batch[-1])
            ]
        pq.write_table(
            make_arrow_table(CHANGES_SCHEMA, batch * 2),
            tmp_path / "changes" / f"{batch_id}.parquet",
        )
        active_reports = [
            (*row[:-1], JANUARY) for row in current_by_id.values() if not row[-1]
        ]
        updated_source = append_input_rows(
            tmp_path / str(batch_id), accident_reports=active_reports
        )
        expected.append(sql(updated_source, RECOMPUTED_TOTALS_SQL))

    def run_job():
        paths = {"output": str(tmp_path), "changes": str(tmp_path / "changes")}
        return accidents.accident_restatement_job(spark, awkward_source, **paths)

    with inject_failure_after(SnapshotTable, "write", times=2):
        run_job()
    assert_same_rows(spark.table("restated_totals"), expected[0])
    for _ in range(2):
        assert_same_rows(
            run_job().filter("reports > 0").drop("old_reports", "old_rate"),
            expected[-1],
        )
    assert_same_rows(published(tmp_path, "restated_totals"), expected[-1])
    assert len(list_table_versions(tmp_path, "restated_totals")) == 4


def test_handles_emptied_city_and_withdrawal_of_extreme_mileage(spark, tmp_path):
    reports_df = make_reports_df(
        spark, (1, "1,000"), (2, "1e30"), (2, "1,000,000"), (3, "2,000,000")
    )
    batches = {
        "miles": make_df(
            spark, "row_id int, miles double", [(0, 1e6), (99, 5.0), (None, 5.0)]
        ),
        "cities": make_df(
            spark, "row_id bigint, city string", [(0, "City 2"), (3, "City 2")]
        ),
        "out": make_df(spark, "row_id bigint, withdrawn boolean", [(1, True)]),
    }
    assert_same_rows(
        restate_totals(reports_df, batches, str(tmp_path)),
        [
            (JANUARY, 2, 2, 8e-24, 3, 12, 4e6, 3.0),
            (JANUARY, 3, 1, 2.0, 0, 0, 0.0, None),
        ],
    )
    restate_totals(make_reports_df(spark, (7, "4,000,000")), {}, str(tmp_path))
    assert_same_rows(spark.table("restated_totals"), [(JANUARY, 7, 1, 4, 4e6, 1.0)])


def test_fetches_reports_once_for_multiple_batches(spark, tmp_path):
    fields = "1/31/15", "Segment A", "City 1", "Product 1", "5,000", 1, JANUARY
    source = append_input_rows(
        tmp_path, accident_reports=[(n, *fields) for n in range(10_000)]
    )
    reports_df = read_table(spark, source, "accident_reports")
    restate_totals(reports_df, {}, str(tmp_path))
    batches = {
        str(n): make_df(spark, "row_id int, city string", [(n, "City 2")])
        for n in range(3)
    }
    with capture_task_metrics(spark) as metrics:
        totals_df = restate_totals(reports_df, batches, str(tmp_path))
    assert metrics["read"] < 10_100 * len(["fingerprint", "fetch"])
    assert_same_rows(totals_df.select("city", "reports"), [(1, 9_997), (2, 3)])


def test_rejects_batch_with_conflicting_updates(spark):
    batch_df = make_df(
        spark, "row_id bigint, city string", [(0, "City 2"), (0, "City 3")]
    )
    with pytest.raises(PySparkException, match="Report 0 has two values of city"):
        restate_totals(make_reports_df(spark, (1, "5,000")), {"both": batch_df})
