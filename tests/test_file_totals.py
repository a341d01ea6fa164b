"""Test that accident totals update incrementally per file without rereading unchanged files."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from fleetlens.plans import accidents
from fleetlens.plans.accidents.sql import ACCIDENT_TOTALS_UPSERT
from fleetlens.sources import increments
from fleetlens.sources.sinks import create_table_as_select
from fleetlens.sources.stored import SnapshotTable
from fleetlens.sources.tables import SCHEMAS
from tests.support import (
    append_input_rows,
    make_arrow_table,
    assert_same_rows,
    make_df,
    capture_task_metrics,
    sql,
    inject_failure_after,
    list_table_versions,
)

REPORTS_SCHEMA = SCHEMAS["accident_reports"]


def make_report(row_id, city, year=2015):
    return (
        row_id,
        "1/31/15",
        "Segment A",
        f"City {city}",
        "Product 1",
        "9,000",
        2,
        date(year, 6, 1),
    )


@pytest.mark.parametrize("most_named", [10, 0], ids=["by name", "by age"])
def test_upsert_handles_added_rewritten_and_removed_files(
    spark, tmp_path, monkeypatch, most_named
):
    def run_upsert():
        return accidents.accident_totals_upsert(spark, source, str(tmp_path))

    def assert_totals_updated_incrementally():
        with capture_task_metrics(spark) as metrics:
            totals = run_upsert()
        assert metrics["read"] < 200
        assert_same_rows(totals, sql(source, ACCIDENT_TOTALS_UPSERT))

    monkeypatch.setattr(increments, "_MOST_NAMED_FILES", most_named)
    source = append_input_rows(
        tmp_path, accident_reports=[make_report(n, n % 2) for n in range(10_000)]
    )
    with inject_failure_after(SnapshotTable, "write"):
        run_upsert()

    append_input_rows(
        tmp_path, accident_reports=[make_report(-1, 1), make_report(-2, 5, 2016)]
    )
    assert_totals_updated_incrementally()
    small_file = tmp_path / "accident_reports.parquet" / "part-1.parquet"
    pq.write_table(
        make_arrow_table(REPORTS_SCHEMA, [make_report(-2, 6, 2016)]), small_file
    )
    assert_totals_updated_incrementally()
    small_file.unlink()
    for _ in range(2):
        assert_totals_updated_incrementally()
    assert len(list_table_versions(tmp_path, "accident_file_totals")) == 4


def test_upsert_handles_catalog_inserts_truncation_and_temp_views(
    spark, tmp_path, as_if_huge
):
    def get_accidents_by_city(session=spark):
        totals = accidents.accident_totals_upsert(session, "catalog:", str(tmp_path))
        return dict(totals.select("city", "accidents").collect())

    create_table_as_select(
        make_df(spark, REPORTS_SCHEMA, [make_report(0, 1)]), "accident_reports"
    )
    assert get_accidents_by_city() == {1: 2}
    make_df(
        spark, REPORTS_SCHEMA, [make_report(1, 1), make_report(2, 2)]
    ).write.insertInto("accident_reports")
    assert get_accidents_by_city() == {1: 4, 2: 2}

    view_session = spark.newSession()
    view_session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    make_df(view_session, REPORTS_SCHEMA, [make_report(3, 3)]).createTempView(
        "accident_reports"
    )
    assert get_accidents_by_city(view_session) == {3: 2}
    spark.sql("TRUNCATE TABLE accident_reports")
    assert get_accidents_by_city() == {}
