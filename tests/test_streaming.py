"""Tests that streaming results are independent of micro-batch boundaries, failures and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlens import streaming
from fleetlens.plans.accidents.sql import REJECTED_ACCIDENT_REPORTS
from fleetlens.plans.widgets.sql import REJECTED_WIDGET_POINTS
from fleetlens.settings import STREAM_INTERVAL
from fleetlens.sources.catalog import TableName
from fleetlens.sources.sinks import OutputFolder, create_table_as_select
from fleetlens.sources.tables import read_table
from fleetlens.streaming import sql as streaming_sql
from tests import awkward
from tests.support import (
    append_input_rows,
    assert_same_rows,
    temporary_conf,
    create_test_database,
    sql,
    inject_failure_after,
    list_table_versions,
)

STREAMING_INPUT_TABLES = [
    "trips",
    "accident_reports",
    "widget_points",
    "geocode_responses",
    "csv_uploads",
]

OUTPUT_TABLE_BY_JOB = {
    "stream_accident_rates": "segment_months",
    "stream_city_trips_per_driver": "city_days",
    "stream_completed_trips": "completed_trips",
    "stream_driver_cancellation": "driver_records",
    "stream_geocoded_totals": "geocoded_totals",
    "stream_state_totals": "state_months",
    "stream_trip_ingest": "landed_trips",
    "stream_widget_csv_ingest": "uploaded_points",
}

# These jobs register a quarantine table before writing their output table.
JOBS_WITH_QUARANTINE = {
    "stream_accident_rates",
    "stream_state_totals",
    "stream_widget_csv_ingest",
}


@pytest.mark.parametrize("name", streaming.__all__)
def test_output_is_exactly_once_after_mid_batch_failure(spark, name, tmp_path):
    job = getattr(streaming, name)
    output = str(tmp_path / "out")
    tables = awkward.generate_tables()
    second_batch = {table: tables[table][1::2] for table in STREAMING_INPUT_TABLES}
    source = append_input_rows(
        tmp_path,
        **(tables | {table: tables[table][::2] for table in STREAMING_INPUT_TABLES}),
    )
    job(spark, source, output)

    append_input_rows(tmp_path, **second_batch)
    if job is streaming.stream_trip_ingest:
        # A crash just after Spark's file sink commits a batch leaves no checkpoint commit file.
        job(spark, source, output)
        for commit_file in tmp_path.glob("out/checkpoints/landed_trips/commits/*1*"):
            commit_file.unlink()
    else:
        with inject_failure_after(
            TableName, "_take", 2 if name in JOBS_WITH_QUARANTINE else 1
        ):
            job(spark, source, output)

    expected = sql(source, getattr(streaming_sql, name.upper()))
    assert_same_rows(job(spark, source, output), expected)
    published_df = OutputFolder(spark.newSession(), output).published(
        OUTPUT_TABLE_BY_JOB[name]
    )
    assert published_df.columns == expected.column_names
    assert_same_rows(published_df, expected)
    assert_same_rows(spark.table(OUTPUT_TABLE_BY_JOB[name]), expected)
    assert spark.streams.active == []


def test_keeps_highest_upload_id_regardless_of_arrival_order(spark, tmp_path):
    header = "lat,lng,widgets\n"

    def ingest_upload(upload_id, lines):
        source = append_input_rows(
            tmp_path, csv_uploads=[(upload_id, "widgets", "a.csv", header + lines)]
        )
        return streaming.stream_widget_csv_ingest(spark, source, str(tmp_path / "out"))

    assert_same_rows(ingest_upload(5, "1,2\n1,2,3\n"), [("a.csv", 3, 5, 1.0, 2.0, 3.0)])
    assert_same_rows(ingest_upload(4, "7,8,9\n" * 3), [("a.csv", 3, 5, 1.0, 2.0, 3.0)])
    assert_same_rows(ingest_upload(6, ""), [])
    quarantined_df = OutputFolder(spark, str(tmp_path / "out")).published(
        "quarantined_lines"
    )
    assert_same_rows(quarantined_df, [(5, "a.csv", 2, "1,2")])


def test_quarantines_malformed_lines_of_upload_superseded_in_same_batch(
    spark, tmp_path
):
    uploads = [
        (upload_id, "widgets", "a.csv", "lat,lng,widgets\n1,2\n1,2,3")
        for upload_id in (5, 6)
    ]
    source = append_input_rows(tmp_path, csv_uploads=uploads)
    output = str(tmp_path / "out")
    points = streaming.stream_widget_csv_ingest(spark, source, output)
    assert_same_rows(points.select("upload_id"), [(6,)])
    quarantined_df = OutputFolder(spark, output).published("quarantined_lines")
    assert_same_rows(quarantined_df.select("upload_id"), [(5,), (6,)])


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (
            streaming.stream_accident_rates,
            "quarantined_reports",
            REJECTED_ACCIDENT_REPORTS,
        ),
        (streaming.stream_state_totals, "quarantined_points", REJECTED_WIDGET_POINTS),
    ],
    ids=["reports", "points"],
)
def test_invalid_rows_are_quarantined(
    spark, awkward_source, tmp_path, job, table, expected
):
    job(spark, awkward_source, str(tmp_path))
    reasons = sql(awkward_source, expected).select([0, 1])
    for quarantined_df in spark.table(table), spark.read.parquet(str(tmp_path / table)):
        assert_same_rows(quarantined_df.select(*reasons.column_names), reasons)


def test_stream_with_trigger_interval_reads_catalog_table_appends(
    spark, awkward_source, tmp_path
):
    database = create_test_database(spark)
    reports = read_table(spark, awkward_source, "accident_reports").coalesce(1)
    create_table_as_select(reports, f"{database}.accident_reports")

    def wait_for_batches(count):
        deadline = time.monotonic() + 120
        while len(list_table_versions(tmp_path, "segment_months")) < count:
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    with temporary_conf(spark, {STREAM_INTERVAL: 1}), ThreadPoolExecutor(1) as pool:
        job = streaming.stream_accident_rates
        future = pool.submit(job, spark, f"catalog:{database}", str(tmp_path))
        try:
            wait_for_batches(1)
            reports.write.insertInto(f"{database}.accident_reports")
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    base_sql = streaming_sql.STREAM_ACCIDENT_RATES
    doubled_sql = f"SELECT month_ending, segment, 2 * reports FROM ({base_sql})"
    counts = future.result().select("month_ending", "segment", "reports")
    assert_same_rows(counts, sql(awkward_source, doubled_sql))


def test_stream_supports_configured_state_store_provider(spark, awkward_source):
    provider_class = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    with temporary_conf(
        spark, {"spark.sql.streaming.stateStore.providerClass": provider_class}
    ):
        totals = streaming.stream_geocoded_totals(spark, awkward_source)
    assert_same_rows(totals, sql(awkward_source, streaming_sql.STREAM_GEOCODED_TOTALS))


def test_stream_leaves_session_conf_unchanged(spark, empty_source):
    conf_before = spark.conf.getAll
    streaming.stream_trip_ingest(spark, empty_source)
    assert spark.conf.getAll == conf_before
