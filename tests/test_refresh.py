"""Check that cancellation rates and driver histories refresh cheaply from their stored counts."""

from datetime import date, datetime, timedelta
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from fleetlens.plans import trips
from fleetlens.plans.driver_history import driver_history_job, update_driver_history
from fleetlens.plans.trips import sql as trips_sql
from fleetlens.settings import BUCKET_BYTES
from fleetlens.sources import increments, timelines
from fleetlens.sources.increments import FILES, read_increment
from fleetlens.sources.sinks import create_table_as_select
from fleetlens.sources.stored import PartitionedTable
from fleetlens.sources.tables import SCHEMAS, read_table
from tests import awkward
from tests.support import (
    append_input_rows,
    make_arrow_table,
    assert_same_rows,
    temporary_conf,
    make_df,
    capture_task_metrics,
    sql,
    inject_failure_after,
    list_table_versions,
)

RATE_COLUMNS = ["trip_uuid", "driver_uuid", "pct_cancelled", "pct_cancelled_last100"]


def make_trip(trip_uuid, driver_uuid, requested, status="cancelled", recorded=None):
    return (
        str(trip_uuid),
        driver_uuid,
        None,
        status,
        requested,
        None,
        recorded or requested,
    )


def assert_matches_full_refresh(rates_df, source):
    assert_same_rows(
        rates_df[RATE_COLUMNS],
        sql(source, trips_sql.CANCELLATION_RATE_REFRESH).select(RATE_COLUMNS),
    )


def count_written_rows(output_dir):
    summary_files = list_table_versions(output_dir, "cancellation_rates")[-1].glob(
        "_state/summaries/*/*.parquet"
    )
    return sum(pq.read_metadata(file).num_rows for file in summary_files)


def test_incremental_loads_handle_late_tied_undated_and_replayed_trips(
    spark, tmp_path, either_way
):
    def get_batch_id(row):
        uuid, _, _, _, requested, *_ = row
        is_late = int(uuid[1:], 16) % 50 == 0
        return (
            2 if is_late else int(requested is None or requested > datetime(2016, 4, 1))
        )

    tables = awkward.generate_tables()
    append_input_rows(tmp_path, driver=tables["driver"])
    for _, batch in groupby(sorted(tables["trips"], key=get_batch_id), get_batch_id):
        source = append_input_rows(tmp_path, trips=[*batch, *tables["trips"][:3]])
        rates_df = trips.cancellation_rate_refresh(spark, source, str(tmp_path / "out"))
        assert_matches_full_refresh(rates_df, source)


def test_new_trip_for_hot_key_does_not_scan_or_shuffle_full_history(spark, tmp_path):
    start = datetime(2015, 1, 1)
    output_dir = str(tmp_path / "out")
    statuses = ["cancelled", "completed", "completed"]
    fleet_trips = [
        make_trip(n, "fleet", start + timedelta(hours=n), statuses[n % 3])
        for n in range(17_000)
    ]
    source = append_input_rows(tmp_path, trips=fleet_trips, driver=[])
    with inject_failure_after(PartitionedTable, "write"):
        trips.cancellation_rate_refresh(spark, source, output_dir)
    trips.cancellation_rate_refresh(spark, source, output_dir)

    append_input_rows(
        tmp_path, trips=[make_trip("late", "fleet", start + timedelta(hours=16_990))]
    )
    with capture_task_metrics(spark) as metrics:
        rates_df = trips.cancellation_rate_refresh(spark, source, output_dir)
    assert (
        metrics["shuffled"] < 100
        and metrics["written"] < 400
        and metrics["read"] < 2_000
    )
    assert_matches_full_refresh(rates_df, source)
    expected_counts = [("inserted", 1), ("updated", 10), ("unchanged", 16_990)]
    assert_same_rows(rates_df.groupBy("change_kind").count(), expected_counts)


def test_very_late_trip_or_flagged_account_rewrites_one_bucket(
    spark, tmp_path, monkeypatch
):
    def refresh():
        return trips.cancellation_rate_refresh(spark, source, str(tmp_path))

    def assert_refreshes_one_bucket():
        with capture_task_metrics(spark) as metrics:
            rates_df = refresh()
        assert (
            metrics["written"] < len(history) / 5 and metrics["read"] < len(history) / 2
        )
        partition_dirs = list_table_versions(tmp_path, "cancellation_rates")[-1].glob(
            "part=*"
        )
        assert len({path.name.split("_")[0] for path in partition_dirs}) == 1
        assert 0 < count_written_rows(tmp_path) < 200 / 5
        assert_matches_full_refresh(rates_df, source)

    monkeypatch.setattr(timelines, "_MOST_BUCKETS", 16)
    start = datetime(2016, 1, 1)
    statuses = ["cancelled", "completed", "completed"]
    history = [
        make_trip(n, f"d{n % 200}", start + timedelta(minutes=6 * n), statuses[n % 3])
        for n in range(20_000)
    ]
    source = append_input_rows(tmp_path, trips=history, driver=[])
    with temporary_conf(spark, {BUCKET_BYTES: 1}):
        refresh()

    append_input_rows(
        tmp_path,
        trips=[
            make_trip("late", "d7", start),
            make_trip("x", "d7", None, recorded=start),
        ],
    )
    assert_refreshes_one_bucket()
    accounts = make_arrow_table(SCHEMAS["driver"], [("d7", True)])
    pq.write_table(accounts, tmp_path / "driver.parquet" / "part-0.parquet")
    assert_refreshes_one_bucket()


def test_incremental_refresh_continues_after_rebucketing(spark, tmp_path, monkeypatch):
    def refresh(*new_trips):
        return trips.cancellation_rate_refresh(
            spark, append_input_rows(tmp_path, trips=new_trips), str(tmp_path)
        )

    monkeypatch.setattr(timelines, "_MOST_BUCKETS", 4)
    start = datetime(2016, 1, 1)
    statuses = ["cancelled", "completed", "completed"]
    history = [
        make_trip(n, f"d{n % 20}", start + timedelta(hours=3 * n), statuses[n % 3])
        for n in range(400)
    ]
    source = append_input_rows(tmp_path, driver=[])
    refresh(*history)
    with temporary_conf(spark, {BUCKET_BYTES: 1}):
        with inject_failure_after(PartitionedTable, "write"):
            refresh(make_trip("late", "d0", start))
        assert (
            len(
                list(
                    list_table_versions(tmp_path, "cancellation_rates")[-1].glob(
                        "*_undated"
                    )
                )
            )
            == 4
        )
        assert spark.table("cancellation_rates").count() == len(history)

        assert_matches_full_refresh(
            refresh(make_trip("undated", "d1", None, recorded=start)), source
        )
        assert count_written_rows(tmp_path) < 20
        one_trip_per_driver = [
            make_trip(f"next{n}", f"d{n}", datetime(2016, 3, 1)) for n in range(21)
        ]
        assert_matches_full_refresh(refresh(*one_trip_per_driver), source)


@pytest.mark.parametrize("most_named", [10, 0], ids=["by name", "by age"])
def test_reads_only_new_files_from_catalog_table(
    spark, tmp_path, monkeypatch, most_named
):
    monkeypatch.setattr(increments, "_MOST_NAMED_FILES", most_named)
    create_table_as_select(spark.range(500), "numbers", str(tmp_path / "a b%"))
    first_increment = read_increment(
        spark, "catalog:", "numbers", make_df(spark, FILES, [])
    )
    assert first_increment.rows.count() == 500
    assert not read_increment(
        spark, "catalog:", "numbers", first_increment.files
    ).has_new_files
    spark.range(500, 503).write.insertInto("numbers")
    second_increment = read_increment(
        spark, "catalog:", "numbers", first_increment.files
    )
    with capture_task_metrics(spark) as metrics:
        assert_same_rows(second_increment.rows, spark.range(500, 503).collect())
    assert metrics["read"] < 10

    spark.range(2).createOrReplaceTempView("no_files")
    assert (
        read_increment(
            spark, "catalog:", "no_files", second_increment.files
        ).rows.count()
        == 2
    )


def test_driver_history_updates_incrementally_from_catalog_table(
    spark, awkward_source, tmp_path
):
    def get_half_year(row):
        return row[-1].year, row[-1].month > 6

    def update():
        return update_driver_history(
            spark, "rides", "accounts", "as_known", str(tmp_path)
        )

    create_table_as_select(read_table(spark, awkward_source, "driver"), "accounts")
    create_table_as_select(make_df(spark, SCHEMAS["trips"], []), "rides")
    for _, batch in groupby(
        sorted(awkward.generate_tables()["trips"], key=get_half_year), get_half_year
    ):
        make_df(spark, SCHEMAS["trips"], batch).write.insertInto("rides")
        with inject_failure_after(PartitionedTable, "write"):
            update()
        update()
    make_df(
        spark, SCHEMAS["trips"], awkward.generate_tables()["trips"][:50]
    ).write.insertInto("rides")
    expected = sql(awkward_source, trips_sql.DRIVER_HISTORY_JOB)
    assert_same_rows(update(), expected)
    assert_same_rows(spark.table("as_known"), expected)
    assert len(list_table_versions(tmp_path, "as_known")) == 3


def test_driver_history_handles_quarter_split_across_runs_and_late_trips(
    spark, tmp_path
):
    def get_month_start(month):
        return datetime(2016, month, 1)

    batches = [
        [
            make_trip("a", "d", get_month_start(2)),
            make_trip("x", "e", get_month_start(2)),
            make_trip("y", "f", get_month_start(2), None),
        ],
        [
            make_trip("b", "d", get_month_start(5), "completed"),
            make_trip("c", "d", get_month_start(2), recorded=get_month_start(4)),
        ],
        [
            make_trip(
                "d", "d", get_month_start(4), "completed", recorded=get_month_start(6)
            ),
            make_trip("z", "e", get_month_start(1), None),
        ],
    ]
    append_input_rows(tmp_path, driver=[])
    for batch in batches:
        history_df = driver_history_job(
            spark, append_input_rows(tmp_path, trips=batch), str(tmp_path / "out")
        )
    april, july = date(2016, 4, 1), date(2016, 7, 1)
    assert_same_rows(
        history_df,
        [
            ("d", april, july, 1, 1.0, 0),
            ("d", july, None, 4, 0.5, 1),
            ("e", april, july, 1, 1.0, 0),
            ("e", july, None, 2, 0.5, 1),
            ("f", april, None, 1, 0.0, 0),
        ],
    )
