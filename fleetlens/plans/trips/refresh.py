"""Incremental refresh of stored cancellation rates for new and late-arriving trips.

The table is partitioned by driver bucket and request month. Its state consists of three counts per
driver, the last snapshot of test accounts, and the input files already processed. A refresh rolls
a driver's counts back to the earliest new trip and recomputes from there, so it does not read
earlier months, or the trips and counts of other buckets.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.filters import timestamp_ntz_literal
from fleetlens.operators.history import (
    HISTORY_COUNT_COLUMNS,
    add_incremental_first_n_rate,
    roll_back_counts,
)
from fleetlens.operators.joins import Lookup
from fleetlens.plans.trips.selection import (
    HISTORY_LENGTH,
    select_test_accounts,
    trip_outcomes,
)
from fleetlens.sources.increments import FILES, read_increment
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.tables import read_table
from fleetlens.sources.timelines import TimelineTable
from fleetlens.sources.workspace import materialize

# Request time and outcome are stored with the rates, so a refresh need not reread earlier input.
_RATES_SCHEMA = (
    "trip_uuid string, driver_uuid string, pct_cancelled double, pct_cancelled_last100 double, "
    "change_kind string, _request_at timestamp_ntz, _cancelled boolean"
)
_ACCOUNTS_SCHEMA = "driver_uuid string"
_COUNTS_SCHEMA = ", ".join(
    [_ACCOUNTS_SCHEMA, *[f"{name} bigint" for name in HISTORY_COUNT_COLUMNS]]
)

_DRIVER_KEY = ["driver_uuid"]


def cancellation_rate_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    built_at: str = "2017-01-01",
) -> DataFrame:
    """Incrementally refresh the stored running cancellation rates of real trips.

    If `cancellation_rates` does not exist yet, it is first built from the trips recorded before
    `built_at`. All missing trips are then merged in, regardless of their dates. `change_kind` is
    `inserted` for those, `updated` for existing trips whose rates they changed, and otherwise
    `unchanged`. A rerun reads only new or changed input files, even for a catalog table. Trips of
    newly flagged test accounts are deleted, and those of newly unflagged accounts are backfilled.
    """
    output_folder = OutputFolder(spark, output)
    table = output_folder.timeline(
        "cancellation_rates",
        _RATES_SCHEMA,
        "driver_uuid",
        "_request_at",
        _COUNTS_SCHEMA,
    )
    test_accounts = Lookup.computed(
        select_test_accounts(read_table(spark, source, "driver"))
    )
    processed_files = table.state("files", FILES)
    increment = read_increment(spark, source, "trips", processed_files)
    incoming_trips = increment.rows
    if table.version() < 0:
        in_initial_load = F.col("recorded_at") < timestamp_ntz_literal(built_at)
        _initialize_table(table, incoming_trips.filter(in_initial_load), test_accounts)
        incoming_trips = incoming_trips.filter(~in_initial_load)

    previous_test_accounts = table.state("accounts", _ACCOUNTS_SCHEMA)
    newly_unflagged = Lookup.computed(
        previous_test_accounts.subtract(test_accounts.rows)
    )
    newly_flagged = Lookup.computed(test_accounts.rows.subtract(previous_test_accounts))
    if newly_unflagged.size:
        backfill_trips = newly_unflagged.join(
            read_table(spark, source, "trips"), _DRIVER_KEY, "left_semi"
        )
        incoming_trips = incoming_trips.unionByName(backfill_trips)
    new_trips = _find_new_trips(
        table, materialize(_select_real_outcomes(incoming_trips, test_accounts))
    )
    if (
        not (increment.has_new_files or newly_unflagged.size or newly_flagged.size)
        and new_trips.isEmpty()
    ):
        return table.read()
    table = table.with_enough_buckets(
        files=processed_files, accounts=previous_test_accounts
    )
    return _merge_changes(
        table,
        new_trips,
        newly_flagged,
        files=increment.files,
        accounts=test_accounts.rows,
    )


def _initialize_table(
    table: TimelineTable, trips: DataFrame, test_accounts: Lookup
) -> None:
    """Create the table from the initial trips.

    No input file is marked as processed yet, so a restart still picks up the remaining trips.
    """
    outcomes = _select_real_outcomes(trips, test_accounts).withColumns(
        dict.fromkeys(HISTORY_COUNT_COLUMNS, F.lit(0))
    )
    rates = materialize(
        _with_cancellation_rates(outcomes, like=_select_outcomes(trips))
    )
    table.create(
        _with_output_columns(rates, F.lit("unchanged")),
        _final_counts(rates),
        accounts=test_accounts.rows,
        files=table.state("files", FILES),
    )


def _merge_changes(
    table: TimelineTable,
    new_trips: DataFrame,
    newly_flagged: Lookup,
    **state: DataFrame,
) -> DataFrame:
    """Atomically rewrite the partitions that have inserted, updated or deleted rows."""
    rates = materialize(_with_cancellation_rates(_trips_to_recompute(table, new_trips)))
    change_kind = F.expr("""
        CASE
            WHEN change_kind IS NULL THEN 'inserted'
            WHEN cumulative_rate != pct_cancelled THEN 'updated'
            WHEN first_n_rate != pct_cancelled_last100 THEN 'updated'
        END""")
    upserts = _with_output_columns(rates, change_kind).filter("change_kind IS NOT NULL")
    affected_partitions = table.partitions_for(upserts)
    if newly_flagged.size:
        deletes = newly_flagged.join(
            table.beside(newly_flagged.rows), _DRIVER_KEY, "left_semi"
        )
        affected_partitions |= table.partitions_for(deletes)
    upsert_ids = Lookup.stored(upserts.select("trip_uuid"))
    unchanged = newly_flagged.join(
        table.stored(affected_partitions), _DRIVER_KEY, "left_anti"
    )
    unchanged = upsert_ids.join_balanced(unchanged, ["trip_uuid"], "left_anti")

    counts = table.summaries(affected_partitions)
    updated_counts = Lookup.computed(_final_counts(rates))
    for drivers_to_drop in (updated_counts, newly_flagged):
        counts = drivers_to_drop.join_balanced(counts, _DRIVER_KEY, "left_anti")
    return table.replace(
        affected_partitions,
        unchanged,
        upserts,
        counts.union(updated_counts.rows),
        **state,
    )


def _find_new_trips(table: TimelineTable, incoming_trips: DataFrame) -> DataFrame:
    """Return the incoming trips that are not yet in the table.

    A replayed trip is an exact duplicate, so only its own partition needs to be checked.
    """
    stored_ids = table.stored(table.partitions_for(incoming_trips)).select("trip_uuid")
    incoming_ids = Lookup.stored(incoming_trips.select("trip_uuid"))
    duplicate_ids = Lookup.computed(
        incoming_ids.join_balanced(stored_ids, ["trip_uuid"], "left_semi")
    )
    if not duplicate_ids.size:
        return incoming_trips
    return materialize(
        duplicate_ids.join_balanced(incoming_trips, ["trip_uuid"], "left_anti")
    )


def _trips_to_recompute(table: TimelineTable, new_trips: DataFrame) -> DataFrame:
    """Return the new trips plus the stored trips at or after each driver's earliest new trip.

    Each row includes its driver's counts from before that time.
    """
    start_times = Lookup.computed(
        new_trips.groupBy(*_DRIVER_KEY).agg(F.min("_request_at").alias("since"))
    )
    candidate_trips = start_times.join(table.onwards_from(new_trips), _DRIVER_KEY)
    affected_trips = materialize(
        candidate_trips.filter("_request_at >= since").drop("since")
    )
    counts = table.summaries(table.partitions_for(new_trips))
    affected_counts = start_times.join_balanced(counts, _DRIVER_KEY, "left_semi")
    prior_counts = roll_back_counts(
        affected_counts,
        affected_trips,
        "driver_uuid",
        F.col("_cancelled"),
        HISTORY_LENGTH,
    )
    trips = affected_trips.unionByName(new_trips, allowMissingColumns=True)
    return (
        Lookup.computed(prior_counts)
        .join(trips, _DRIVER_KEY, "left")
        .fillna(0, HISTORY_COUNT_COLUMNS)
    )


def _select_outcomes(trips: DataFrame) -> DataFrame:
    return trip_outcomes(trips).toDF(
        "trip_uuid", "driver_uuid", "_request_at", "_cancelled"
    )


def _select_real_outcomes(trips: DataFrame, test_accounts: Lookup) -> DataFrame:
    with_driver = _select_outcomes(trips.filter("driver_uuid IS NOT NULL"))
    return test_accounts.join(with_driver, _DRIVER_KEY, "left_anti").distinct()


def _with_cancellation_rates(
    trips: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    window_columns = "driver_uuid", "_request_at", "trip_uuid"
    return add_incremental_first_n_rate(
        trips, *window_columns, F.col("_cancelled"), HISTORY_LENGTH, like=like
    )


def _final_counts(rates: DataFrame) -> DataFrame:
    return rates.groupBy(*_DRIVER_KEY).agg(
        *[F.max(name).alias(name) for name in HISTORY_COUNT_COLUMNS]
    )


def _with_output_columns(rates: DataFrame, change_kind: Column) -> DataFrame:
    return rates.withColumns(
        {
            "change_kind": change_kind,
            "pct_cancelled": F.col("cumulative_rate"),
            "pct_cancelled_last100": F.col("first_n_rate"),
        }
    )
