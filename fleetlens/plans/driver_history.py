"""SCD Type 2 history of each driver's metrics as of each quarterly load of trips."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.joins import Lookup
from fleetlens.plans.trips.selection import CANCELLED, has_status, filter_real_trips
from fleetlens.sources.catalog import quote_identifier
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.stored import PartitionedTable, get_distinct_partitions
from fleetlens.sources.tables import open_stream, create_stream_reader, read_table
from fleetlens.streaming.runner import deduplicate_stream, run_stateful_stream

__all__ = ["driver_history_job"]

# `_latest` is the latest request time known as of a period; `_latest_before`, prior to it.
_HISTORY = (
    "driver_uuid string, valid_from date, valid_to date, trips bigint, pct_cancelled double, "
    "late_trips bigint, _cancellations bigint, _latest timestamp_ntz, _latest_before timestamp_ntz"
)
_PERIOD = ["driver_uuid", "valid_from"]

# The table is partitioned by `valid_to`. This partition holds the open periods, where it is null.
_CURRENT = "current"


def driver_history_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Track each real driver's trip count and cancellation rate by quarter in `driver_history`.

    Both metrics are cumulative. A period starts the day after a quarter in which the driver had
    trips recorded, and ends when the next period starts. `late_trips` counts the period's trips
    requested at or before the latest request of earlier periods. Each run reads only new files,
    resumes from the current periods, and writes nothing if there are no new trips. Replayed trips
    are deduplicated regardless of when they arrive.

    History is not restated: a trip that arrives after a later quarter has been loaded is assigned
    to that later quarter. A quarter may span several runs, and a run may cover several quarters.
    """
    trips = open_stream(create_stream_reader(spark), source, "trips")
    driver = read_table(spark, source, "driver")
    return _update_history_table(
        trips, driver, OutputFolder(spark, output), "driver_history"
    )


def update_driver_history(
    spark: SparkSession,
    trips: str,
    driver: str,
    history: str,
    output: str | None = None,
) -> DataFrame:
    """Apply the `driver_history_job` logic to the named catalog tables. Run after each load.

    If `output` is omitted, the history table is stored under its database's location.
    """
    database, _, name = history.rpartition(".")
    database = database or quote_identifier(spark.catalog.currentDatabase())
    output = output or unquote(spark.catalog.getDatabase(database).locationUri)
    results = OutputFolder(spark, output, database)
    return _update_history_table(
        create_stream_reader(spark).table(trips), spark.table(driver), results, name
    )


def _update_history_table(
    trips: DataFrame, driver: DataFrame, results: OutputFolder, name: str
) -> DataFrame:
    table = results.partitioned(name, _HISTORY)

    def process_batch(batch: DataFrame, number: int) -> None:
        if not (real_trips := filter_real_trips(batch, driver)).isEmpty():
            _extend(table, real_trips, number)

    quarter_start = F.trunc(F.col("recorded_at").cast("date"), "quarter")
    valid_trips = trips.filter(
        "driver_uuid IS NOT NULL AND request_at IS NOT NULL"
    ).select(
        "uuid",
        "driver_uuid",
        "request_at",
        has_status(CANCELLED),
        F.add_months(quarter_start, 3).alias("valid_from"),
    )
    run_stateful_stream(
        deduplicate_stream(valid_trips, "uuid"), results, name, process_batch
    )
    return table.read()


def _extend(table: PartitionedTable, trips: DataFrame, number: int) -> None:
    """Close and open periods for the drivers in this batch, without recomputing closed periods."""
    current = table.stored([_CURRENT])
    (max_valid_from,) = current.agg(F.max("valid_from")).first()
    trips = trips.withColumn(
        "valid_from", F.greatest("valid_from", F.lit(max_valid_from).cast("date"))
    )
    batch_drivers = Lookup.computed(trips.select("driver_uuid").distinct())
    affected_periods = batch_drivers.join_balanced(
        current, ["driver_uuid"], "left_semi"
    )
    periods = Lookup.computed(_build_driver_periods(affected_periods, trips))

    late_cutoffs = periods.view(lambda df: df.select(*_PERIOD, "_latest_before"))
    late_by_period = (
        late_cutoffs.join(trips, _PERIOD)
        .filter("request_at <= _latest_before")
        .groupBy(*_PERIOD)
    )
    changed = periods.rows.join(late_by_period.count().hint("merge"), _PERIOD, "left")
    changed = changed.withColumn(
        "late_trips", F.expr("late_trips + coalesce(count, 0)")
    )

    unchanged = batch_drivers.join_balanced(current, ["driver_uuid"], "left_anti")
    existing_closed = table.stored(
        get_distinct_partitions(periods.rows, F.col("valid_to"))
    )
    output_rows = (
        changed.drop("count").unionByName(unchanged).unionByName(existing_closed)
    )
    partition = F.coalesce(F.col("valid_to").cast("string"), F.lit(_CURRENT))
    table.write(output_rows, partition, number=number)


def _build_driver_periods(current_periods: DataFrame, trips: DataFrame) -> DataFrame:
    """Build each driver's current and new periods, aggregating trips before applying windows."""
    trip_increments = trips.selectExpr(
        *_PERIOD,
        "1L AS trips",
        f"BIGINT({CANCELLED}) AS _cancellations",
        "request_at AS _latest",
    )
    sums = [
        F.sum(name).alias(name) for name in ("trips", "_cancellations", "late_trips")
    ]
    max_timestamps = [F.max(name).alias(name) for name in ("_latest", "_latest_before")]
    driver_window = Window.partitionBy("driver_uuid").orderBy("valid_from")
    preceding_window = driver_window.rowsBetween(Window.unboundedPreceding, -1)
    running_cols = {
        "valid_to": F.lead("valid_from").over(driver_window),
        "trips": F.sum("trips").over(driver_window),
        "late_trips": F.coalesce("late_trips", F.lit(0)),
        "_cancellations": F.sum("_cancellations").over(driver_window),
        "_latest": F.max("_latest").over(driver_window),
        "_latest_before": F.coalesce(
            "_latest_before", F.max("_latest").over(preceding_window)
        ),
    }
    return (
        current_periods.unionByName(trip_increments, allowMissingColumns=True)
        .groupBy(*_PERIOD)
        .agg(*sums, *max_timestamps)
        .withColumns(running_cols)
        .withColumn("pct_cancelled", F.col("_cancellations") / F.col("trips"))
    )
