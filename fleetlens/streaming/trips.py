"""Trip tables and metrics updated from the trip stream. Replayed rows are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.joins import Lookup
from fleetlens.operators.ranking import first_n_per_key
from fleetlens.plans.trips.selection import (
    CANCELLED,
    COMPLETED,
    HISTORY_LENGTH,
    TRIPS_PER_DRIVER_SQL,
    select_test_accounts,
    has_status,
    filter_real_trips,
    with_local_time,
)
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.tables import read_table, read_table_stream
from fleetlens.streaming.runner import (
    merge_batch_totals,
    append_stream,
    deduplicate_stream,
    run_stateful_stream,
)

_COMPLETED_TRIPS_KEYS = ["completed_on", "city_uuid"]
_COMPLETED_TRIPS_SCHEMA = "completed_on date, city_uuid string, completed_trips bigint"

_CITY_DAY_KEYS = ["city_uuid", "local_date"]
_CITY_DAYS_SCHEMA = (
    "city_uuid string, local_date date, trips bigint, drivers bigint, "
    "average_trip_per_driver double"
)

_DRIVER_RECORDS_SCHEMA = (
    "driver_uuid string, trips bigint, last_request_at timestamp_ntz, pct_cancelled double, "
    "pct_latest100 double, _cancellations bigint, "
    "_latest array<struct<request_at: timestamp_ntz, uuid: string, cancelled: boolean>>"
)


def stream_trip_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest each trip into `landed_trips` exactly once, flagging trips by test drivers.

    Uses a snapshot of the test accounts from the start of the run.
    """
    trips = read_table_stream(spark, source, "trips").withColumnRenamed(
        "uuid", "trip_uuid"
    )
    test_accounts = select_test_accounts(read_table(spark, source, "driver"))
    test_lookup = Lookup.stored(test_accounts.withColumn("is_test_trip", F.lit(True)))
    static_trips = read_table(spark, source, "trips")
    joined = test_lookup.join(
        deduplicate_stream(trips, "trip_uuid"),
        ["driver_uuid"],
        "left",
        like=static_trips,
    )
    flagged_trips = joined.select(
        *trips.columns, F.isnotnull("is_test_trip").alias("is_test_trip")
    )
    return append_stream(flagged_trips, OutputFolder(spark, output), "landed_trips")


def stream_completed_trips(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain counts of completed non-test trips per city and UTC day in `completed_trips`."""
    results = OutputFolder(spark, output)
    table = results.whole("completed_trips", _COMPLETED_TRIPS_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        real_trips = filter_real_trips(batch, read_table(spark, source, "driver"))
        daily_counts = real_trips.groupBy(*_COMPLETED_TRIPS_KEYS).agg(
            F.count("*").alias("completed_trips")
        )
        merge_batch_totals(table, daily_counts, _COMPLETED_TRIPS_KEYS, batch_id)

    completed = (
        read_table_stream(spark, source, "trips")
        .filter((F.col("status") == COMPLETED) & F.col("completed_at").isNotNull())
        .selectExpr(
            "uuid", "driver_uuid", "city_uuid", "date(completed_at) AS completed_on"
        )
    )
    run_stateful_stream(
        deduplicate_stream(completed, "uuid"), results, "completed_trips", process_batch
    )
    return table.read()


def stream_city_trips_per_driver(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain trip counts and exact distinct driver counts per city and local day in `city_days`.

    Each row is unpivoted into a trip row and a driver row for its city and day. These are
    deduplicated across the stream, so per-batch counts are additive. Uses a snapshot of the cities
    from the start of the run.
    """
    results = OutputFolder(spark, output)
    table = results.whole("city_days", _CITY_DAYS_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_trip = F.col("is_trip")
        count_exprs = F.count_if(is_trip).alias("trips"), F.count_if(~is_trip).alias(
            "drivers"
        )
        merge_batch_totals(
            table,
            batch.groupBy(*_CITY_DAY_KEYS).agg(*count_exprs),
            _CITY_DAY_KEYS,
            batch_id,
            TRIPS_PER_DRIVER_SQL,
        )

    cities, static_trips = (
        read_table(spark, source, name) for name in ("city", "trips")
    )
    unpivoted = (
        with_local_time(
            read_table_stream(spark, source, "trips"), cities, like=static_trips
        )
        .withColumn("local_date", F.col("local_request_at").cast("date"))
        .selectExpr(
            *_CITY_DAY_KEYS, "stack(2, true, uuid, false, driver_uuid) AS (is_trip, id)"
        )
        .dropna()
    )
    deduplicated = deduplicate_stream(unpivoted, *unpivoted.columns)
    run_stateful_stream(deduplicated, results, "city_days", process_batch)
    return table.read()


def stream_driver_cancellation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain each non-test driver's overall and recent cancellation rates in `driver_records`.

    A record stores trip and cancellation counts and the latest 100 trips by request time, which is
    enough to merge late-arriving trips. A batch rewrites only the partitions containing its drivers.
    """
    results = OutputFolder(spark, output)
    table = results.keyed("driver_records", _DRIVER_RECORDS_SCHEMA, ["driver_uuid"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates = _aggregate_driver_records(
            filter_real_trips(batch, read_table(spark, source, "driver"))
        )
        table.upsert(_merge_driver_records(updates, table.matching(batch)), batch_id)

    valid_trips = (
        read_table_stream(spark, source, "trips")
        .filter("driver_uuid IS NOT NULL AND request_at IS NOT NULL")
        .select("uuid", "driver_uuid", "request_at", has_status(CANCELLED))
    )
    run_stateful_stream(
        deduplicate_stream(valid_trips, "uuid"),
        results,
        "driver_records",
        process_batch,
    )
    return table.read()


def _aggregate_driver_records(trips: DataFrame) -> DataFrame:
    counts = trips.groupBy("driver_uuid").agg(
        F.count("*").alias("trips"), F.count_if(CANCELLED).alias("cancellations")
    )
    newest_first = [F.desc("request_at"), F.desc("uuid")]
    recent_trips = first_n_per_key(trips, ["driver_uuid"], newest_first, HISTORY_LENGTH)
    histories = recent_trips.groupBy("driver_uuid").agg(
        F.collect_list(F.struct("request_at", "uuid", CANCELLED)).alias("latest")
    )
    return counts.join(histories.hint("merge"), "driver_uuid")


def _merge_driver_records(updates: DataFrame, existing: DataFrame) -> DataFrame:
    combined_history_sql = "concat(new.latest, coalesce(old._latest, array()))"
    joined = updates.alias("new").join(
        existing.alias("old").hint("merge"), "driver_uuid", "left"
    )
    return joined.selectExpr(
        "driver_uuid",
        "new.trips + coalesce(old.trips, 0) AS trips",
        "new.cancellations + coalesce(old._cancellations, 0) AS _cancellations",
        f"slice(sort_array({combined_history_sql}, false), 1, {HISTORY_LENGTH}) AS _latest",
    ).selectExpr(
        "*",
        "_latest[0].request_at AS last_request_at",
        "_cancellations / trips AS pct_cancelled",
        "size(array_remove(_latest.cancelled, false)) / size(_latest) AS pct_latest100",
    )
