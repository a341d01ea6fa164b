"""Driver cancellation metrics over time.

A driver's trips are ordered by request time, then id. A trip's history is the driver's trips
requested at or before it, ties included. All rates are fractions from 0 to 1.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import month_start
from fleetlens.operators.aggregates import fraction_where
from fleetlens.operators.filters import timestamp_ntz_literal
from fleetlens.operators.history import first_n_rate, last_n_rate, add_prior_counts
from fleetlens.operators.joins import Lookup, exclude_keys
from fleetlens.operators.ranking import first_n_per_key, add_row_numbers
from fleetlens.operators.shrinkage import BetaBinomialModel
from fleetlens.operators.skew import Sample
from fleetlens.plans.trips.selection import (
    CANCELLED,
    HISTORY_LENGTH,
    select_test_accounts,
    has_status,
    filter_real_driver_totals,
    filter_real_trips,
    trip_outcomes,
    deduplicate_trips,
)
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.tables import read_table
from fleetlens.sources.workspace import checkpoint, materialize

CANCELLATION_RATE = "cancellation_rate"

_HAS_DRIVER_AND_REQUEST_TIME = "driver_uuid IS NOT NULL AND request_at IS NOT NULL"


def cancellation_rate_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Create the `cancellation_rate` table with the driver's cumulative rate as of each trip.

    Test drivers are excluded. Despite its name, `pct_cancelled_last100` covers the EARLIEST 100
    trips of the history; `trailing_cancellation_rate` covers the latest. The table is written as
    plain Parquet to the output folder and registered in `database` (default: the current one). If
    the path or table name already exists, the job fails before computing anything.
    """
    results = OutputFolder(spark, output, database)
    results.require_new(CANCELLATION_RATE)
    test_accounts = select_test_accounts(read_table(spark, source, "driver"))
    trips = trip_outcomes(read_table(spark, source, "trips"))
    sample = _history_sample(trips)
    with_rates = first_n_rate(
        exclude_keys(trips, "driver_uuid", test_accounts, sample),
        "driver_uuid",
        "request_at",
        "trip_uuid",
        F.col(CANCELLED),
        HISTORY_LENGTH,
        like=sample,
    )
    rates = with_rates.selectExpr(
        "driver_uuid",
        "trip_uuid",
        "cumulative_rate AS pct_cancelled",
        "first_n_rate AS pct_cancelled_last100",
    )
    return results.create(CANCELLATION_RATE, rates)


def prior_trip_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the driver's cumulative trip and cancellation counts as of each trip."""
    trips = trip_outcomes(read_table(spark, source, "trips"))
    return add_prior_counts(
        trips, "driver_uuid", "request_at", F.col(CANCELLED)
    ).selectExpr(
        "trip_uuid",
        "driver_uuid",
        "rows_so_far AS trips_so_far",
        "hits_so_far AS cancelled_so_far",
    )


def trailing_cancellation_rate(
    spark: SparkSession, source: str, *, length: int = HISTORY_LENGTH
) -> DataFrame:
    """Compute the cancellation rate over the latest `length` trips in each real trip's history."""
    trips = trip_outcomes(read_table(spark, source, "trips"))
    sample = _history_sample(trips)
    real_trips = filter_real_trips(trips, read_table(spark, source, "driver"), sample)
    with_rates = last_n_rate(
        real_trips,
        "driver_uuid",
        "request_at",
        "trip_uuid",
        F.col(CANCELLED),
        length,
        like=sample,
    )
    return with_rates.selectExpr(
        "trip_uuid",
        "driver_uuid",
        "last_n_rows AS recent_trips",
        "last_n_rate AS pct_cancelled_recent",
    )


def first_trips_per_driver(
    spark: SparkSession, source: str, *, length: int = HISTORY_LENGTH
) -> DataFrame:
    """Return each driver's first `length` trips, numbered from 1."""
    trips = read_table(spark, source, "trips").filter(_HAS_DRIVER_AND_REQUEST_TIME)
    first_trips = first_n_per_key(
        trips, ["driver_uuid"], ["request_at", "uuid"], length, "trip_no"
    )
    return first_trips.selectExpr(
        "driver_uuid", "trip_no", "uuid AS trip_uuid", "request_at", "status"
    )


def driver_cancellation_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Compute each non-test account's cancellation rate over all, first 100 and last 100 trips."""
    valid_trips = read_table(spark, source, "trips").filter(
        _HAS_DRIVER_AND_REQUEST_TIME
    )
    trips = trip_outcomes(valid_trips).distinct()

    def compute_top_n_rate(direction: Callable[[str], Column], alias: str) -> DataFrame:
        order = [direction("request_at"), direction("trip_uuid")]
        top_n_trips = first_n_per_key(trips, ["driver_uuid"], order, HISTORY_LENGTH)
        return top_n_trips.groupBy("driver_uuid").agg(
            fraction_where(CANCELLED).alias(alias)
        )

    overall = trips.groupBy("driver_uuid").agg(
        F.count("*").alias("trips"),
        F.max("request_at").alias("last_request_at"),
        fraction_where(CANCELLED).alias("pct_cancelled"),
    )
    accounts = read_table(spark, source, "driver").filter("is_test_account IS NOT TRUE")
    scorecards = accounts.selectExpr("uuid AS driver_uuid")
    for metrics in (
        overall,
        compute_top_n_rate(F.asc, "pct_first100"),
        compute_top_n_rate(F.desc, "pct_latest100"),
    ):
        # Each aggregate is already partitioned by driver, so a sort-merge join won't reshuffle it.
        scorecards = scorecards.join(metrics.hint("merge"), "driver_uuid", "left")
    return scorecards.fillna({"trips": 0})


def top_cancelling_drivers(
    spark: SparkSession, source: str, *, places: int = 10, min_trips: int = 20
) -> DataFrame:
    """Return each city's top drivers by cancellation rate, requiring at least `min_trips` trips."""
    trips_with_city = read_table(spark, source, "trips").filter("city_uuid IS NOT NULL")
    trips = deduplicate_trips(
        trips_with_city, "city_uuid", "driver_uuid", has_status(CANCELLED)
    )
    driver_stats = trips.groupBy("city_uuid", "driver_uuid").agg(
        F.count("*").alias("trips"), fraction_where(CANCELLED).alias("pct_cancelled")
    )
    with_min_trips = driver_stats.filter(F.col("trips") >= min_trips)
    eligible = filter_real_driver_totals(
        with_min_trips, read_table(spark, source, "driver")
    )
    order = [F.desc("pct_cancelled"), F.desc("trips"), "driver_uuid"]
    top_drivers = first_n_per_key(eligible, ["city_uuid"], order, places)
    return top_drivers.select(
        "city_uuid", "place", "driver_uuid", "trips", "pct_cancelled"
    )


def cancellation_by_experience(spark: SparkSession, source: str) -> DataFrame:
    """Compute the cancellation rate per block of 100 trips, by the drivers' first-trip month."""
    order = F.struct("request_at", "trip_uuid")
    sample = Sample(trip_outcomes(read_table(spark, source, "trips")))
    trips = _load_real_trip_outcomes(spark, source, sample)
    numbered = add_row_numbers(trips, "driver_uuid", order, "trip_no", sample)
    block = F.expr(f"CAST((trip_no - 1) DIV {HISTORY_LENGTH} AS INT) AS trip_block")
    block_totals = checkpoint(
        numbered.groupBy("driver_uuid", block).agg(
            F.count("*").alias("trips"),
            F.count_if(CANCELLED).alias("cancelled"),
            F.min("request_at").alias("started_at"),
        )
    )
    cohorts = block_totals.filter("trip_block = 0").select(
        "driver_uuid", month_start("started_at").alias("cohort_month")
    )
    with_cohort = Lookup.computed(cohorts).join(block_totals, ["driver_uuid"])
    return with_cohort.groupBy("cohort_month", "trip_block").agg(
        F.count("*").alias("drivers"),
        F.sum("trips").alias("trips"),
        (F.sum("cancelled") / F.sum("trips")).alias("pct_cancelled"),
    )


def cancellation_risk_model(
    spark: SparkSession, source: str, *, train_before: str = "2017-01-01"
) -> DataFrame:
    """Predict each holdout trip's cancellation risk from the driver's strictly earlier trips.

    The risk is the driver's own rate, shrunk towards the overall rate when the history is short.
    The shrinkage strength is fitted on trips requested before `train_before`; the rest are scored.
    """
    sample = _history_sample(read_table(spark, source, "trips"))
    with_prior_counts = add_prior_counts(
        _load_real_trip_outcomes(spark, source, sample),
        "driver_uuid",
        "request_at",
        F.col(CANCELLED),
        inclusive=False,
        like=sample,
    )
    trips = materialize(
        with_prior_counts.select(
            "trip_uuid",
            F.col("rows_so_far").alias("prior_trips"),
            F.col("hits_so_far").alias("prior_cancelled"),
            CANCELLED,
            (F.col("request_at") < timestamp_ntz_literal(train_before)).alias(
                "is_train"
            ),
        )
    )
    model = BetaBinomialModel.fit(
        trips.filter("is_train"), "prior_trips", "prior_cancelled", CANCELLED
    )
    holdout = trips.filter("NOT is_train").drop("is_train")
    return holdout.withColumn("risk", model.predict("prior_trips", "prior_cancelled"))


def _history_sample(trips: DataFrame) -> Sample:
    return Sample(trips.select("driver_uuid", "request_at"))


def _load_real_trip_outcomes(
    spark: SparkSession, source: str, sample: Sample
) -> DataFrame:
    valid_trips = read_table(spark, source, "trips").filter("request_at IS NOT NULL")
    real_trips = filter_real_trips(
        valid_trips, read_table(spark, source, "driver"), sample
    )
    return trip_outcomes(real_trips).distinct()
