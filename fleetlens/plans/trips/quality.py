"""Data quality checks for issues in the trips table that would distort the trip metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import percent
from fleetlens.operators.joins import Lookup
from fleetlens.plans.trips.selection import CANCELLED, COMPLETED, has_status
from fleetlens.sources.tables import read_table

_VALID_STATUSES = f"('{COMPLETED}', '{CANCELLED}')"

_ROW_CHECKS = {
    "null_driver": "driver_uuid IS NULL",
    "null_city": "city_uuid IS NULL",
    "null_request": "request_at IS NULL",
    "unknown_driver": "driver_uuid IS NOT NULL AND listed_as IS NULL",
    "unknown_city": "city_uuid IS NOT NULL AND is_known_city IS NULL",
    "status_spelling": f"status NOT IN {_VALID_STATUSES} AND lower(trim(status)) IN {_VALID_STATUSES}",
    "completed_without_time": f"status = '{COMPLETED}' AND completed_at IS NULL",
    "ends_before_start": "completed_at < request_at",
}


def trip_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count rows failing each of nine checks for duplicates, orphaned keys and invalid values."""
    trips, driver, city = (
        read_table(spark, source, name) for name in ("trips", "driver", "city")
    )
    city_lookup = Lookup.stored(
        city.selectExpr("uuid AS city_uuid", "true AS is_known_city")
    )
    with_city = city_lookup.join(trips, ["city_uuid"], "left")
    enriched = _account_lookup(driver).join(
        with_city, ["driver_uuid"], "left", like=trips
    )
    failure_exprs = [
        f"count_if({condition}) AS {name}" for name, condition in _ROW_CHECKS.items()
    ]
    failure_counts = enriched.selectExpr("count(*) AS rows", *failure_exprs)
    # Count duplicates separately so that only the ids are shuffled.
    duplicate_counts = trips.selectExpr(
        "count(*) AS rows", "count(*) - count(DISTINCT uuid) AS repeated_row"
    )
    row_checks, duplicate_check = (
        counts.unpivot("rows", None, "check_name", "failing_rows")
        for counts in (failure_counts, duplicate_counts)
    )
    failing_pct = percent(F.col("failing_rows"), "rows")
    return (
        duplicate_check.union(row_checks)
        .withColumn("failing_percentage", failing_pct)
        .drop("rows")
    )


def trips_by_account_kind(spark: SparkSession, source: str) -> DataFrame:
    """Break down each city's trip volume by real, test, unflagged and unknown accounts."""
    trips, driver = (read_table(spark, source, name) for name in ("trips", "driver"))
    by_driver = trips.groupBy("city_uuid", "driver_uuid").agg(
        F.count("*").alias("trips"),
        F.count_if(has_status(COMPLETED)).alias("completed"),
    )
    enriched = _account_lookup(driver).join_balanced(by_driver, ["driver_uuid"], "left")
    kind = F.expr(
        "coalesce(listed_as, IF(driver_uuid IS NULL, 'none', 'unknown')) AS account_kind"
    )
    counts = enriched.groupBy("city_uuid", kind).agg(
        F.sum("trips").alias("trips"),
        F.sum("completed").alias("completed"),
        F.count("driver_uuid").alias("drivers"),
    )
    city_trips = F.sum("trips").over(Window.partitionBy("city_uuid"))
    return counts.withColumn("trip_percentage", percent(F.col("trips"), city_trips))


def _account_lookup(driver: DataFrame) -> Lookup:
    is_test = F.col("is_test_account")
    kind = F.when(is_test, "test").when(~is_test, "real").otherwise("unflagged")
    return Lookup.stored(
        driver.select(F.col("uuid").alias("driver_uuid"), kind.alias("listed_as"))
    )
