"""Trip filters and local time definitions shared by all trip jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.evaluation import evaluate_once
from fleetlens.functions.times import to_local_time, valid_zone_or_null
from fleetlens.operators.joins import Lookup
from fleetlens.operators.skew import Sample

COMPLETED = "completed"
CANCELLED = "cancelled"

# The number of trips in a driver's first-N or trailing history window.
HISTORY_LENGTH = 100

TRIPS_PER_DRIVER_SQL = "try_divide(trips, drivers) AS average_trip_per_driver"


def has_status(status: str) -> Column:
    """Return a non-null boolean column, aliased to `status`, that is true on an exact match."""
    return F.col("status").eqNullSafe(status).alias(status)


def trip_outcomes(trips: DataFrame) -> DataFrame:
    """Select the cancellation history columns: trip, driver, request time and `cancelled`."""
    trip_uuid = F.col("uuid").alias("trip_uuid")
    return trips.select(trip_uuid, "driver_uuid", "request_at", has_status(CANCELLED))


def select_test_accounts(drivers: DataFrame) -> DataFrame:
    """Return the `driver_uuid` of every test account."""
    return drivers.filter("is_test_account").selectExpr("uuid AS driver_uuid")


def filter_real_trips(
    trips: DataFrame, drivers: DataFrame, like: Sample | None = None
) -> DataFrame:
    """Drop trips with a null driver or a test account. Unknown and unflagged drivers are kept."""
    with_driver = trips.filter("driver_uuid IS NOT NULL")
    test_accounts = Lookup.stored(select_test_accounts(drivers))
    return test_accounts.join(with_driver, ["driver_uuid"], "left_anti", like)


def filter_real_driver_totals(totals: DataFrame, drivers: DataFrame) -> DataFrame:
    """Apply the `filter_real_trips` rule to per-driver totals, which have far fewer rows to join."""
    test_accounts = Lookup.stored(select_test_accounts(drivers))
    with_driver = totals.filter("driver_uuid IS NOT NULL")
    return test_accounts.join_balanced(with_driver, ["driver_uuid"], "left_anti")


def deduplicate_trips(trips: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per `trip_uuid`, with the given columns.

    Rows that share a uuid are exact duplicates, so projecting first is safe and shuffles less data.
    """
    return trips.select(F.col("uuid").alias("trip_uuid"), *columns).distinct()


def city_timezone_lookup(cities: DataFrame) -> Lookup:
    """Build a city lookup keyed by `city_uuid`. `zone` is null unless the time zone is valid."""
    zone = valid_zone_or_null(cities.sparkSession, F.col("timezone")).alias("zone")
    return Lookup.stored(
        cities.select(
            F.col("uuid").alias("city_uuid"), "city_name", "country_name", zone
        )
    )


def with_local_time(
    trips: DataFrame, cities: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Inner join trips to their cities and add `local_request_at`, which may be null."""
    local_time = evaluate_once(to_local_time("request_at", "zone"))
    trips_with_city = city_timezone_lookup(cities).join(trips, ["city_uuid"], like=like)
    return trips_with_city.withColumn("local_request_at", local_time)


def trips_per_driver() -> Column:
    return F.expr(TRIPS_PER_DRIVER_SQL)
