"""Trip and driver volume metrics by city and time period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import percent
from fleetlens.functions.times import month_start
from fleetlens.operators.aggregates import (
    approx_distinct_cube,
    merge_totals,
    fraction_where,
)
from fleetlens.operators.filters import local_time_filter, time_range_filter
from fleetlens.operators.joins import exclude_keys
from fleetlens.plans.trips.selection import (
    CANCELLED,
    COMPLETED,
    city_timezone_lookup,
    select_test_accounts,
    has_status,
    filter_real_driver_totals,
    filter_real_trips,
    trips_per_driver,
    with_local_time,
    deduplicate_trips,
)
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.tables import read_table

# The home country, as spelled in the city table.
HOME_COUNTRY = "United State"

COMPLETED_PERIOD = ("2016-01-01 00:00:00", "2016-12-31 23:59:59")
CITY_PERIOD = ("2017-01-01 00:00:00", "2017-01-31 23:59:59")
LARGE_CITY_TRIPS = 100_000


def real_driver_share(
    spark: SparkSession, source: str, *, truncate: bool = False
) -> DataFrame:
    """Compute the percentage of driver accounts that are not test accounts.

    An account with a null flag counts toward the total but not toward the real drivers.
    """
    counts = read_table(spark, source, "driver").selectExpr(
        "count(*) AS drivers", "count_if(NOT is_test_account) AS real_drivers"
    )
    share = percent(F.col("real_drivers"), "drivers", truncate)
    return counts.withColumn("not_test_driver_percentage", share)


def completed_trip_count(
    spark: SparkSession,
    source: str,
    *,
    start: str = COMPLETED_PERIOD[0],
    end: str = COMPLETED_PERIOD[1],
) -> DataFrame:
    """Count the trips completed in a period (UTC, inclusive), excluding test accounts."""
    completed = read_table(spark, source, "trips").filter(F.col("status") == COMPLETED)
    in_period = time_range_filter(completed, "completed_at", start, end).select(
        "driver_uuid"
    )
    test_accounts = select_test_accounts(read_table(spark, source, "driver"))
    non_test_trips = exclude_keys(in_period, "driver_uuid", test_accounts)
    return non_test_trips.agg(F.count("*").alias("completed_trips"))


def trips_per_driver_by_city(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    country: str = HOME_COUNTRY,
    start: str = CITY_PERIOD[0],
    end: str = CITY_PERIOD[1],
    threshold: int = LARGE_CITY_TRIPS,
) -> DataFrame:
    """Compute trips per active driver in each of a country's cities, for a period in local time.

    All statuses and accounts are included, and cities that share a name are grouped together. All
    cities are returned. Those with more than `threshold` trips are written to `large_city_report`.
    """
    cities = read_table(spark, source, "city").filter(F.col("country_name") == country)
    trips_with_city = city_timezone_lookup(cities).join(
        read_table(spark, source, "trips"), ["city_uuid"]
    )
    in_period = local_time_filter(trips_with_city, "request_at", "zone", start, end)
    counts = in_period.groupBy("city_name").agg(
        F.count("*").alias("trips"), F.count_distinct("driver_uuid").alias("drivers")
    )
    is_large = (F.col("trips") > threshold).alias("above_threshold")
    output_folder = OutputFolder(spark, output)
    by_city = output_folder.publish(
        "trips_per_driver", counts.select("*", trips_per_driver(), is_large)
    )
    report = by_city.filter("above_threshold").select(
        "average_trip_per_driver", "city_name"
    )
    output_folder.publish("large_city_report", report)
    return by_city


def trips_in_local_time(spark: SparkSession, source: str) -> DataFrame:
    """Return each trip in a known city, with its request time in that city's time zone."""
    trips, cities = (read_table(spark, source, name) for name in ("trips", "city"))
    return with_local_time(trips, cities).selectExpr(
        "uuid AS trip_uuid",
        "city_name",
        "country_name",
        "local_request_at",
        "CAST(local_request_at AS DATE) AS local_date",
    )


def busy_city_months(spark: SparkSession, source: str) -> DataFrame:
    """Return the city-months (UTC) with above-average trip counts, and their share of all trips."""
    trips = read_table(spark, source, "trips").filter(
        "city_uuid IS NOT NULL AND request_at IS NOT NULL"
    )
    counts = trips.groupBy(
        "city_uuid", month_start("request_at").alias("month_start")
    ).agg(F.count("*").alias("trips"))
    overall_stats = counts.selectExpr(
        "struct(avg(trips) AS mean, sum(trips) AS trips)"
    ).scalar()
    counts_with_stats = counts.withColumn("overall", overall_stats).select(
        *counts.columns,
        F.col("overall.mean").alias("mean_trips"),
        percent(F.col("trips"), "overall.trips").alias("trip_percentage"),
    )
    return counts_with_stats.filter("trips > mean_trips")


def city_month_trip_metrics(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish trips, drivers, completions and cancellations for each city and local month.

    Counts deduplicated real trips. The `city_month_metrics` table is partitioned by month, and a
    run overwrites only the partitions for the months it covers.
    """
    trips, drivers, cities = (
        read_table(spark, source, name) for name in ("trips", "driver", "city")
    )
    group_keys = ["city_uuid", "month_start"]
    unique_trips = deduplicate_trips(
        _with_valid_local_time(trips, cities).withColumn(
            "month_start", month_start("local_request_at")
        ),
        *group_keys,
        "driver_uuid",
        has_status(COMPLETED),
        has_status(CANCELLED),
    )
    by_driver = unique_trips.groupBy(*group_keys, "driver_uuid").agg(
        F.count("*").alias("trips"),
        F.lit(1).alias("drivers"),
        F.count_if(COMPLETED).alias("completed"),
        F.count_if(CANCELLED).alias("cancelled"),
    )
    counts = merge_totals(
        [filter_real_driver_totals(by_driver, drivers).drop("driver_uuid")], group_keys
    )
    metrics = counts.select(
        "*", trips_per_driver(), F.expr("cancelled / trips AS pct_cancelled")
    )
    table = OutputFolder(spark, output).partitioned(
        "city_month_metrics", metrics.schema
    )
    return table.write(metrics.hint("rebalance", "month_start"), F.col("month_start"))


def local_hour_demand(spark: SparkSession, source: str) -> DataFrame:
    """Compute real trip counts and cancellation rates by city, local weekday (Monday=1) and hour."""
    trips, drivers, cities = (
        read_table(spark, source, name) for name in ("trips", "driver", "city")
    )
    unique_trips = deduplicate_trips(
        _with_valid_local_time(filter_real_trips(trips, drivers), cities),
        "city_uuid",
        F.expr("weekday(local_request_at) + 1 AS local_weekday"),
        F.expr("hour(local_request_at) AS local_hour"),
        has_status(CANCELLED),
    )
    by_hour = unique_trips.groupBy("city_uuid", "local_weekday", "local_hour").agg(
        F.count("*").alias("trips"), fraction_where(CANCELLED).alias("pct_cancelled")
    )
    city_total = F.sum("trips").over(Window.partitionBy("city_uuid"))
    return by_hour.withColumn("city_share", F.col("trips") / city_total)


def approx_active_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct drivers by city and UTC month. A null key marks a rollup over that key."""
    trips = read_table(spark, source, "trips").select(
        "city_uuid", month_start("request_at").alias("month_start"), "driver_uuid"
    )
    cube = approx_distinct_cube(
        trips.dropna(), ["city_uuid", "month_start"], "driver_uuid"
    )
    return cube.withColumnsRenamed({"rows": "trips", "entities": "drivers"}).select(
        "*", trips_per_driver()
    )


def _with_valid_local_time(trips: DataFrame, cities: DataFrame) -> DataFrame:
    return with_local_time(trips, cities).filter("local_request_at IS NOT NULL")
