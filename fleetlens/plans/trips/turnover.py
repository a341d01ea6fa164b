"""Monthly driver acquisition, retention and churn by city."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.times import month_start
from fleetlens.plans.trips.selection import filter_real_driver_totals
from fleetlens.sources.tables import read_table
from fleetlens.sources.workspace import checkpoint_with_metrics

_TURNOVER_CATEGORIES = ("new", "retained", "returned", "lapsed")


def driver_turnover(spark: SparkSession, source: str) -> DataFrame:
    """Count each city's new, retained, returned and lapsed real drivers by month (UTC).

    A driver is active in a city in every month with a trip request there, regardless of status. A
    month has a row if it has active or lapsed drivers, up to the last month in which any city has
    an active driver.
    """
    trips = read_table(spark, source, "trips").withColumn(
        "month_start", month_start("request_at")
    )
    driver_months = (
        trips.select("city_uuid", "driver_uuid", "month_start").dropna().distinct()
    )
    active_months = filter_real_driver_totals(
        driver_months, read_table(spark, source, "driver")
    )

    window = Window.partitionBy("city_uuid", "driver_uuid").orderBy("month_start")
    prev_active_month = F.lag("month_start").over(window)
    next_month = F.add_months("month_start", 1)
    is_retained = prev_active_month == F.add_months("month_start", -1)
    active_category = (
        F.when(prev_active_month.isNull(), "new")
        .when(is_retained, "retained")
        .otherwise("returned")
    )
    lapse_month = F.when(
        ~F.lead("month_start").over(window).eqNullSafe(next_month), next_month
    )
    transitions = active_months.withColumns(
        {"arrival": active_category, "lapse": lapse_month}
    ).selectExpr(
        "city_uuid",
        "stack(2, month_start, arrival, lapse, 'lapsed') AS (month_start, move)",
    )
    counts = [
        F.count_if(F.col("move") == category).alias(f"{category}_drivers")
        for category in _TURNOVER_CATEGORIES
    ]
    active_count = F.count_if(F.col("move") != "lapsed").alias("drivers")
    by_month, metrics = checkpoint_with_metrics(
        transitions.dropna()
        .groupBy("city_uuid", "month_start")
        .agg(active_count, *counts),
        last=F.max(F.when(F.col("drivers") > 0, F.unix_date("month_start"))),
    )
    return by_month.filter(F.unix_date("month_start") <= F.lit(metrics["last"]))
