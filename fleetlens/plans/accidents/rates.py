"""Accidents per million miles, pooled over cleaned reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numbers import rate_per
from fleetlens.functions.times import month_start
from fleetlens.operators.aggregates import aggregate_by_each_dimension, pooled_rate
from fleetlens.operators.joins import Lookup
from fleetlens.operators.series import last_observation, add_seasonal_decomposition
from fleetlens.plans.accidents.cleaning import clean_accident_reports
from fleetlens.sources.workspace import checkpoint

ACCIDENT_RATE_SQL = "accidents / miles * 1e6"

DIMENSIONS = {
    "month": "month_ending",
    "segment": "segment",
    "city": "city",
    "product": "product",
}


def exposure_totals() -> list[Column]:
    """Return aggregate expressions for total `accidents` and `miles`."""
    return [
        F.sum("reported_accidents").alias("accidents"),
        F.sum("miles").alias("miles"),
    ]


def with_accident_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn("accident_rate", rate_per("accidents", "miles"))


def monthly_rates(clean_reports: DataFrame, *series_keys: str) -> DataFrame:
    """Compute the pooled `accident_rate` by `series_keys` and `month_ending`."""
    rate = pooled_rate("reported_accidents", "miles").alias("accident_rate")
    return clean_reports.groupBy(*series_keys, "month_ending").agg(rate)


def rates_by_dimension(clean_reports: DataFrame) -> DataFrame:
    return with_accident_rate(
        aggregate_by_each_dimension(clean_reports, DIMENSIONS, *exposure_totals())
    )


def accident_rates_by_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Compute the accident rate separately by month, segment, city and product."""
    return rates_by_dimension(clean_accident_reports(spark, source))


def accident_rate_cube(spark: SparkSession, source: str) -> DataFrame:
    """Build a rate cube over year, segment, city and product. Null keys mark rolled-up dimensions."""
    group_keys = ["report_year", "segment", "city", "product"]
    reports = clean_accident_reports(spark, source).withColumn(
        "report_year", F.year("month_ending")
    )
    # Pre-aggregate to the finest grain because the cube expands each input row into 16 rows.
    base_totals = reports.groupBy(*group_keys).agg(
        F.count("*").alias("reports"), *exposure_totals()
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("reports", "accidents", "miles")]
    return with_accident_rate(base_totals.cube(*group_keys).agg(*sum_exprs))


def standardized_city_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compare each city's observed accidents with those expected for its segment and product mix.

    A city's crude rate can be high simply because much of its mileage is on high-risk products.
    `expected_accidents` applies the overall rate of each segment and product to the city's miles
    (indirect standardization), so an `accident_ratio` above 1 indicates a city effect. The ratio is
    null if no accidents are expected.
    """
    strata_keys = ["segment", "product"]
    reports = clean_accident_reports(spark, source)
    cells = checkpoint(reports.groupBy("city", *strata_keys).agg(*exposure_totals()))
    reference_rates = cells.groupBy(*strata_keys).agg(
        (F.sum("accidents") / F.sum("miles")).alias("per_mile")
    )
    by_city = Lookup.computed(reference_rates).join(cells, strata_keys).groupBy("city")
    city_totals = by_city.agg(
        F.sum("accidents").alias("accidents"),
        F.sum("miles").alias("miles"),
        F.sum(F.col("per_mile") * F.col("miles")).alias("expected_accidents"),
    )
    ratio = F.try_divide("accidents", "expected_accidents")
    return with_accident_rate(city_totals).withColumn("accident_ratio", ratio)


def latest_rate_per_series(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest reported month and its accident rate per segment/city/product series."""
    series_keys = ["segment", "city", "product"]
    series = monthly_rates(clean_accident_reports(spark, source), *series_keys)
    latest_rates = last_observation(
        series, series_keys, "month_ending", "accident_rate"
    )
    return latest_rates.withColumnRenamed("periods", "months")


def accident_rate_seasonality(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each product's monthly rate into trend and seasonality, then seasonally adjust it."""
    reports = clean_accident_reports(spark, source)
    by_month = reports.groupBy(
        "product", month_start("month_ending").alias("month_start")
    )
    series = by_month.agg(
        pooled_rate("reported_accidents", "miles").alias("accident_rate")
    )
    decomposition = add_seasonal_decomposition(
        series, ["product"], "month_start", "accident_rate"
    )
    return decomposition.withColumn(
        "adjusted_rate", F.col("accident_rate") - F.col("seasonal")
    )
