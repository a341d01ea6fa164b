"""Reports computed solely from the incrementally maintained accident tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlens.functions.numbers import rate_per
from fleetlens.functions.times import month_start
from fleetlens.operators.aggregates import merge_totals
from fleetlens.plans.accidents.totals import CITY_MONTH_TABLE, accident_totals_upsert
from fleetlens.session import run_concurrently
from fleetlens.sources.sinks import OutputFolder
from fleetlens.streaming.accidents import SEGMENT_MONTHS_TABLE, stream_accident_rates

__all__ = ["stored_rate_trends"]


def stored_rate_trends(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update the city and segment tables, and report rolling twelve-month rates from them."""
    output = OutputFolder(spark, output).path
    run_concurrently(
        spark,
        lambda: accident_totals_upsert(spark, source, output),
        lambda: stream_accident_rates(spark, source, output),
    )
    return rate_trends(spark, output)


def rate_trends(spark: SparkSession, output: str) -> DataFrame:
    """Compute city and segment rates over a rolling twelve calendar months and the prior twelve.

    Reads only the output folder. `months` counts the months in the rolling window with reports.
    """
    results = OutputFolder(spark, output)
    dimension_totals = [
        results.published(table).select(
            F.lit(dimension).alias("dimension"),
            F.col(dimension).cast("string").alias("member"),
            month_start("month_ending").alias("month_start"),
            "accidents",
            "miles",
        )
        for dimension, table in {
            "city": CITY_MONTH_TABLE,
            "segment": SEGMENT_MONTHS_TABLE,
        }.items()
    ]
    keys = ["dimension", "member", "month_start"]
    month_index = F.year("month_start") * 12 + F.month("month_start")
    window = Window.partitionBy("dimension", "member").orderBy(month_index)
    rolling_window = window.rangeBetween(-11, 0)
    prior_window = window.rangeBetween(-23, -12)
    return merge_totals(dimension_totals, keys).select(
        *keys,
        F.count("*").over(rolling_window).cast("int").alias("months"),
        _rate_over_window(rolling_window).alias("rolling_rate"),
        _rate_over_window(prior_window).alias("prior_rate"),
    )


def _rate_over_window(window: WindowSpec) -> Column:
    return rate_per(F.sum("accidents").over(window), F.sum("miles").over(window))
