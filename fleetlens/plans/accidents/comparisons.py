"""Confidence intervals, change decomposition and sensitivity analysis for accident rates."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import MILLION
from fleetlens.operators.aggregates import aggregate_by_each_dimension, pooled_rate
from fleetlens.operators.autoregression import ar_forecast
from fleetlens.operators.bootstrap import BLOCKS, random_block, ratio_intervals
from fleetlens.operators.joins import Lookup
from fleetlens.operators.linear_model import aggregate_level_cells, r2_score
from fleetlens.operators.ridge import fit_ridge
from fleetlens.plans.accidents.cleaning import clean_accident_reports
from fleetlens.plans.accidents.features import FEATURES, report_features
from fleetlens.plans.accidents.forecasts import AR_ORDER
from fleetlens.plans.accidents.models import ALPHA
from fleetlens.plans.accidents.rates import (
    DIMENSIONS,
    exposure_totals,
    with_accident_rate,
)
from fleetlens.session import run_concurrently
from fleetlens.sources.workspace import checkpoint, materialize


def accident_rate_intervals(
    spark: SparkSession,
    source: str,
    *,
    level: float = 0.95,
    draws: int = 1000,
    min_reports: int = 30,
    blocks: int = BLOCKS,
    seed: int = 0,
) -> DataFrame:
    """Compute bootstrap confidence intervals for the rate by month, segment, city and product.

    Bounds are null for dimension members with fewer than `min_reports` reports. Each member's
    reports are pre-aggregated into `blocks` random blocks, which are then resampled. With
    `blocks=0`, individual reports are resampled, and each member is processed in a single task.
    """
    reports = clean_accident_reports(spark, source).select(
        "*", random_block("row_id", seed, blocks)
    )
    row_count = F.count("*").alias("rows")
    block_totals = aggregate_by_each_dimension(
        reports, DIMENSIONS, row_count, *exposure_totals(), within=["block"]
    )
    group_keys = ["dimension", "member"]
    has_min_reports = F.col("rows") >= min_reports
    return ratio_intervals(
        block_totals, group_keys, "accidents", "miles", level, draws
    ).select(
        *group_keys,
        F.col("rows").alias("reports"),
        (F.col("ratio") * MILLION).alias("accident_rate"),
        *[
            F.when(has_min_reports, F.col(bound) * MILLION).alias(f"rate_{bound}")
            for bound in ("low", "high")
        ],
    )


def accident_rate_change_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Decompose the year-over-year change in the overall rate into mix and rate effects.

    For each segment, city and product, `mix_effect` is the change in its mileage share times its
    mean rate, and `rate_effect` is the change in its rate times its mean share. A member missing
    from one of the two years uses the other year's rate. The effects within each dimension sum to
    the total change.
    """
    reports = clean_accident_reports(spark, source).withColumn(
        "year", F.year("month_ending")
    )
    dimensions = {name: name for name in FEATURES}
    totals = checkpoint(
        aggregate_by_each_dimension(
            reports, dimensions, *exposure_totals(), within=["year"]
        )
    )
    yearly_miles = totals.groupBy("dimension", "year").agg(
        F.sum("miles").alias("all_miles")
    )
    year_window = Window.partitionBy("dimension").orderBy("year")
    year = F.col("year")
    comparison_years = F.array(
        F.when(F.lag(year).over(year_window) == year - 1, year),
        F.when(F.lead(year).over(year_window) == year + 1, year + 1),
    )
    yearly_miles = yearly_miles.withColumn("report_year", comparison_years)
    yearly_miles = yearly_miles.withColumn(
        "report_year", F.explode(F.array_compact("report_year"))
    )
    yearly_rates = Lookup.computed(yearly_miles).join(
        with_accident_rate(totals), ["dimension", "year"]
    )
    sign = F.when(year == F.col("report_year"), 1).otherwise(-1)
    mileage_share = F.col("miles") / F.col("all_miles")
    rate = F.col("accident_rate")
    rate_change = F.when(F.count("*") == 2, F.sum(sign * rate)).otherwise(0.0)
    return yearly_rates.groupBy("report_year", "dimension", "member").agg(
        (F.sum(sign * mileage_share) * F.avg(rate)).alias("mix_effect"),
        (rate_change * F.sum(mileage_share) / 2).alias("rate_effect"),
    )


def outlier_limit_sensitivity(
    spark: SparkSession, source: str, *, limits: Sequence[int] = (500, 1000, 2000, 4000)
) -> DataFrame:
    """Measure how the outlier limit affects the overall rate, the forecast and the ridge fit.

    Returns one row per limit, plus a row with a null limit that retains all outliers. Reports are
    bucketed by rate, using the limits as boundaries, and aggregated once. Each limit then combines
    the buckets below it.
    """
    limits = [*sorted(set(limits) - {None}), None]
    outlier_flags = [
        (F.col("accident_rate") >= limit).cast("int") for limit in limits[:-1]
    ]
    valid_reports = report_features(
        clean_accident_reports(spark, source, rate_limit=None)
    )
    reports = materialize(
        valid_reports.withColumn("band", sum(outlier_flags, F.lit(0)))
    )
    cells = checkpoint(
        aggregate_level_cells(reports, ["band", *FEATURES], "accident_rate")
    )

    def fit_and_score(limit_index: int) -> float | None:
        inlier_cells = cells.filter(F.col("band") <= limit_index)
        return (
            fit_ridge(inlier_cells, FEATURES, ALPHA)
            .predict(inlier_cells)
            .agg(r2_score())
            .first()[0]
        )

    limit_indices = range(len(limits))
    scores = run_concurrently(
        spark, *[partial(fit_and_score, index) for index in limit_indices]
    )
    columns = [
        pa.array(limit_indices),
        pa.array(limits, pa.int32()),
        pa.array(scores, pa.float64()),
    ]
    fit_scores = spark.createDataFrame(
        pa.table(columns, ["choice", "rate_limit", "fit_r2"])
    )

    by_month = reports.groupBy("band", "month_ending")
    monthly_totals = checkpoint(
        by_month.agg(F.count("*").alias("reports"), *exposure_totals())
    )
    inlier_totals = monthly_totals.withColumn(
        "choice", F.explode(F.sequence("band", F.lit(limit_indices[-1])))
    )
    rate = pooled_rate("accidents", "miles")
    totals = inlier_totals.groupBy("choice").agg(
        F.sum("reports").alias("kept"), rate.alias("overall_rate")
    )
    series = inlier_totals.groupBy("choice", "month_ending").agg(
        rate.alias("forecast_rate")
    )
    forecasts = ar_forecast(
        series, ["choice"], "month_ending", "forecast_rate", AR_ORDER
    )
    summary = (
        fit_scores.join(totals, "choice", "left")
        .join(forecasts, "choice", "left")
        .fillna({"kept": 0})
    )
    valid_count = monthly_totals.selectExpr("coalesce(sum(reports), 0)").scalar()
    return summary.select(
        "rate_limit",
        F.col("kept").alias("kept_reports"),
        (valid_count - F.col("kept")).alias("outliers"),
        "overall_rate",
        "forecast_rate",
        "fit_r2",
    )
