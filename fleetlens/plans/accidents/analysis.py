"""End-to-end accident analysis pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.aggregates import pooled_rate
from fleetlens.plans.accidents.cleaning import (
    MAX_ACCIDENT_RATE,
    validate_reports,
    select_valid_reports,
)
from fleetlens.plans.accidents.features import TRAIN_FRACTION
from fleetlens.plans.accidents.forecasts import history_with_forecast
from fleetlens.plans.accidents.models import evaluate_random_holdout
from fleetlens.plans.accidents.rates import rates_by_dimension
from fleetlens.plans.accidents.spread import product_boxes
from fleetlens.plans.deliveries import ACCIDENT_CSV, ACCIDENT_FEED
from fleetlens.session import run_concurrently
from fleetlens.sources.csv_files import feed_records
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.workspace import materialize


def accident_analysis_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
    rate_limit: float = MAX_ACCIDENT_RATE,
) -> DataFrame:
    """Build rates, box plot statistics, a forecast and an evaluated ridge model from accident CSVs.

    Reads the latest uploads, or the CSV path given by `files`. Writes `rates`, `product_boxes`,
    `monthly_forecast`, `rate_model` and `test_predictions`, and returns a one-row summary.
    """
    raw_df = feed_records(spark, source, ACCIDENT_FEED, ACCIDENT_CSV, files)
    validated_df = materialize(
        validate_reports(raw_df, rate_limit).drop(*map(str.lower, ACCIDENT_CSV))
    )
    clean_df = select_valid_reports(validated_df)

    output_folder = OutputFolder(spark, output)
    rates, _, monthly_rates, test_r2 = run_concurrently(
        spark,
        lambda: output_folder.publish("rates", rates_by_dimension(clean_df)),
        lambda: output_folder.publish("product_boxes", product_boxes(clean_df)),
        lambda: output_folder.publish(
            "monthly_forecast", history_with_forecast(clean_df)
        ),
        lambda: _train_and_publish_model(clean_df, output_folder),
    )

    forecast = monthly_rates.filter("is_forecast")
    next_month = forecast.select(F.struct("month_ending", "accident_rate")).scalar()
    counts = validated_df.selectExpr(
        "count(*) AS raw_reports", "count_if(reason IS NULL) AS clean_reports"
    )
    overall_aggs = [
        F.count("*").alias("months"),
        pooled_rate("accidents", "miles").alias("rate"),
    ]
    overall_stats = (
        rates.filter("dimension = 'month'").agg(F.struct(*overall_aggs)).scalar()
    )
    return counts.select(
        "*",
        overall_stats["months"].alias("months"),
        overall_stats["rate"].alias("overall_rate"),
        next_month["month_ending"].alias("forecast_month"),
        next_month["accident_rate"].alias("forecast_rate"),
        F.floor(F.col("clean_reports") * TRAIN_FRACTION).alias("train_reports"),
        F.lit(test_r2).cast("double").alias("test_r2"),
    )


def _train_and_publish_model(
    clean_df: DataFrame, output_folder: OutputFolder
) -> float | None:
    """Train the model, write its coefficients and test predictions, and return test R-squared."""
    predictions, model, test_r2 = evaluate_random_holdout(clean_df, "record_id")
    output_folder.publish("rate_model", model.coefficients())
    output_folder.publish(
        "test_predictions", predictions.filter("NOT is_train").drop("is_train")
    )
    return test_r2
