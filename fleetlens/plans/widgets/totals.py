"""Widget aggregations by state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numbers import finite_or_null, is_finite, sum_or_zero
from fleetlens.operators.aggregates import merge_totals, fill_missing_groups
from fleetlens.operators.filters import (
    first_matching_reason,
    has_valid_coordinates,
    split_valid_points,
)
from fleetlens.operators.quantiles import (
    TrimSide,
    approx_quantiles,
    grouped_quantiles,
    within_bounds,
)
from fleetlens.operators.splits import hash_sample
from fleetlens.plans.widgets.readings import (
    SKETCH_ACCURACY,
    TAIL_FRACTION,
    point_totals,
)
from fleetlens.plans.widgets.states import (
    trimmed_located_points,
    located_points,
    located_points_with_quantiles,
    state_names,
)
from fleetlens.session import run_concurrently
from fleetlens.sources.csv_files import csv_scan
from fleetlens.sources.sinks import OutputFolder, write_csv_report
from fleetlens.sources.tables import read_table
from fleetlens.sources.workspace import checkpoint, materialize

TOTALS_FILE = "state_totals.csv"


def region_totals(located_df: DataFrame) -> DataFrame:
    """Return `total_widgets` for each state with at least one point."""
    return located_df.groupBy("state").agg(F.sum("widgets").alias("total_widgets"))


def export_totals(totals: DataFrame, output_folder: OutputFolder) -> None:
    write_csv_report(
        totals.select("state", "total_widgets"),
        output_folder.child(TOTALS_FILE),
        ["state"],
    )


def read_exported_totals(output_folder: OutputFolder) -> DataFrame:
    schema = "state string, total_widgets double"
    return csv_scan(
        output_folder.spark, output_folder.child(TOTALS_FILE), schema, multi_line=True
    )


def state_widget_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tail: float = TAIL_FRACTION,
    side: TrimSide = "upper",
) -> DataFrame:
    """Sum the trimmed widgets by state and export the totals as `state_totals.csv`.

    Points with unusable coordinates are reported as `rejected_points` and do not stop the job.
    """
    output_folder = OutputFolder(spark, output)
    _, rejected_df = split_valid_points(read_table(spark, source, "widget_points"))
    _, totals = run_concurrently(
        spark,
        lambda: output_folder.publish("rejected_points", rejected_df),
        lambda: checkpoint(
            region_totals(trimmed_located_points(spark, source, tail, side))
        ),
    )
    export_totals(totals, output_folder)
    return totals


def widget_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile point counts and widget sums between the raw readings and the state totals."""
    located_df, (upper_bound,) = located_points_with_quantiles(
        spark, source, [1 - TAIL_FRACTION], keep_unmatched=True
    )
    widgets = finite_or_null(F.col("widgets"))
    outcomes = {
        "no_widgets": widgets.isNull(),
        "trimmed": ~within_bounds("widgets", high=upper_bound),
        "rejected": ~has_valid_coordinates(),
        "unmatched": F.col("state").isNull(),
        "matched": F.lit(True),
    }
    totals = located_df.groupBy(first_matching_reason(outcomes).alias("outcome")).agg(
        F.count("*").alias("points"), F.sum(widgets).alias("total_widgets")
    )
    return fill_missing_groups(totals, "outcome", outcomes)


def state_widget_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean, exact median, spread and upper tail of the untrimmed readings per state."""
    readings = materialize(_located_readings(spark, source).select("state", "widgets"))
    quantiles = grouped_quantiles(
        readings,
        ["state"],
        "widgets",
        q1=0.25,
        median=0.5,
        q3=0.75,
        upper_tail=1 - TAIL_FRACTION,
    )
    summary = readings.groupBy("state").agg(
        F.avg("widgets").alias("mean"),
        F.min("widgets").alias("minimum"),
        F.max("widgets").alias("maximum"),
    )
    stats = quantiles.join(summary.hint("merge"), "state").withColumnRenamed(
        "rows", "points"
    )
    iqr = (F.col("q3") - F.col("q1")).alias("iqr")
    return stats.select(
        "state", "points", "mean", "median", iqr, "minimum", "maximum", "upper_tail"
    )


def trim_effect_by_state(
    spark: SparkSession, source: str, *, tail: float = TAIL_FRACTION
) -> DataFrame:
    """Compare each state's total with no trimming, upper-tail trimming and two-sided trimming."""
    located_df, (low, high) = located_points_with_quantiles(
        spark, source, [tail, 1 - tail]
    )
    within_lower = within_bounds("widgets", low=low)
    within_upper = within_bounds("widgets", high=high)
    widgets = F.col("widgets")
    by_state = located_df.filter(is_finite("widgets")).groupBy("state")
    return by_state.agg(
        F.sum(widgets).alias("raw_total"),
        sum_or_zero(F.when(within_upper, widgets)).alias("upper_trim_total"),
        sum_or_zero(F.when(within_lower & within_upper, widgets)).alias(
            "both_trim_total"
        ),
        F.count_if(~within_lower).alias("points_below"),
        F.count_if(~within_upper).alias("points_above"),
    )


def merge_state_totals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write untrimmed state totals for each quarter, then merge all the stored quarters.

    `quarter_totals` is partitioned by quarter. A run overwrites only the quarters in its input,
    so reruns are idempotent and earlier quarters need not be reprocessed.
    """
    quarter = F.trunc(F.col("observed_at").cast("date"), "quarter").alias("quarter")
    totals = (
        _located_readings(spark, source).groupBy(quarter, "state").agg(*point_totals())
    )
    table = OutputFolder(spark, output).partitioned("quarter_totals", totals.schema)
    stored_df = table.write(totals, F.col("quarter"))
    quarterly_totals = stored_df.selectExpr(
        "state", "1 AS batches", "points", "total_widgets"
    )
    return merge_totals([quarterly_totals], ["state"])


def approx_trimmed_state_totals(
    spark: SparkSession, source: str, *, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Compute exact state totals after trimming at a single-pass approximate quantile."""
    points = read_table(spark, source, "widget_points")
    quantiles = approx_quantiles(points, [], "widgets", [1 - TAIL_FRACTION], accuracy)
    located_df, (upper_bound,) = run_concurrently(
        spark,
        lambda: _located_readings(spark, source),
        quantiles.selectExpr("estimates[0]").first,
    )
    in_bounds = within_bounds("widgets", high=upper_bound)
    return located_df.groupBy("state").agg(
        F.count("*").alias("points"),
        F.lit(upper_bound).cast("double").alias("cut_high"),
        F.count_if(in_bounds).alias("kept_points"),
        sum_or_zero(F.when(in_bounds, F.col("widgets"))).alias("total_widgets"),
    )


def sampled_state_totals(
    spark: SparkSession, source: str, *, probability: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate every state's total and its standard error from a sample of the trimmed points.

    Uses the Horvitz-Thompson estimator for Bernoulli sampling.
    """
    sample = hash_sample(
        trimmed_located_points(spark, source), "point_id", probability, seed
    )
    weight = 1 / probability
    estimates = sample.groupBy("state").agg(
        F.count("*").alias("sampled_points"),
        (weight * F.sum("widgets")).alias("estimated_widgets"),
        F.sqrt(weight * (weight - 1) * F.sum(F.col("widgets") ** 2)).alias(
            "standard_error"
        ),
    )
    return (
        state_names(spark, source)
        .select("state")
        .join(estimates, "state", "left")
        .fillna(0)
    )


def _located_readings(spark: SparkSession, source: str) -> DataFrame:
    return located_points(spark, source).filter(is_finite("widgets"))
