"""Profile widget readings, trim outliers and quarantine points with invalid coordinates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numbers import finite_or_null, is_finite
from fleetlens.operators.aggregates import fill_missing_groups
from fleetlens.operators.filters import split_valid_points
from fleetlens.operators.histogram import Histogram
from fleetlens.operators.quantiles import (
    TrimSide,
    approx_quantiles,
    quantile_positions,
    quantile_class,
    quantile_trim,
    quantiles,
    trims_lower_tail,
    interpolate_at_positions,
    within_bounds,
)
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.tables import read_table

# Fraction of readings in a tail of the distribution that is treated as measurement error.
TAIL_FRACTION = 0.005

# The quantiles that bound a map's seven colour classes.
CLASS_QUANTILES = (0, 0.3, 0.6, 0.75, 0.9, 0.95, 0.99, 1)

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

_QUARTILES = (0.25, 0.5, 0.75)


def trim_upper_tail(points_df: DataFrame) -> DataFrame:
    """Return the points used for totals: those with finite `widgets`, excluding the upper tail."""
    return quantile_trim(points_df, "widgets", TAIL_FRACTION)


def point_totals() -> list[Column]:
    """Return aggregate expressions for the `points` count and the `total_widgets` sum."""
    return [F.count("*").alias("points"), F.sum("widgets").alias("total_widgets")]


def trim_profile(
    points_df: DataFrame, tail: float = TAIL_FRACTION, side: TrimSide = "upper"
) -> tuple[DataFrame, Column]:
    """Return `raw` and `trimmed` widget statistics, and a predicate for the retained points.

    The trimmed values are a contiguous range of the sorted raw values, so both stages share one
    histogram.
    """
    histogram = Histogram(points_df, "widgets")
    positions = quantile_positions([tail, 1 - tail, *_QUARTILES], histogram.rows)
    lower_cutoff, upper_cutoff, *raw_quartiles = interpolate_at_positions(
        histogram, positions
    )
    lower_bound = lower_cutoff if trims_lower_tail(side) else None
    is_within_bounds = within_bounds("widgets", lower_bound, upper_cutoff)
    is_in_lower_tail = is_finite("widgets") & (F.col("widgets") < lower_bound)
    lower_tail_count = (
        0 if lower_bound is None else points_df.filter(is_in_lower_tail).count()
    )
    retained_count = histogram.rows_through(upper_cutoff) - lower_tail_count
    positions = [
        lower_tail_count + position
        for position in quantile_positions(_QUARTILES, retained_count)
    ]
    trimmed_quartiles = (
        interpolate_at_positions(histogram, positions)
        if retained_count > 0
        else [None] * 3
    )

    def build_stage_stats(
        stage: str, condition: Column, quartiles: list[float | None]
    ) -> Column:
        value = F.when(condition, F.col("widgets"))
        q1, median, q3 = map(_double_literal, quartiles)
        return F.struct(
            F.lit(stage).alias("stage"),
            F.count(value).alias("points"),
            F.avg(value).alias("mean"),
            median.alias("median"),
            (q3 - q1).alias("iqr"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
        )

    raw_stats = build_stage_stats("raw", is_finite("widgets"), raw_quartiles)
    trimmed_stats = build_stage_stats("trimmed", is_within_bounds, trimmed_quartiles)
    profile_df = points_df.agg(
        F.array(raw_stats, trimmed_stats).alias("stages")
    ).select(F.inline("stages"))
    cutoff_columns = {
        "cut_low": _double_literal(lower_cutoff),
        "cut_high": _double_literal(upper_cutoff),
    }
    return profile_df.withColumns(cutoff_columns), is_within_bounds


def widget_trim_profile(
    spark: SparkSession,
    source: str,
    *,
    tail: float = TAIL_FRACTION,
    side: TrimSide = "upper",
) -> DataFrame:
    """Return summary statistics for `widgets` before and after trimming, with the cutoffs.

    The lower cutoff is always reported, but applied only if `side` is `both`.
    """
    profile_df, _ = trim_profile(read_table(spark, source, "widget_points"), tail, side)
    return profile_df


def two_sided_widget_trim(
    spark: SparkSession, source: str, *, tail: float = TAIL_FRACTION
) -> DataFrame:
    """Return the points that remain after trimming both tails of the `widgets` distribution."""
    points_df = read_table(spark, source, "widget_points").select("point_id", "widgets")
    return quantile_trim(points_df, "widgets", tail, side="both")


def widget_quantile_classes(spark: SparkSession, source: str) -> DataFrame:
    """Bin all finite readings into the map's seven quantile classes and aggregate by class."""
    points_df = read_table(spark, source, "widget_points").filter(is_finite("widgets"))
    class_edges = quantiles(points_df, "widgets", CLASS_QUANTILES)
    map_class = quantile_class("widgets", class_edges).alias("map_class")
    totals_df = points_df.groupBy(map_class).agg(*point_totals())
    edges_array = F.array(*map(_double_literal, class_edges))
    classes_df = fill_missing_groups(
        totals_df, "map_class", range(len(class_edges) - 1)
    ).select(
        "map_class",
        edges_array[F.col("map_class")].alias("lower_edge"),
        edges_array[F.col("map_class") + 1].alias("upper_edge"),
        "points",
        "total_widgets",
    )
    return classes_df.filter("lower_edge IS NOT NULL")


def approx_widget_quantiles(
    spark: SparkSession, source: str, *, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Estimate the trim cutoffs, quartiles and median of `widgets` in a single pass."""
    probabilities = [TAIL_FRACTION, *_QUARTILES, 1 - TAIL_FRACTION]
    points_df = read_table(spark, source, "widget_points")
    estimates_df = approx_quantiles(points_df, [], "widgets", probabilities, accuracy)
    exploded_df = estimates_df.select(
        "*", F.posexplode(F.lit(probabilities)).alias("index", "probability")
    )
    return exploded_df.selectExpr(
        "probability", "rows AS points", "estimates[index] AS estimate"
    )


def rejected_widget_points(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine points with invalid coordinates in `rejected_points` and return them.

    Valid points are written unchanged to `accepted_points`.
    """
    valid_df, rejected_df = split_valid_points(
        read_table(spark, source, "widget_points")
    )
    output_folder = OutputFolder(spark, output)
    output_folder.publish("accepted_points", valid_df)
    widgets = finite_or_null(F.col("widgets")).alias("widgets")
    quarantined_df = output_folder.publish("rejected_points", rejected_df)
    return quarantined_df.select("point_id", "reason", "bad_field", widgets)


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")
