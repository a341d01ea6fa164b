"""Build state boundaries and assign points to states with a point-in-polygon join.

Each point is assigned to the state with the lowest `record_no` whose shape strictly contains it,
using planar geometry. Points on borders, in holes or with invalid coordinates are unmatched.
Longitudes do not wrap at the antimeridian.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numbers import finite_or_null
from fleetlens.operators.filters import has_valid_coordinates
from fleetlens.operators.joins import Lookup
from fleetlens.operators.overlaps import PAIR_COLUMNS, Overlaps
from fleetlens.operators.quantiles import TrimSide, quantiles, quantile_trim_condition
from fleetlens.operators.spatial import RegionIndex, find_nearest_region
from fleetlens.plans.widgets.readings import TAIL_FRACTION
from fleetlens.session import run_concurrently
from fleetlens.sources.boundaries import boundary_layer, ring_edges, with_shape_measures
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.tables import read_table
from fleetlens.sources.workspace import materialize

_TOLERANCE = 1e-8


def state_names(spark: SparkSession, source: str) -> DataFrame:
    """Return the `state` name for each `record_no`."""
    return read_table(spark, source, "state_layer").selectExpr(
        "record_no", "state_name AS state"
    )


def state_index(spark: SparkSession, source: str) -> RegionIndex:
    """Build the spatial index used to assign a `state` to each point."""
    return RegionIndex(_state_edges(spark, source), ["state"])


def located_points(
    spark: SparkSession, source: str, keep_unmatched: bool = False
) -> DataFrame:
    """Join the widget points to state boundaries, adding `record_no` and `state`."""
    points_df = read_table(spark, source, "widget_points")
    return state_index(spark, source).join(points_df, keep_unmatched)


def located_points_with_quantiles(
    spark: SparkSession,
    source: str,
    probabilities: Sequence[float],
    keep_unmatched: bool = False,
) -> tuple[DataFrame, list[float | None]]:
    """Return `located_points` and the `widgets` quantiles over all points, matched or not."""
    located_df, quantile_values = run_concurrently(
        spark,
        lambda: located_points(spark, source, keep_unmatched),
        lambda: quantiles(
            read_table(spark, source, "widget_points"), "widgets", probabilities
        ),
    )
    return located_df, quantile_values


def trimmed_located_points(
    spark: SparkSession,
    source: str,
    tail: float = TAIL_FRACTION,
    side: TrimSide = "upper",
    keep_unmatched: bool = False,
) -> DataFrame:
    """Return `located_points` with finite `widgets`, excluding the upper tail or both tails."""
    located_df, is_within_bounds = run_concurrently(
        spark,
        lambda: located_points(spark, source, keep_unmatched),
        lambda: quantile_trim_condition(
            read_table(spark, source, "widget_points"), "widgets", tail, side
        ),
    )
    return located_df.filter(is_within_bounds)


def state_boundary_layer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build each state's shape from its vertices, write `state_shapes` and return geometry metrics.

    Bounding box, area and perimeter use planar geometry, with coordinates in degrees.
    """
    shapes_df = boundary_layer(read_table(spark, source, "state_vertices"))
    state_shapes_df = Lookup.stored(state_names(spark, source)).join(
        shapes_df, ["record_no"]
    )
    metrics_df = with_shape_measures(
        OutputFolder(spark, output).publish("state_shapes", state_shapes_df)
    )
    count_columns = ["polygons", F.expr("rings - polygons AS holes"), "vertices"]
    bbox_columns = ["min_lng", "min_lat", "max_lng", "max_lat"]
    return metrics_df.select(
        "record_no", "state", *count_columns, *bbox_columns, "area", "perimeter"
    )


def point_state_assignment(spark: SparkSession, source: str) -> DataFrame:
    """Assign each point to the first state that strictly contains it, dropping unmatched points."""
    return located_points(spark, source).select("point_id", "record_no", "state")


def nearest_state_for_unmatched(
    spark: SparkSession, source: str, *, reach: float = 0.5
) -> DataFrame:
    """Assign unmatched coastal and border points to the nearest state within `reach` degrees."""
    located_df = located_points(spark, source, keep_unmatched=True)
    unmatched_df = located_df.filter(F.isnull("state") & has_valid_coordinates())
    points_df = materialize(unmatched_df.select("point_id", "lng", "lat"))
    nearest_df = find_nearest_region(
        points_df, _state_edges(spark, source), ["state"], reach
    )
    return nearest_df.select("point_id", "state", "distance")


def swapped_coordinate_points(spark: SparkSession, source: str) -> DataFrame:
    """Find unmatched points that match a state once latitude and longitude are swapped.

    Returns the corrected `lat` and `lng`.
    """
    region_index = state_index(spark, source)
    located_df = region_index.join(
        read_table(spark, source, "widget_points"), keep_unmatched=True
    )
    swapped_df = located_df.filter("state IS NULL").selectExpr(
        "point_id", "lng AS lat", "lat AS lng"
    )
    return region_index.join(swapped_df).drop("record_no")


def state_overlap_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of states that touch or overlap, and count the points on or inside both.

    `contested_points` counts points whose assignment depends only on the `record_no` tie-breaker.
    Lengths and areas use planar geometry in degrees, and values below 1e-8 are reported as 0.
    A point can be counted in multiple pairs.
    """
    state_lookup = Lookup.stored(state_names(spark, source))
    vertices_df = state_lookup.join(
        read_table(spark, source, "state_vertices"), ["record_no"], "left_semi"
    )
    overlaps = Overlaps(vertices_df)
    is_contested = ~F.col("on_border")
    points_by_pair = overlaps.claims(
        read_table(spark, source, "widget_points")
    ).groupBy(*PAIR_COLUMNS)
    contested_widgets = F.when(is_contested, finite_or_null(F.col("widgets")))
    counts_df = points_by_pair.agg(
        F.count_if("on_border").alias("border_points"),
        F.count_if(is_contested).alias("contested_points"),
        F.sum(contested_widgets).alias("contested_widgets"),
    )
    thresholded_metrics = {
        column_name: F.when(F.col(column_name) >= _TOLERANCE, F.col(column_name))
        for column_name in ("border_length", "overlap_area")
    }
    return (
        overlaps.pairs()
        .withColumns(thresholded_metrics)
        .join(counts_df.hint("merge"), PAIR_COLUMNS, "left")
        .fillna(0)
    )


def _state_edges(spark: SparkSession, source: str) -> DataFrame:
    edges_df = ring_edges(read_table(spark, source, "state_vertices"))
    return Lookup.stored(state_names(spark, source)).join(edges_df, ["record_no"])
