"""Assign points to states using stored reverse geocoder responses instead of polygons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.evaluation import evaluate_once
from fleetlens.functions.geocoder import extract_admin_areas, parse_geocoder_results
from fleetlens.functions.numbers import sum_or_zero
from fleetlens.operators.filters import has_valid_coordinates
from fleetlens.operators.joins import Lookup, add_state_code
from fleetlens.operators.neighbours import find_nearest_target
from fleetlens.operators.quantiles import quantiles, within_bounds
from fleetlens.operators.skew import repartition_small_scan
from fleetlens.plans.widgets.readings import TAIL_FRACTION, trim_upper_tail
from fleetlens.plans.widgets.states import (
    trimmed_located_points,
    state_index,
    state_names,
)
from fleetlens.plans.widgets.totals import export_totals
from fleetlens.session import run_concurrently
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.tables import read_table
from fleetlens.sources.workspace import checkpoint, materialize

# Distances within this tolerance, in degrees, are treated as equal.
_DISTANCE_TOLERANCE = 1e-9


def parse_areas() -> Column:
    """Parse `response` into `areas`, which is null if the response is missing or unparseable."""
    return evaluate_once(extract_admin_areas(parse_geocoder_results("response"))).alias(
        "areas"
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Return `point_id`, `has_response` and the parsed `areas` for each row.

    These take a few bytes while a raw response takes kilobytes, so parse before joining or grouping.
    """
    has_response = F.col("response").isNotNull().alias("has_response")
    return responses.select("point_id", has_response, parse_areas())


def totals_by_area(geocoded_points: DataFrame) -> DataFrame:
    """Sum `widgets` for each state in `areas`. A point counts twice if it lists a state twice."""
    exploded_areas = geocoded_points.select("widgets", F.inline("areas"))
    return exploded_areas.groupBy("state").agg(
        F.count("*").alias("results"), F.sum("widgets").alias("total_widgets")
    )


def geocoded_state_totals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Sum the trimmed widgets by the states that stored answers name, as `state_totals.csv`.

    Points whose answer is missing or unreadable are reported as `failed_answers`.
    """
    responses, points = run_concurrently(
        spark,
        lambda: materialize(_load_parsed_responses(spark, source)),
        lambda: trim_upper_tail(read_table(spark, source, "widget_points")),
    )
    output_folder = OutputFolder(spark, output)
    failed_responses = responses.filter("areas IS NULL").selectExpr(
        "point_id", "IF(has_response, 'unreadable', 'no_response') AS reason"
    )
    output_folder.publish("failed_answers", failed_responses)
    totals = checkpoint(totals_by_area(_join_responses(points, responses)))
    export_totals(totals, output_folder)
    return totals


def geocoder_state_codes(spark: SparkSession, source: str) -> DataFrame:
    """Return every state in each stored response, with its postal code if the name is known."""
    exploded_areas = _load_parsed_responses(spark, source).select(
        "point_id", F.inline("areas")
    )
    with_codes = add_state_code(
        exploded_areas, "state", read_table(spark, source, "state_codes")
    )
    return with_codes.select("point_id", "result_no", "state", "state_code")


def geocoder_polygon_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Count geocoded points by their polygon's state and the first state in their response."""
    points = read_table(spark, source, "widget_points")
    geocoded_points = _join_responses(points, _load_first_states(spark, source))
    located_points = state_index(spark, source).join(
        geocoded_points, keep_unmatched=True
    )
    by_state_pair = located_points.groupBy(
        F.col("state").alias("polygon_state"), "geocoder_state"
    )
    counts = by_state_pair.agg(F.count("*").alias("points"))
    return counts.selectExpr("*", "polygon_state <=> geocoder_state AS agree")


def state_totals_with_fallback(spark: SparkSession, source: str) -> DataFrame:
    """Compute state totals by polygon, falling back to the geocoder for unmatched points."""
    located_points = trimmed_located_points(spark, source, keep_unmatched=True)
    # Pre-aggregate matched points. Only unmatched points keep their id for the join to responses.
    unmatched_id = F.when(F.col("state").isNull(), F.col("point_id")).alias("point_id")
    partial_totals = located_points.groupBy("state", unmatched_id).agg(
        F.sum("widgets").alias("widgets")
    )
    known_states = Lookup.stored(
        state_names(spark, source).selectExpr("state AS geocoder_state")
    )
    fallbacks = known_states.join(
        _load_first_states(spark, source), ["geocoder_state"], "left_semi"
    )
    resolved_totals = _join_responses(partial_totals, fallbacks, "left").selectExpr(
        "coalesce(state, geocoder_state) AS state",
        "point_id IS NOT NULL AS is_fallback",
        "widgets",
    )
    by_state = resolved_totals.filter("state IS NOT NULL").groupBy("state")
    return by_state.agg(
        F.sum("widgets").alias("total_widgets"),
        F.count_if("is_fallback").alias("fallback_points"),
        sum_or_zero(F.when(F.col("is_fallback"), F.col("widgets"))).alias(
            "fallback_widgets"
        ),
    )


def geocode_backlog(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the locations that still need geocoding as `backlog`, to avoid paying for any twice.

    A location is listed if it has a point left after trimming and none of its points has a
    parseable response.
    """
    points = read_table(spark, source, "widget_points")
    (upper_bound,) = quantiles(points, "widgets", [1 - TAIL_FRACTION])
    in_bounds = within_bounds("widgets", high=upper_bound)
    responses = _load_parsed_responses(spark, source).selectExpr(
        "point_id", "areas IS NOT NULL AS answered"
    )
    valid_points = _join_responses(
        points.filter(has_valid_coordinates()), responses, "left"
    )
    by_location = valid_points.groupBy("lat", "lng").agg(
        F.min(F.when(in_bounds, F.col("point_id"))).alias("first_point_id"),
        F.count_if(in_bounds).alias("points"),
        F.sum(F.when(in_bounds, F.col("widgets"))).alias("total_widgets"),
        F.bool_or("answered").alias("answered"),
    )
    backlog = by_location.filter("points > 0 AND answered IS NOT TRUE").selectExpr(
        "first_point_id",
        "lat",
        "lng",
        "points",
        "total_widgets",
        "answered IS NOT NULL AS tried",
    )
    return OutputFolder(spark, output).publish("backlog", backlog)


def nearest_geocoder_answer(
    spark: SparkSession, source: str, *, reach: float = 0.1
) -> DataFrame:
    """Reuse the nearest parseable response for each point without one.

    `reach` is the maximum planar distance in degrees. Ties are broken by the lowest point id, and
    `state` is the first state in that point's response, if any. The nearest neighbour search runs
    once per distinct location.
    """
    valid_points = read_table(spark, source, "widget_points").filter(
        has_valid_coordinates()
    )
    responses = _load_parsed_responses(spark, source).filter("areas IS NOT NULL")
    responses = responses.selectExpr(
        "point_id", "struct(point_id, get(areas, 0).state) AS target"
    )
    points = materialize(
        _join_responses(
            valid_points.select("point_id", "lng", "lat"), responses, "left"
        )
    )
    ungeocoded_points = points.filter("target IS NULL").drop("target")
    geocoded_by_location = points.filter("target IS NOT NULL").groupBy("lng", "lat")
    single_point_id = F.when(F.count("*") == 1, F.min("point_id")).alias("point_id")
    nearest = find_nearest_target(
        materialize(ungeocoded_points.groupBy("lng", "lat").agg(single_point_id)),
        materialize(geocoded_by_location.agg(F.min("target").alias("target"))),
        reach + _DISTANCE_TOLERANCE,
        _DISTANCE_TOLERANCE,
    )
    # Single-point locations keep their point id, so only the others need a join back to the points.
    single_point_matches = nearest.filter("point_id IS NOT NULL")
    multi_point_matches = Lookup.computed(
        nearest.filter("point_id IS NULL").drop("point_id")
    )
    matches = single_point_matches.unionByName(
        multi_point_matches.join(ungeocoded_points, ["lng", "lat"])
    )
    return matches.selectExpr(
        "point_id",
        "target.point_id AS source_point_id",
        f"IF(distance < {_DISTANCE_TOLERANCE}, 0, distance) AS distance",
        "target.state",
    )


def _load_parsed_responses(spark: SparkSession, source: str) -> DataFrame:
    responses = repartition_small_scan(read_table(spark, source, "geocode_responses"))
    return parse_responses(responses).distinct()


def _load_first_states(spark: SparkSession, source: str) -> DataFrame:
    return _load_parsed_responses(spark, source).selectExpr(
        "point_id", "get(areas, 0).state AS geocoder_state"
    )


def _join_responses(
    points: DataFrame, responses: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join on `point_id`, as both sides grow with the data and have one row per point."""
    return points.join(responses.hint("merge"), "point_id", how)
