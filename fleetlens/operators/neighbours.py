"""Exact planar nearest-neighbour search for spatially skewed points."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.joins import Lookup
from fleetlens.operators.key_filter import KeyFilter
from fleetlens.operators.skew import task_count
from fleetlens.sources.workspace import materialize

_COORDINATE_COLUMNS = ("lng", "lat")
_CELL_COLUMNS = ("x", "y")
_GRID_SPLIT_FACTOR = 8
_MAX_CELL_INDEX = 2.0**62

# The Z-order curve has 2**31 steps per axis and spans 512 degrees. Values outside it are clamped.
_CURVE_STEP, _CURVE_MIDDLE = 2.0**-22, 2**30

# Shifts and masks that interleave a number's bits with zeros (Morton encoding).
_BIT_INTERLEAVE_MASKS = {
    16: 0x0000FFFF0000FFFF,
    8: 0x00FF00FF00FF00FF,
    4: 0x0F0F0F0F0F0F0F0F,
    2: 0x3333333333333333,
    1: 0x5555555555555555,
}

# Larger chunks leave fewer points near a chunk boundary, but need more comparisons per point.
_CHUNK_ROWS = 10_000
_DISTANCE_BATCH_SIZE = 2**15


def find_nearest_target(
    points: DataFrame, targets: DataFrame, max_distance: float, tolerance: float
) -> DataFrame:
    """Find the nearest `target` within `max_distance` of each point, and its `distance`.

    Both tables have `lng` and `lat`. `points` must be distinct, and `targets` must have one row per
    location. Targets within `tolerance` of the minimum distance tie, and the smallest `target` is
    chosen. Both tables are sorted together in Z-order, so most points find their nearest target in
    their own chunk regardless of density. The rest fall back to a grid search bounded by their best
    candidate's distance. Both tables are scanned twice, and `targets` once more per grid level.
    Other columns of `points`, such as an id, are preserved.
    """
    candidates = materialize(
        _find_nearest_by_z_order(points, targets, max_distance, tolerance)
    )
    resolved = candidates.filter(F.col("settled") & (F.col("distance") <= max_distance))
    unresolved = candidates.filter("NOT settled").select(*points.columns, "bound")
    grid_matches = _find_nearest_in_grid(unresolved, targets, max_distance, tolerance)
    return resolved.select(*grid_matches.columns).union(grid_matches)


def _find_nearest_by_z_order(
    points: DataFrame, targets: DataFrame, max_distance: float, tolerance: float
) -> DataFrame:
    """Find each point's nearest target in its Z-order chunk, flagging final results as `settled`.

    A result is final if no other target, in any chunk, can be within `bound` plus `tolerance`.
    Z-order is monotonic in each coordinate, so two corners of a square bound all its positions.
    """
    combined = targets.select(
        *_COORDINATE_COLUMNS, F.lit(True).alias("is_target"), "target"
    ).unionByName(
        points.withColumn("is_target", F.lit(False)), allowMissingColumns=True
    )
    sorted_df = (
        _with_z_order(combined, "position", F.lit(0))
        .repartitionByRange(
            task_count(points.sparkSession), "position", *_COORDINATE_COLUMNS
        )
        .sortWithinPartitions("position")
    )
    candidates = (
        _find_nearest_in_chunks(sorted_df, points.columns)
        .withColumn("distance", _distance(F.col("nearest")))
        .withColumn("bound", F.least("distance", F.lit(max_distance)))
    )
    radius = _search_radius(tolerance)
    candidates = _with_z_order(
        _with_z_order(candidates, "low", -radius), "high", radius
    )
    is_resolved = F.expr("start < low AND high < stop") & (F.col("runner_up") > radius)
    return candidates.select(
        *points.columns,
        "nearest.target",
        "distance",
        "bound",
        is_resolved.alias("settled"),
    )


def _with_z_order(df: DataFrame, output_column: str, offset: Column) -> DataFrame:
    """Add the Z-order position of each point after shifting it by `offset` along both axes."""
    for column, axis in zip(_CELL_COLUMNS, _COORDINATE_COLUMNS):
        index = _cell_index(F.col(axis) + offset, _CURVE_STEP, _CURVE_MIDDLE - 1)
        df = df.withColumn(column, index + _CURVE_MIDDLE)
    for shift, mask in _BIT_INTERLEAVE_MASKS.items():
        spread_bits = {
            column: F.expr(f"({column} | shiftleft({column}, {shift})) & {mask}")
            for column in _CELL_COLUMNS
        }
        df = df.withColumns(spread_bits)
    return df.withColumn(output_column, F.expr("shiftleft(x, 1) | y")).drop(
        *_CELL_COLUMNS
    )


def _find_nearest_in_chunks(
    sorted_df: DataFrame, point_columns: list[str]
) -> DataFrame:
    """Run a brute-force nearest-neighbour search within each chunk of consecutive rows.

    Returns each point's `point_columns`, its `nearest` target (if any), the second-nearest distance
    as `runner_up`, and the chunk's first and last Z-order positions as `start` and `stop`.
    """
    target_schema = sorted_df.select("target", *_COORDINATE_COLUMNS).schema.toNullable()
    schema = (
        sorted_df.select(*point_columns)
        .schema.toNullable()
        .add("nearest", target_schema)
    )
    schema = schema.add("runner_up", "double").add("start", "long").add("stop", "long")

    def search_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _CHUNK_ROWS):
                chunk = batch.slice(offset, _CHUNK_ROWS)
                is_target = chunk["is_target"].to_numpy(zero_copy_only=False)
                points = chunk.select(point_columns).filter(~is_target)
                targets = chunk.select(target_schema.names).filter(is_target)
                nearest_index, second_distance = _find_two_nearest(points, targets)
                chunk_bounds = [
                    pa.repeat(chunk["position"][i], len(points)) for i in (0, -1)
                ]
                match_columns = [
                    targets.to_struct_array().take(nearest_index),
                    second_distance,
                ]
                yield pa.record_batch(
                    [*points.columns, *match_columns, *chunk_bounds], schema.names
                )

    return sorted_df.mapInArrow(search_chunks, schema)


def _find_two_nearest(
    points: pa.RecordBatch, targets: pa.RecordBatch
) -> tuple[pa.Array, pa.Array]:
    """Return each point's nearest target index (or null) and its second-nearest distance."""
    nearest_index = np.zeros(len(points), np.int64)
    second_sq_distance = np.full(len(points), np.inf)
    if not len(targets):
        return pa.nulls(len(points), pa.int64()), pa.array(second_sq_distance)
    coordinates = [
        [np.asarray(batch[axis], np.float64) for batch in (points, targets)]
        for axis in _COORDINATE_COLUMNS
    ]
    batch_size = _DISTANCE_BATCH_SIZE // len(targets)
    for offset in range(0, len(points), batch_size):
        rows = slice(offset, offset + batch_size)
        with np.errstate(over="ignore"):
            sq_distances = np.add(
                *[
                    (point_coords[rows, None] - target_coords) ** 2
                    for point_coords, target_coords in coordinates
                ]
            )
        nearest_index[rows] = sq_distances.argmin(axis=1)
        sq_distances[np.arange(len(sq_distances)), nearest_index[rows]] = np.inf
        second_sq_distance[rows] = sq_distances.min(axis=1)
    return pa.array(nearest_index), pa.array(np.sqrt(second_sq_distance))


def _find_nearest_in_grid(
    points: DataFrame, targets: DataFrame, max_distance: float, tolerance: float
) -> DataFrame:
    """Like `find_nearest_target`, for points whose search radius is limited by their `bound`.

    The search uses a hierarchical grid, refined where targets are dense. A point visits only cells
    that could contain its nearest target, so it is never joined to every target in a dense area.
    """
    # Use a power of two so that cells nest exactly.
    cell_size = 2.0 ** math.ceil(math.log2(2 * max_distance + 4 * tolerance))
    cell_ranges = [
        F.sequence(
            *[
                _cell_index(F.col(axis) + sign * _search_radius(tolerance), cell_size)
                for sign in (-1, 1)
            ]
        )
        for axis in _COORDINATE_COLUMNS
    ]
    point_columns = points.drop("bound").columns
    pending = points.withColumn("x", F.explode(cell_ranges[0]))
    pending = pending.withColumn("y", F.explode(cell_ranges[1]))
    candidate_dfs = []
    while (pending_count := pending.count()) or not candidate_dfs:
        cell_filter = KeyFilter.of(pending, _CELL_COLUMNS, pending_count)
        pairs = Lookup.computed(
            _aggregate_subcells(targets, cell_size, cell_filter)
        ).join(pending, _CELL_COLUMNS)
        cell_size /= _GRID_SPLIT_FACTOR
        is_leaf = (F.col("targets") == 1) | F.lit(cell_size < tolerance / 1024)
        # A checkpoint would retain the join's size estimate, which is squared at each level.
        pairs = materialize(_prune_subcells(pairs, point_columns, tolerance))
        candidate_dfs.append(pairs.filter(is_leaf))
        pending = pairs.filter(~is_leaf).select(*point_columns, *_CELL_COLUMNS, "bound")
    min_distance = F.min("distance").over(Window.partitionBy(*point_columns))
    return (
        reduce(DataFrame.union, candidate_dfs)
        .withColumn("least", min_distance)
        .filter(
            (F.col("least") <= max_distance)
            & (F.col("distance") <= F.col("least") + tolerance)
        )
        .groupBy(*point_columns)
        .agg(F.min("target").alias("target"), F.min("distance").alias("distance"))
    )


def _search_radius(tolerance: float) -> Column:
    """Return the maximum distance at which a target can still be chosen, padded for rounding."""
    return (F.col("bound") + tolerance) * (1 + 1e-9)


def _distance(target: Column) -> Column:
    return F.hypot(*[F.col(axis) - target[axis] for axis in _COORDINATE_COLUMNS])


def _cell_index(
    coordinate: Column, cell_size: float, max_index: float = _MAX_CELL_INDEX
) -> Column:
    return F.floor(
        F.greatest(F.least(coordinate / cell_size, F.lit(max_index)), F.lit(-max_index))
    )


def _aggregate_subcells(
    targets: DataFrame, cell_size: float, cell_filter: KeyFilter | None
) -> DataFrame:
    """Collect each filtered cell's non-empty subcells, with their bounds and smallest target."""
    cell_indices = [
        _cell_index(F.col(axis), size)
        for size in (cell_size, cell_size / _GRID_SPLIT_FACTOR)
        for axis in _COORDINATE_COLUMNS
    ]
    keys = dict(zip((*_CELL_COLUMNS, "sub_x", "sub_y"), cell_indices))
    indexed = targets.withColumns(keys)
    subcell = F.struct(
        "sub_x",
        "sub_y",
        F.count("*").alias("targets"),
        F.min(F.struct("target", *_COORDINATE_COLUMNS)).alias("first"),
        *[
            F.expr(f"{agg}({axis}) AS {agg}_{axis}")
            for agg in ("min", "max")
            for axis in _COORDINATE_COLUMNS
        ],
    )
    subcells = (
        (cell_filter.passing(indexed) if cell_filter else indexed)
        .groupBy(*keys)
        .agg(subcell.alias("part"))
    )
    return subcells.groupBy(*_CELL_COLUMNS).agg(F.collect_list("part").alias("parts"))


def _prune_subcells(
    pairs: DataFrame, point_columns: list[str], tolerance: float
) -> DataFrame:
    """Drop subcells farther from a point than its nearest target so far, plus `tolerance`.

    Each cell's subcells are first pruned within their row, so that only a few are shuffled.
    """

    def distance_to_bbox(subcell: Column) -> Column:
        axis_bounds = [
            (subcell[f"min_{axis}"], F.col(axis), subcell[f"max_{axis}"])
            for axis in _COORDINATE_COLUMNS
        ]
        return F.hypot(
            *[
                F.greatest(low - coord, coord - high, F.lit(0))
                for low, coord, high in axis_bounds
            ]
        )

    radius = F.col("bound") + tolerance
    nearby_subcells = F.filter(
        "parts", lambda subcell: distance_to_bbox(subcell) <= radius
    )
    cell_min_distance = F.array_min(
        F.transform("parts", lambda subcell: _distance(subcell["first"]))
    )
    min_distance = F.min("distance").over(Window.partitionBy(*_COORDINATE_COLUMNS))
    subcell_columns = [
        "part.sub_x x",
        "part.sub_y y",
        "part.targets",
        "part.first.target",
    ]
    return (
        pairs.withColumn("parts", nearby_subcells)
        .withColumn("bound", F.least("bound", cell_min_distance))
        .withColumn("part", F.explode(nearby_subcells))
        .withColumns(
            {
                "gap": distance_to_bbox(F.col("part")),
                "distance": _distance(F.col("part.first")),
            }
        )
        .selectExpr(*point_columns, *subcell_columns, "bound", "gap", "distance")
        .withColumn("bound", F.least("bound", min_distance))
        .filter(F.col("gap") <= radius)
        .drop("gap")
    )
