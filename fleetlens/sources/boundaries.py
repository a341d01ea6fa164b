"""Region boundaries, stored as one row per vertex.

A vertex has `record_no`, `polygon_no`, `ring_no`, `vertex_no`, `lng` and `lat`. Ring 0 is a
polygon's exterior and the other rings are holes. Rings are closed: the last vertex equals the first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RING_KEY = ["record_no", "polygon_no", "ring_no"]


def ring_edges(vertices: DataFrame) -> DataFrame:
    """Return one row per edge, from its lower endpoint (`x1`, `y1`) to its upper (`x2`, `y2`).

    This gives adjacent regions identical coordinates for a shared edge, regardless of winding order.
    """
    return directed_edges(vertices).drop("is_rising")


def directed_edges(vertices: DataFrame) -> DataFrame:
    """Return `ring_edges` plus `is_rising`, which is true if latitude increases in ring order."""
    edges = _with_next_vertex(vertices).filter("next_lng IS NOT NULL")
    start = "struct(lat AS y, lng AS x)"
    end = "struct(next_lat AS y, next_lng AS x)"
    edges = edges.selectExpr(
        "*", f"least({start}, {end}) AS a", f"greatest({start}, {end}) AS b"
    )
    endpoints = "a.x AS x1", "a.y AS y1", "b.x AS x2", "b.y AS y2"
    return edges.selectExpr(*_RING_KEY, *endpoints, "next_lat > lat AS is_rising")


def boundary_layer(vertices: DataFrame) -> DataFrame:
    """Return one row per record with its `shape`, planar `area` and the `perimeter` of all rings.

    A shape is an array of polygons, each an array of rings, each an array of (lng, lat).
    """
    vertex_pairs = _with_next_vertex(vertices.repartition("record_no"))
    rings = vertex_pairs.groupBy(*_RING_KEY).agg(
        _collect_ordered("vertex_no", F.struct("lng", "lat")),
        F.expr(
            "abs(sum((next_lng - lng) * (next_lat + lat))) / IF(ring_no = 0, 2, -2) AS area"
        ),
        F.expr("sum(hypot(next_lng - lng, next_lat - lat)) AS perimeter"),
    )
    sums = [
        F.expr(f"coalesce(sum({name}), 0D) AS {name}") for name in ("area", "perimeter")
    ]
    polygons = rings.groupBy("record_no", "polygon_no").agg(
        _collect_ordered("ring_no", "shape"), *sums
    )
    return polygons.groupBy("record_no").agg(
        _collect_ordered("polygon_no", "shape"), *sums
    )


def shape_vertices(shapes: DataFrame) -> DataFrame:
    """Explode each `shape` into vertex rows, keeping other columns. Inverse of `boundary_layer`."""
    passthrough_cols = shapes.drop("shape").columns
    exploded_df = shapes
    for index_col in ("polygon_no", "ring_no", "vertex_no"):
        exploded_df = exploded_df.select(
            *passthrough_cols, F.posexplode("shape").alias(index_col, "shape")
        )
        passthrough_cols = [*passthrough_cols, index_col]
    return exploded_df.select(*passthrough_cols, "shape.lng", "shape.lat")


def with_shape_measures(shapes: DataFrame) -> DataFrame:
    """Add the `polygons`, `rings` and `vertices` counts and the bounding box of each `shape`."""
    positions = "flatten(flatten(shape))"
    return shapes.selectExpr(
        "*",
        "CAST(array_size(shape) AS BIGINT) AS polygons",
        "CAST(array_size(flatten(shape)) AS BIGINT) AS rings",
        f"CAST(array_size({positions}) AS BIGINT) AS vertices",
        *[
            f"array_{bound}({positions}.{axis}) AS {bound}_{axis}"
            for bound in ("min", "max")
            for axis in ("lng", "lat")
        ],
    )


def _with_next_vertex(vertices: DataFrame) -> DataFrame:
    ring_window = Window.partitionBy(*_RING_KEY).orderBy("vertex_no")
    next_coords = {
        f"next_{axis}": F.lead(axis).over(ring_window) for axis in ("lng", "lat")
    }
    return vertices.withColumns(next_coords)


def _collect_ordered(order_col: str, value: Column | str) -> Column:
    indexed_value = F.named_struct(F.lit("number"), order_col, F.lit("part"), value)
    return F.sort_array(F.collect_list(indexed_value))["part"].alias("shape")
