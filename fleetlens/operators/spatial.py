"""Planar spatial joins between points and regions, implemented as equi-joins on grid cells.

Regions are represented by their ring edges (see `fleetlens.sources.boundaries.ring_edges`). Points
have `lng` and `lat`, which are treated as planar coordinates with no wraparound. The test for
whether a point is inside, outside or on a ring is exact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.evaluation import evaluate_once
from fleetlens.functions.geometry import is_left_of
from fleetlens.operators.joins import Lookup

# In degrees. Smaller cells make the index larger and leave fewer points near an edge.
CELL_SIZE = 0.25
CELL_COLUMNS = ["_column", "_row"]

# Distances that differ by less than this are treated as equal.
DISTANCE_TOLERANCE = 1e-9

# The index is small but CPU-intensive to build, and AQE would coalesce the work into one task.
_INDEX_PARTITIONS = 8

_RING_KEY = ["record_no", "polygon_no", "ring_no"]

# Edge `e` is oriented upwards, so a rightward ray crosses it if the point lies to its left.
_IS_LEFT = is_left_of(("lng", "lat"), ("e.x1", "e.y1"), ("e.x2", "e.y2"))
_IS_ABOVE_EXIT = "coalesce(e.exit_y <= lat, false)"

# Whether the point is on the region's side of a ring; null if it is on the ring itself. On
# booleans, `>` acts as AND NOT, except that it always propagates that null.
POINT_WITHIN_RING = f"""
    aggregate(ring.edges, ring.within, (within, e) -> within != CASE
        WHEN lat < e.y1 THEN false
        WHEN lat > e.y2 THEN e.exit_y IS NOT NULL
        WHEN lng > greatest(e.x1, e.x2) THEN {_IS_ABOVE_EXIT}
        WHEN lng < least(e.x1, e.x2) THEN (lat < e.y2) != {_IS_ABOVE_EXIT}
        ELSE ({_IS_LEFT} > (lat = e.y2)) != {_IS_ABOVE_EXIT}
    END)"""

_FIRST_CONTAINING_REGION = f"""
    coalesce(
        _certain,
        get(filter(_polygons, p -> forall(p.rings, ring -> {POINT_WITHIN_RING})), 0).region)"""


class RegionIndex:
    """A spatial index mapping each grid cell to its intersecting polygons and their nearby edges.

    Uses ray casting: a point is inside a ring if a rightward ray from it crosses the ring an odd
    number of times. The edges to the right of the point's grid column form chains, and a chain is
    crossed an odd number of times if and only if exactly one endpoint is at or below the point.
    Those endpoints are where the ring exits the column. The test therefore needs only the
    precomputed count of exits below the cell and the few edges in the cell, regardless of ring
    length. Cells that no edge touches need no test.

    Points are not shuffled as long as the index is small enough to broadcast.
    """

    def __init__(
        self, edges: DataFrame, label_cols: Sequence[str], cell_size: float = CELL_SIZE
    ) -> None:
        """`label_cols` are the columns of `edges` that describe a record, such as its name."""
        self._cell_size = cell_size
        is_interior_cell = "size(polygons[0].rings) = 0"
        self._cells = Lookup.computed(
            polygons_by_cell(edges, label_cols, cell_size).selectExpr(
                *CELL_COLUMNS,
                f"IF({is_interior_cell}, polygons[0].region, NULL) AS _certain",
                f"IF({is_interior_cell}, NULL, polygons) AS _polygons",
            )
        )

    def join(self, points: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        """Add the lowest `record_no` that strictly contains each point, along with its labels.

        Points on borders, in holes or with invalid coordinates do not match. Unmatched points are
        dropped, or kept with nulls if `keep_unmatched` is set.
        """
        join_type = "left" if keep_unmatched else "inner"
        candidates = self._cells.join(
            with_cell(points, self._cell_size), CELL_COLUMNS, join_type
        )
        matched = candidates.withColumn(
            "_region", evaluate_once(F.expr(_FIRST_CONTAINING_REGION))
        )
        if not keep_unmatched:
            matched = matched.filter("_region IS NOT NULL")
        return matched.select(*points.columns, "_region.*")


def with_cell(points: DataFrame, cell_size: float = CELL_SIZE) -> DataFrame:
    """Add each point's `CELL_COLUMNS`, which are null for invalid coordinates."""
    cell_exprs = [
        f"{_cell_index_sql(axis, cell_size)} AS {name}"
        for name, axis in zip(CELL_COLUMNS, ("lng", "lat"))
    ]
    return points.selectExpr("*", *cell_exprs)


def edges_by_cell(edges: DataFrame, cell_size: float = CELL_SIZE) -> DataFrame:
    """Explode each edge into one row per grid cell that its bounding box overlaps."""
    return _explode_cells(
        edges, ("least(x1, x2)", "greatest(x1, x2)"), ("y1", "y2"), cell_size
    )


def polygons_by_cell(
    edges: DataFrame, label_cols: Sequence[str], cell_size: float = CELL_SIZE
) -> DataFrame:
    """Return the sorted candidate `polygons` per cell, each with its `region` and local `rings`."""
    by_polygon = _rings_by_cell(edges, label_cols, cell_size).groupBy(
        *CELL_COLUMNS, *_RING_KEY[:2], *label_cols
    )
    polygons = by_polygon.agg(
        F.expr("collect_list(IF(edges IS NULL, NULL, struct(within, edges))) AS rings"),
        F.expr(
            "min(ring_no) = 0 AND bool_and(within OR edges IS NOT NULL) AS possible"
        ),
    )
    polygon = F.struct(F.struct("record_no", *label_cols).alias("region"), "rings")
    by_cell = polygons.filter("possible").groupBy(*CELL_COLUMNS)
    return by_cell.agg(F.sort_array(F.collect_list(polygon)).alias("polygons"))


def find_nearest_region(
    points: DataFrame, edges: DataFrame, label_cols: Sequence[str], max_distance: float
) -> DataFrame:
    """Return points within `max_distance` of an edge, with the nearest record and its `distance`.

    The record's labels are included, and ties go to the lowest `record_no`. Distances are computed
    once per distinct location and joined back, so `points` is scanned twice.
    """
    coord_cols = ["lng", "lat"]
    record_cols = ["record_no", *label_cols]
    distances = _edge_distances(
        points.select(*coord_cols).distinct(), edges, max_distance + DISTANCE_TOLERANCE
    )
    per_record = distances.groupBy(*coord_cols, *record_cols).agg(
        F.min("distance").alias("distance")
    )
    min_distance = F.min("distance").over(Window.partitionBy(*coord_cols))
    candidates = per_record.withColumn("least", min_distance).filter(
        (F.col("least") <= max_distance)
        & (F.col("distance") <= F.col("least") + DISTANCE_TOLERANCE)
    )
    distance = F.when(F.col("least") < DISTANCE_TOLERANCE, 0.0).otherwise(
        F.col("least")
    )
    best_match = F.min(F.struct(*record_cols, distance.alias("distance"))).alias(
        "nearest"
    )
    nearest = (
        candidates.groupBy(*coord_cols).agg(best_match).select(*coord_cols, "nearest.*")
    )
    return Lookup.computed(nearest).join(points, coord_cols)


def _edge_distances(
    locations: DataFrame, edges: DataFrame, max_distance: float
) -> DataFrame:
    """Join each location to the edges within `max_distance`, searching only nearby cells."""
    cell_size = max(max_distance, CELL_SIZE)
    search_cells = _explode_cells(
        locations,
        (f"lng - {max_distance!r}D", f"lng + {max_distance!r}D"),
        (f"lat - {max_distance!r}D", f"lat + {max_distance!r}D"),
        cell_size,
    )
    candidates = Lookup.computed(edges_by_cell(edges, cell_size)).join(
        search_cells, CELL_COLUMNS
    )
    projection_sql = (
        "least(1D, greatest(0D, try_divide(px * dx + py * dy, dx * dx + dy * dy))) AS t"
    )
    distance = evaluate_once(F.expr("sqrt(pow(px - t * dx, 2) + pow(py - t * dy, 2))"))
    return (
        candidates.selectExpr(
            "*", "lng - x1 AS px", "lat - y1 AS py", "x2 - x1 AS dx", "y2 - y1 AS dy"
        )
        .selectExpr("*", projection_sql)
        .withColumn("distance", distance)
        .filter(F.col("distance") <= max_distance)
    )


def _cell_index_sql(coordinate: str, cell_size: float) -> str:
    """Return SQL for the cell index: null on overflow or for NaN, which `floor` would map to 0."""
    return f"try_cast(floor(nanvl({coordinate}, NULL) / {float(cell_size)!r}D) AS INT)"


def _rings_by_cell(
    edges: DataFrame, label_cols: Sequence[str], cell_size: float
) -> DataFrame:
    """Return one row for each ring and each cell that it touches or encloses."""
    exits_column = f"{_cell_index_sql('greatest(x1, x2)', cell_size)} > _column"
    cell_edges = edges_by_cell(edges, cell_size).selectExpr(
        "*", f"IF({exits_column}, IF(x1 > x2, y1, y2), NULL) AS exit_y"
    )
    # Every later step stays within a grid column, so this is the last shuffle.
    cell_edges = cell_edges.repartition(_INDEX_PARTITIONS, "_column")
    boundary_cells = cell_edges.groupBy(*CELL_COLUMNS, *_RING_KEY, *label_cols).agg(
        F.expr("collect_list(struct(x1, y1, x2, y2, exit_y)) AS edges"),
        F.expr(
            f"count_if(exit_y IS NOT NULL AND {_cell_index_sql('y2', cell_size)} = _row) AS exits"
        ),
    )
    column_window = Window.partitionBy("_column", *_RING_KEY).orderBy("_row")
    boundary_cells = boundary_cells.withColumns(
        {
            "exits_so_far": F.sum("exits").over(column_window),
            "next": F.lead("_row").over(column_window),
        }
    )
    covered_cells = boundary_cells.selectExpr(
        "*",
        "explode(sequence(_row, IF(exits_so_far % 2 = 1, next - 1, _row))) AS reached",
    )
    return covered_cells.selectExpr(
        "_column",
        "reached AS _row",
        *_RING_KEY,
        *label_cols,
        "IF(reached = _row, edges, NULL) AS edges",
        "((exits_so_far - IF(reached = _row, exits, 0)) % 2 = 1) = (ring_no = 0) AS within",
    )


def _explode_cells(
    df: DataFrame,
    x_bounds: tuple[str, str],
    y_bounds: tuple[str, str],
    cell_size: float,
) -> DataFrame:
    """Explode each row into one row per grid cell that the given bounding box overlaps."""
    for name, (low, high) in {"_column": x_bounds, "_row": y_bounds}.items():
        cell_range_sql = f"sequence({_cell_index_sql(low, cell_size)}, {_cell_index_sql(high, cell_size)})"
        df = df.selectExpr("*", f"explode({cell_range_sql}) AS {name}")
    return df
