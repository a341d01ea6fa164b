"""Find the regions of a layer that touch or overlap, and the points that fall in more than one.

Regions are given as vertices (see `fleetlens.sources.boundaries`). Edges are joined only within the
same grid cell or row, and points only to the few cells shared by multiple regions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.evaluation import evaluate_once
from fleetlens.functions.geometry import is_left_of
from fleetlens.operators.joins import Lookup
from fleetlens.operators.spatial import (
    CELL_COLUMNS,
    CELL_SIZE,
    POINT_WITHIN_RING,
    edges_by_cell,
    polygons_by_cell,
    with_cell,
)
from fleetlens.sources.boundaries import directed_edges
from fleetlens.sources.workspace import checkpoint

PAIR_COLUMNS = ["record_a", "record_b"]

_SIDES = f"""
    transform(polygons, p -> struct(
        p.region.record_no AS record_no,
        transform(p.rings, ring -> {POINT_WITHIN_RING}) AS sides))"""
_IS_ON_RING = "exists(p.sides, side -> side IS NULL)"
_IS_INSIDE = "forall(p.sides, side -> side)"


class Overlaps:
    """Intersections between the regions of one layer. In each pair, `record_a` < `record_b`."""

    def __init__(self, vertices: DataFrame) -> None:
        self._edges = checkpoint(directed_edges(vertices))
        self._corners = vertices.filter("vertex_no = 0").select("lng", "lat")
        cells = polygons_by_cell(self._edges, [])
        self._shared = Lookup.computed(
            cells.filter("size(array_distinct(polygons.region)) > 1")
        )

    def pairs(self) -> DataFrame:
        """Return pairs that intersect, even at one point, with `border_length` and `overlap_area`.

        The intersection test is exact. The area is subject to rounding error and assumes that the
        holes of a polygon do not overlap each other.
        """
        # A polygon nested in another without touching its rings has all its vertices inside it.
        containing_pairs = _record_pairs_sql(f"{_IS_ON_RING} OR {_IS_INSIDE}")
        nested = self._tested(self._corners).selectExpr(
            f"inline({containing_pairs})", "0D AS length"
        )
        lengths_by_pair = self._contacts().union(nested).groupBy(*PAIR_COLUMNS)
        borders = Lookup.computed(
            lengths_by_pair.agg(F.sum("length").alias("border_length"))
        )
        return borders.rows.join(
            self._areas(borders).hint("merge"), PAIR_COLUMNS, "left"
        ).fillna(0.0)

    def claims(self, points: DataFrame) -> DataFrame:
        """Join each point to every region pair where it is `on_border` of, or interior to, both."""
        boundary_pairs = _record_pairs_sql(_IS_ON_RING, "true AS on_border")
        interior_pairs = _record_pairs_sql(_IS_INSIDE, "false AS on_border")
        pairs = F.expr(f"inline(concat({boundary_pairs}, {interior_pairs}))")
        return self._tested(points).select(*points.columns, pairs)

    def _tested(self, points: DataFrame) -> DataFrame:
        candidates = self._shared.join(with_cell(points), CELL_COLUMNS)
        return candidates.select(
            *points.columns, evaluate_once(F.expr(_SIDES)).alias("_found")
        )

    def _contacts(self) -> DataFrame:
        """Return a row for each segment or point shared by a pair's rings, with its `length`."""
        cell_edges = edges_by_cell(self._edges.filter("x1 != x2 OR y1 != y2"))
        edges_a = _select_pair_side(cell_edges, "a", *CELL_COLUMNS)
        edges_b = _select_pair_side(cell_edges, "b", *CELL_COLUMNS)
        bboxes_intersect = """
            a.y1 <= b.y2 AND least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND
            b.y1 <= a.y2 AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)"""
        orientation_tests = [
            is_left_of(
                _endpoint_columns(other, endpoint),
                _endpoint_columns(edge, 1),
                _endpoint_columns(edge, 2),
            )
            for edge, other in ("ab", "ba")
            for endpoint in (1, 2)
        ]
        # Every edge's endpoints are ordered by (y, x), which also orders collinear points.
        overlap_bounds = "greatest({0}, {1}) AS low, least({2}, {3}) AS high".format(
            *[
                f"struct({edge}.y{endpoint} AS y, {edge}.x{endpoint} AS x)"
                for endpoint in (1, 2)
                for edge in "ab"
            ]
        )
        length = "hypot(along.high.x - along.low.x, along.high.y - along.low.y)"
        return (
            edges_a.join(edges_b.hint("merge"), CELL_COLUMNS)
            .filter(f"record_a < record_b AND {bboxes_intersect}")
            .withColumn(
                "sides", evaluate_once(F.array(*map(F.expr, orientation_tests)))
            )
            .filter(
                "(sides[0] = sides[1]) IS NOT TRUE AND (sides[2] = sides[3]) IS NOT TRUE"
            )
            .selectExpr(
                *PAIR_COLUMNS,
                f"nvl2(nvl(sides[0], sides[1]), NULL, struct({overlap_bounds})) AS along",
            )
            .distinct()
            .selectExpr(*PAIR_COLUMNS, f"coalesce({length}, 0D) AS length")
        )

    def _areas(self, pairs: Lookup) -> DataFrame:
        """Compute `overlap_area` as a signed sum, over edge pairs, of the area left of both edges.

        This works because a polygon is the area left of its right edges minus that of its left ones.
        """
        direction = F.expr("IF(is_rising, 1, -1)")
        ring_window = Window.partitionBy("record_no", "polygon_no", "ring_no")
        orientation = F.signum(
            F.sum(direction * F.expr("(x1 + x2) * (y2 - y1)")).over(ring_window)
        )
        grid_rows = F.sequence(*[F.floor(F.col(y) / CELL_SIZE) for y in ("y1", "y2")])
        signed_edges = self._edges.withColumn(
            "sign", direction * orientation * F.expr("IF(ring_no = 0, 1, -1)")
        )
        row_edges = signed_edges.filter("y1 < y2").withColumn(
            "row", F.explode(grid_rows)
        )
        edges_a = pairs.join(_select_pair_side(row_edges, "a", "row"), ["record_a"])

        def interpolate_x(edge: str, y: str) -> str:
            x_offset = f"({edge}.x2 - {edge}.x1) * (({y} - {edge}.y1) / ({edge}.y2 - {edge}.y1))"
            return f"({edge}.x1 + {x_offset})"

        # min(a, b) = (a + b) / 2 - |a - b| / 2. A polygon has equal numbers of left and right
        # edges at every y, so the (a + b) / 2 terms cancel out.
        gaps = [
            f"{interpolate_x('a', y)} - {interpolate_x('b', y)} AS {y}_gap"
            for y in ("low", "high")
        ]
        abs_gap_sum = "(abs(low_gap) + abs(high_gap))"
        crossing_term = f"(low_gap * low_gap + high_gap * high_gap) / {abs_gap_sum}"
        mean_gap = f"IF(low_gap * high_gap < 0, {crossing_term}, {abs_gap_sum}) / 2"
        return (
            edges_a.join(
                _select_pair_side(row_edges, "b", "row").hint("merge"),
                ["record_b", "row"],
            )
            .selectExpr("*", "greatest(a.y1, b.y1) AS low", "least(a.y2, b.y2) AS high")
            .filter(f"low < high AND floor(low / {CELL_SIZE}D) = row")
            .selectExpr("*", *gaps)
            .groupBy(*PAIR_COLUMNS)
            .agg(
                F.expr(
                    f"sum(a.sign * b.sign * (low - high) * {mean_gap} / 2) AS overlap_area"
                )
            )
        )


def _select_pair_side(edges: DataFrame, side: str, *join_keys: str) -> DataFrame:
    edge = F.struct(*edges.drop(*join_keys).columns).alias(side)
    return edges.select(*join_keys, F.col("record_no").alias(f"record_{side}"), edge)


def _endpoint_columns(edge: str, endpoint: int) -> tuple[str, str]:
    return f"{edge}.x{endpoint}", f"{edge}.y{endpoint}"


def _record_pairs_sql(condition: str, *extra_fields: str) -> str:
    records = f"array_distinct(filter(_found, p -> {condition}).record_no)"
    pair = f"struct({', '.join(['a AS record_a', 'b AS record_b', *extra_fields])})"
    ordered_pairs = f"transform(filter({records}, b -> a < b), b -> {pair})"
    return f"flatten(transform({records}, a -> {ordered_pairs}))"
