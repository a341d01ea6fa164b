import math
import random
from datetime import datetime
from fractions import Fraction
from itertools import combinations, pairwise, product

import pytest

from fleetlens.functions.geometry import is_left_of
from fleetlens.operators.grid import connected_cells
from fleetlens.operators.spatial import RegionIndex, find_nearest_region
from fleetlens.plans import widgets
from fleetlens.sources.boundaries import boundary_layer, ring_edges, shape_vertices
from fleetlens.sources.tables import SCHEMAS
from tests.awkward import SHAPES, make_box_ring, make_vertex_rows
from tests.support import append_input_rows, assert_same_rows, make_df, collect_rows


def make_vertices_df(spark, shapes):
    return make_df(spark, SCHEMAS["state_vertices"], make_vertex_rows(shapes))


def make_points_df(spark, points):
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    return make_df(spark, "point_id int, lng double, lat double", rows)


def generate_star_ring(rng):
    """Generate a star polygon with a hole on a quarter-degree grid, so many points lie on edges."""
    x, y = rng.randrange(-3, 4), rng.randrange(-3, 4)
    rays = sorted(
        (
            (dx, dy)
            for dx, dy in product(range(-2, 3), repeat=2)
            if math.gcd(dx, dy) == 1
        ),
        key=lambda ray: math.atan2(ray[1], ray[0]),
    )
    lengths = [rng.randrange(3, 10) / 4 for _ in rays]
    ring = [
        (x + dx * length, y + dy * length) for (dx, dy), length in zip(rays, lengths)
    ]
    ring = (ring + ring[:1])[:: rng.choice([1, -1])]
    return [[ring, make_box_ring(x - 0.25, y - 0.25, x + 0.25, y + 0.25)]]


def classify_point_in_ring(ring, x, y):
    """Return 1 inside the ring, 0 on its boundary or -1 outside, using exact upward ray casting."""
    crossings = 0
    for edge in pairwise(ring):
        (x1, y1), (x2, y2) = sorted(edge)
        if not x1 <= x <= x2:
            continue
        if x1 == x2:
            if y1 <= y <= y2:
                return 0
            continue
        x1, y1, x2, y2 = map(Fraction, (x1, y1, x2, y2))
        edge_y = y1 + (y2 - y1) * (Fraction(x) - x1) / (x2 - x1)
        if edge_y == y:
            return 0
        crossings += edge_y > y and x < x2
    return 1 if crossings % 2 else -1


def find_first_containing_shape(shapes, x, y):
    for record_no, polygons in enumerate(shapes):
        for exterior, *holes in polygons:
            if classify_point_in_ring(exterior, x, y) > 0 and all(
                classify_point_in_ring(h, x, y) < 0 for h in holes
            ):
                return record_no
    return None


@pytest.mark.parametrize("cell_size", [0.1, 0.25, 1, 50])
def test_containment_matches_exact_ray_casting_for_any_cell_size(spark, cell_size):
    rng = random.Random(cell_size)
    shapes = [generate_star_ring(rng) for _ in range(3)] + list(SHAPES.values())
    points = [(x / 4, y / 4) for x, y in product(range(-34, 35), repeat=2)]
    index = RegionIndex(ring_edges(make_vertices_df(spark, shapes)), [], cell_size)
    joined_df = index.join(make_points_df(spark, points), keep_unmatched=True).select(
        "point_id", "record_no"
    )
    assert_same_rows(
        joined_df,
        enumerate(find_first_containing_shape(shapes, *point) for point in points),
    )


def compute_orientation(start, end, point):
    (x1, y1), (x2, y2), (x, y) = (
        map(Fraction, vertex) for vertex in (start, end, point)
    )
    return (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)


def generate_near_collinear_points(rng, start, end):
    """Yield points on a segment, to double precision, and their neighbours one ULP away."""
    for t in (0, 0.5, 1, rng.random(), rng.random()):
        x, y = (a + t * (b - a) for a, b in zip(start, end))
        yield from product(
            *[[math.nextafter(v, -9e9), v, math.nextafter(v, 9e9)] for v in (x, y)]
        )


def test_is_left_of_matches_exact_orientation(spark):
    rng = random.Random(0)
    lines = [
        [(rng.uniform(-s, s), rng.uniform(-s, s)) for _ in "ab"]
        for s in [1e-9, 1, 180] * 40
    ]
    lines += [
        [(-3.0, -1.0), (3.0, 1.0)],
        [(0.0, 0.0), (0.3, 0.9)],
        [(1.0, 1.0), (1.0, 1.0)],
    ]
    cases = [
        (start, end, point)
        for start, end in lines
        for point in generate_near_collinear_points(rng, start, end)
    ]
    schema = ", ".join(f"{name} double" for name in ("x1", "y1", "x2", "y2", "x", "y"))
    input_df = make_df(spark, schema, [sum(case, ()) for case in cases])
    actual_df = input_df.selectExpr(is_left_of(("x", "y"), ("x1", "y1"), ("x2", "y2")))
    assert collect_rows(actual_df) == [
        (compute_orientation(*case) > 0 if compute_orientation(*case) else None,)
        for case in cases
    ]


def test_containment_is_exact_within_one_ulp_of_slanted_edges(spark):
    rng = random.Random(1)
    triangles = [
        [(rng.uniform(-3, 3), rng.uniform(-3, 3)) for _ in "abc"] for _ in range(20)
    ]
    triangles[0] = [(-0.3, -0.1), (0.3, 0.1), (0.1, 0.7)]
    shapes = [[[[*triangle, triangle[0]]]] for triangle in triangles]
    points = [
        p
        for ((ring,),) in shapes
        for edge in pairwise(ring)
        for p in generate_near_collinear_points(rng, *edge)
    ]
    index = RegionIndex(ring_edges(make_vertices_df(spark, shapes)), [])
    joined_df = index.join(make_points_df(spark, points), keep_unmatched=True).select(
        "point_id", "record_no"
    )
    assert_same_rows(
        joined_df,
        enumerate(find_first_containing_shape(shapes, *point) for point in points),
    )


def get_edges(shape):
    exact_rings = [
        [tuple(map(Fraction, vertex)) for vertex in ring] for p in shape for ring in p
    ]
    return [
        sorted(edge)
        for ring in exact_rings
        for edge in pairwise(ring)
        if edge[0] != edge[1]
    ]


def compute_expected_pair_audit(shape_a, shape_b, points):
    """Compute expected overlap metrics using pairwise edge comparison and slab decomposition."""

    def is_on_boundary(shape, point):
        return any(
            classify_point_in_ring(ring, *point) == 0
            for polygon in shape
            for ring in polygon
        )

    def is_in_overlap(*point):
        return all(
            find_first_containing_shape([shape], *point) == 0
            for shape in (shape_a, shape_b)
        )

    edges = get_edges(shape_a) + get_edges(shape_b)
    edges_intersect = False
    length = 0.0
    area = 0
    xs = {vertex[0] for edge in edges for vertex in edge}
    for (a, b), (c, d) in product(get_edges(shape_a), get_edges(shape_b)):
        if compute_orientation(a, b, c) == compute_orientation(a, b, d) == 0:
            if max(a, c) <= min(b, d):
                edges_intersect = True
                length = length + math.dist(max(a, c), min(b, d))
        elif (
            compute_orientation(a, b, c) * compute_orientation(a, b, d) <= 0
            and compute_orientation(c, d, a) * compute_orientation(c, d, b) <= 0
        ):
            edges_intersect = True
            xs.add(
                c[0]
                + (d[0] - c[0])
                * compute_orientation(a, b, c)
                / (compute_orientation(a, b, c) - compute_orientation(a, b, d))
            )
    for west, east in pairwise(sorted(xs)):
        x = (west + east) / 2
        crossing_edges = [(a, b) for a, b in edges if a[0] < x < b[0]]
        ys = sorted(
            y1 + (y2 - y1) * (x - x1) / (x2 - x1)
            for (x1, y1), (x2, y2) in crossing_edges
        )
        area += sum(
            (east - west) * (b - a)
            for a, b in pairwise(ys)
            if is_in_overlap(x, (a + b) / 2)
        )
    if not edges_intersect and not area:
        return None
    overlap_count = sum(is_in_overlap(*point) for point in points)
    boundary_count = sum(
        is_on_boundary(shape_a, point) and is_on_boundary(shape_b, point)
        for point in points
    )
    return (
        length,
        float(area),
        2 * boundary_count,
        2 * overlap_count,
        3.0 * overlap_count,
    )


def test_overlap_audit_matches_exact_geometry(spark, tmp_path):
    rng = random.Random(2)
    nested = make_box_ring(7, 3, 7.5, 3.5)
    inside_hole = make_box_ring(1.1, 1.1, 1.2, 1.2)
    touching_vertex = make_box_ring(8, 4, 9, 5)
    extra_shapes = [
        [[ring]]
        for ring in (
            nested,
            inside_hole,
            touching_vertex,
            make_box_ring(8, 1, 9, 2)[::-1],
        )
    ]
    shapes = [
        *SHAPES.values(),
        *extra_shapes,
        generate_star_ring(rng),
        generate_star_ring(rng),
    ]
    points = [(x / 2, y / 2) for x, y in product(range(-4, 19), range(-2, 12))]
    readings = [
        (*point[::-1], amount) for point in points for amount in (3.0, math.nan)
    ]
    source = append_input_rows(
        tmp_path,
        state_layer=[(record_no, str(record_no)) for record_no in range(len(shapes))],
        state_vertices=make_vertex_rows([*shapes, [[make_box_ring(-9, -9, 9, 9)]]]),
        widget_points=[
            (n, *row, datetime(2016, 1, 1)) for n, row in enumerate(readings)
        ],
    )
    pairs = combinations(range(len(shapes)), 2)
    audits = {
        (a, b): compute_expected_pair_audit(shapes[a], shapes[b], points)
        for a, b in pairs
    }
    expected = [(*pair, *audit) for pair, audit in audits.items() if audit]
    assert_same_rows(widgets.state_overlap_audit(spark, source), expected)


def test_invalid_coordinates_match_no_region(spark):
    index = RegionIndex(
        ring_edges(make_vertices_df(spark, [[[make_box_ring(-1, -1, 1, 1)]]])), []
    )
    invalid_values = [None, math.nan, math.inf, -math.inf, 1e300]
    points = [
        (0.0, -0.0),
        *[(value, 0.1) for value in invalid_values],
        *[(0.1, value) for value in invalid_values],
    ]
    assert collect_rows(
        index.join(make_points_df(spark, points)).select("point_id")
    ) == [(0,)]


def test_points_in_overlapping_holes_are_excluded(spark):
    shape = [
        [
            make_box_ring(0, 0, 9, 9),
            make_box_ring(1, 1, 5, 5),
            make_box_ring(3, 3, 7, 7),
        ]
    ]
    index = RegionIndex(ring_edges(make_vertices_df(spark, [shape])), [])
    joined_df = index.join(make_points_df(spark, [(4.1, 4.1), (6.1, 2.1)]))
    assert collect_rows(joined_df.select("point_id")) == [(1,)]


def test_nearest_region_includes_max_distance_and_breaks_ties_by_lowest_record_no(
    spark,
):
    edges = ring_edges(
        make_vertices_df(
            spark, [[[make_box_ring(2, 0, 3, 1)]], [[make_box_ring(0, 0, 1, 1)]]]
        )
    )
    points = [
        (1.5, 0.5),
        (1.25, 0.5),
        (1.0, 1.0),
        (-0.3, -0.3),
        (-0.4, -0.4),
        (1e300, 0.0),
    ]
    nearest_df = find_nearest_region(
        make_points_df(spark, points), edges, [], 0.5
    ).drop("lng", "lat")
    expected = [(0, 0, 0.5), (1, 1, 0.25), (2, 1, 0.0), (3, 1, math.hypot(0.3, 0.3))]
    assert_same_rows(nearest_df, expected)


def test_vertices_round_trip_through_shapes(spark):
    vertices = make_vertices_df(spark, SHAPES.values())
    assert_same_rows(
        shape_vertices(boundary_layer(vertices).select("record_no", "shape")), vertices
    )


def flood_fill(cells):
    unvisited, components = set(cells), []
    while unvisited:
        component = [unvisited.pop()]
        for x, y in component:
            neighbours = unvisited & set(product((x - 1, x, x + 1), (y - 1, y, y + 1)))
            unvisited -= neighbours
            component.extend(neighbours)
        components.append(sorted(component))
    return sorted(components)


def test_connected_cells_match_flood_fill_across_all_tile_sizes(spark):
    rng = random.Random(5)
    scattered = {
        (rng.randrange(-80, 80), rng.randrange(-80, 80)) for _ in range(12_000)
    }
    staircase = {(n, 100 + abs(n) % 300) for n in range(-1500, 1500)}
    diagonal = {(n, n) for n in range(-1200, 1200)}
    cells = scattered | staircase | diagonal
    components = {}
    for x, y, component in collect_rows(
        connected_cells(make_df(spark, "cell_x int, cell_y int", cells))
    ):
        components.setdefault(component, []).append((x, y))
    assert sorted(map(sorted, components.values())) == flood_fill(cells)
