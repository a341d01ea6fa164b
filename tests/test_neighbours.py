import json
import math
import random
from datetime import datetime

import numpy as np
import pytest

from fleetlens.plans import widgets
from tests.awkward import make_geocode_result
from tests.support import (
    append_input_rows,
    assert_same_rows,
    temporary_conf,
    capture_task_metrics,
    collect_rows,
)


def test_nearest_neighbour_matches_brute_force(spark, tmp_path):
    rng, now = random.Random(0), datetime(2016, 1, 1)
    clusters = [
        (rng.gauss(0, sigma), rng.gauss(0, sigma)) for sigma in [0.6, 0.02, 1e-4] * 150
    ]
    grid = [(5 + rng.randrange(12) / 10, rng.randrange(12) / 10) for _ in range(150)]
    coords = [
        (1e300, 0),
        (1e300, 0),
        (math.nan, 0),
        (0, 179.99),
        (0, -179.99),
        *clusters,
        *grid,
    ]
    states = {n: f"State {n}" if n % 2 else None for n in range(0, len(coords), 3)}
    # Synthetic responses; every third point gets deliberately truncated JSON.
    responses = [
        (n, now, json.dumps([make_geocode_result(name)])) for n, name in states.items()
    ]
    responses += [(n, now, "[") for n in range(1, len(coords), 3)]
    points = [(n, *coord, None, now) for n, coord in enumerate(coords)]

    expected = []
    for point_id in sorted(range(len(coords)) - states.keys()):
        distances = {
            other_id: math.dist(coords[point_id], coords[other_id])
            for other_id in states
        }
        min_dist = min(distances.values())
        if min_dist <= 0.1 + 1e-9:
            source = min(
                other_id
                for other_id, dist in distances.items()
                if dist <= min_dist + 1e-9
            )
            expected.append((point_id, source, min_dist, states[source]))
    source = append_input_rows(
        tmp_path, widget_points=points, geocode_responses=responses * 2
    )
    assert_same_rows(widgets.nearest_geocoder_answer(spark, source), expected)


def test_empty_input_returns_no_rows(spark, empty_source):
    assert widgets.nearest_geocoder_answer(spark, empty_source).collect() == []


def make_source_and_expected_reuses(
    source_dir, geocoded: np.ndarray, ungeocoded: np.ndarray
) -> tuple[str, list]:
    """Write input tables for these points; return the source and brute-force nearest neighbours."""
    now = datetime(2016, 1, 1)
    coords = np.vstack([geocoded, ungeocoded]).tolist()
    points = [(n, *coord, None, now) for n, coord in enumerate(coords)]
    # Synthetic responses.
    responses = [
        (n, now, json.dumps([make_geocode_result(f"State {n}")]))
        for n in range(len(geocoded))
    ]
    expected = []
    for point_id, coord in enumerate(ungeocoded, len(geocoded)):
        distances = np.hypot(*(geocoded - coord).T)
        if (min_dist := distances.min()) <= 0.1 + 1e-9:
            nearest_id = np.argmax(distances <= min_dist + 1e-9)
            expected.append(
                (
                    point_id,
                    nearest_id,
                    min_dist if min_dist >= 1e-9 else 0.0,
                    f"State {nearest_id}",
                )
            )
    return (
        append_input_rows(
            source_dir, widget_points=points, geocode_responses=responses
        ),
        expected,
    )


@pytest.mark.parametrize(("apart", "rows_per_point"), [(0, 6), (0.06, 20)])
def test_dense_cluster_shuffles_few_rows_per_point(
    spark, tmp_path, apart, rows_per_point
):
    rng = np.random.default_rng(0)
    geocoded, ungeocoded = (rng.uniform(0, 0.05, (size, 2)) for size in (3_000, 21_000))
    source, expected = make_source_and_expected_reuses(
        tmp_path, geocoded, ungeocoded + (apart, 0)
    )
    with capture_task_metrics(spark) as metrics:
        actual = collect_rows(widgets.nearest_geocoder_answer(spark, source))
    assert_same_rows(actual, expected)
    assert metrics["shuffled"] < rows_per_point * 24_000


@pytest.mark.parametrize("stretch_rows", [7, 300])
def test_resolves_ties_and_nearest_neighbours_across_batches(
    spark, tmp_path, either_way, stretch_rows
):
    rng = np.random.default_rng(1)
    clusters = [rng.normal(centre, 0.2, (500, 2)) for centre in (0, -256, 1000)]
    grid = 5 + rng.integers(12, size=(500, 2)) / 10 + rng.choice([0, 3e-10], (500, 2))
    coords = rng.permutation(np.vstack([*clusters, grid]))
    duplicate_coords = np.full((200, 2), 0.01)
    source, expected = make_source_and_expected_reuses(
        tmp_path, coords[:400], np.vstack([coords[400:], duplicate_coords])
    )
    with temporary_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": stretch_rows}
    ):
        assert_same_rows(
            widgets.nearest_geocoder_answer(spark, source), expected, 1e-13
        )
