"""Test job edge cases on small synthetic inputs against hand-computed expected results."""

import json
from datetime import date, datetime, timedelta

import pytest

from fleetlens.plans import accidents, deliveries, trips, widgets
from tests import awkward
from tests.awkward import make_box_ring, make_geocode_result
from tests.support import append_input_rows, assert_same_rows, published

START = datetime(2016, 1, 31, 23)


def at(minutes):
    return None if minutes is None else START + timedelta(minutes=minutes)


def make_trip(trip_id, driver="d", status="completed", start=0, end=0, city="c"):
    return str(trip_id), driver, city, status, at(start), at(end), START


def make_driver_trips(driver, count, cancelled=()):
    statuses = [
        "cancelled" if n in cancelled else "completed" for n in range(1, count + 1)
    ]
    return [
        make_trip(f"{driver}{n}", driver, status, n)
        for n, status in enumerate(statuses)
    ]


def make_report(
    row_id, month, segment="A", city=1, product=1, miles="1,000,000", count=1
):
    labels = f"Segment {segment}", f"City {city}", f"Product {product}"
    return row_id, month, *labels, miles, count, date(2017, 1, 1)


def make_feature(geometry_type, coordinates, **members):
    return {
        "type": "Feature",
        "geometry": {"type": geometry_type, "coordinates": coordinates},
        **members,
    }


def make_feature_collection(*features, **members):
    return json.dumps({"type": "FeatureCollection", "features": features, **members})


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, append_input_rows(tmp_path, **tables))


def test_schema_inference_widens_types_to_fit_all_values(run):
    body = 'a,b,c,d,e\n 1 ,1,"1,000",,9223372036854775808\n-2,NaN,3,,1\nx,y\n,1e3,4,,\n'
    assert_same_rows(
        run(deliveries.csv_schema_inference, csv_uploads=[(7, "other", "f", body)]),
        [
            (7, 0, "a", "bigint", 2, 1),
            (7, 1, "b", "double", 3, 0),
            (7, 2, "c", "string", 3, 0),
            (7, 3, "d", None, 0, 3),
            (7, 4, "e", "double", 2, 1),
        ],
    )


def test_integrity_audit_counts_each_violation_type(run):
    rows = [make_trip(0)] * 3 + [
        make_trip(1, None, city=None),
        make_trip(2, "gone", city="closed"),
    ]
    rows += [
        make_trip(3, status=" Completed"),
        make_trip(4, status="complete", start=None),
    ]
    rows += [
        make_trip(5, end=None),
        make_trip(6, end=-1),
        make_trip(7, status="CANCELLED", end=None),
    ]
    tables = {"trips": rows, "driver": [("d", None)], "city": [("c", None, None, None)]}
    single_violations = "null_driver null_city null_request unknown_driver unknown_city"
    single_violations += " completed_without_time ends_before_start"
    expected = [(name, 1, 10.0) for name in single_violations.split()]
    expected += [("repeated_row", 2, 20.0), ("status_spelling", 2, 20.0)]
    assert_same_rows(run(trips.trip_integrity_audit, **tables), expected)


def test_driver_ranking_requires_20_trips_and_breaks_ties_by_trip_count_then_id(run):
    rows = (
        make_driver_trips("b", 20, [1])
        + make_driver_trips("a", 20, [2])
        + make_driver_trips("c", 40, [1, 2])
    )
    rows += make_driver_trips("few", 19, range(20)) * 2 + make_driver_trips(
        "test", 30, range(30)
    )
    assert_same_rows(
        run(trips.top_cancelling_drivers, trips=rows, driver=[("test", True)]),
        [("c", 1, "c", 40, 0.05), ("c", 2, "a", 20, 0.05), ("c", 3, "b", 20, 0.05)],
    )


def test_second_experience_bucket_starts_at_trip_101(run):
    rows = (
        make_driver_trips("a", 101, [100, 101])
        + make_driver_trips("b", 100)
        + [make_trip("late", "c", start=60)]
    )
    assert_same_rows(
        run(trips.cancellation_by_experience, trips=rows, driver=[]),
        [
            (date(2016, 1, 1), 0, 2, 200, 0.005),
            (date(2016, 1, 1), 1, 1, 1, 1.0),
            (date(2016, 2, 1), 0, 1, 1, 0.0),
        ],
    )


def test_scorecard_covers_first_and_last_100_trips(run):
    rows = (
        make_driver_trips("a", 102, [1, 2, 101]) * 2
        + make_driver_trips("unknown", 1)
        + make_driver_trips("test", 1)
    )
    accounts = [("a", None), ("idle", False), ("test", True)]
    assert_same_rows(
        run(trips.driver_cancellation_scorecard, trips=rows, driver=accounts),
        [("a", 102, at(101), 3 / 102, 0.02, 0.01), ("idle", 0, None, None, None, None)],
    )


def test_gap_of_exactly_one_hour_does_not_split_shift(run):
    rows = [
        make_trip(0, end=200),
        make_trip(1, start=10, end=20),
        make_trip(2, start=190, end=210),
    ] * 2
    rows += [
        make_trip(3, status="cancelled", start=270, end=None),
        make_trip(4, start=330.5, end=0),
    ]
    assert_same_rows(
        run(trips.driver_shifts, trips=rows, driver=[]),
        [("d", at(0), at(270), 4, 1, 12_600.0), ("d", at(330.5), at(330.5), 1, 0, 0.0)],
    )


def test_series_gaps_group_consecutive_missing_months(run):
    months = ["10/31/15", "1/15/16", "1/31/16", "3/31/16", "4/30/16"]
    rows = [make_report(row_id, month) for row_id, month in enumerate(months)]
    rows += [make_report(8, "2/29/16", miles="0"), make_report(9, "2/29/16", city=2)]
    assert_same_rows(
        run(accidents.accident_series_gaps, accident_reports=rows),
        [
            (1, 1, date(2015, 11, 30), date(2015, 12, 31), 2),
            (1, 1, date(2016, 2, 29), date(2016, 2, 29), 1),
        ],
    )


def test_unseen_category_has_null_one_hot_index(run):
    rows = [make_report(0, "12/31/15", "B", 10), make_report(1, "12/31/15", "A", 9)]
    rows += [make_report(2, "1/1/16", "C", 10, 2)]
    assert_same_rows(
        run(accidents.one_hot_report_features, accident_reports=rows),
        [(0, 1, 3, 4, 5), (1, 0, 2, 4, 5), (2, None, 3, None, 5)],
    )


def test_city_rates_are_standardized_by_city_exposure_mix(run):
    cells = [(1, 1, 30), (2, 1, 10), (2, 2, 4), (3, 3, 0)]
    rows = [
        make_report(n, "1/31/16", "A", *cell[:2], count=cell[2])
        for n, cell in enumerate(cells)
    ]
    assert_same_rows(
        run(accidents.standardized_city_rates, accident_reports=rows),
        [
            (1, 30, 1e6, 20.0, 30.0, 1.5),
            (2, 14, 2e6, 24.0, 7.0, 14 / 24),
            (3, 0, 1e6, 0.0, 0.0, None),
        ],
    )


def test_geocoder_fallback_applies_only_to_points_outside_all_polygons(run):
    locations = [(1, 1), (2, 1), (9, 9), (9, 9), (9, 9)]
    geocoded_states = [["Far"], ["Far", "Near"], ["Near"], ["Nowhere", "Near"]]
    responses = [
        (n, START, json.dumps([*map(make_geocode_result, names)]))
        for n, names in enumerate(geocoded_states)
    ]
    totals = run(
        widgets.state_totals_with_fallback,
        widget_points=[
            (n, *location, 5.0, START) for n, location in enumerate(locations)
        ],
        geocode_responses=responses * 2,
        state_layer=[(0, "Near"), (1, "Far")],
        state_vertices=awkward.make_vertex_rows([[[make_box_ring(0, 0, 2, 2)]]]),
    )
    assert_same_rows(totals, [("Near", 10.0, 1, 5.0), ("Far", 5.0, 1, 5.0)])


def test_coordinates_are_swapped_only_for_unmatched_points(run):
    locations = [(1, 11), (11, 1), (10, 1), (1, 2), (50, 50), (None, 1)]
    swapped = run(
        widgets.swapped_coordinate_points,
        widget_points=[
            (n, *location, None, START) for n, location in enumerate(locations)
        ],
        state_layer=[(0, "East"), (1, "Square")],
        state_vertices=awkward.make_vertex_rows(
            [[[make_box_ring(10, 0, 12, 2)]], [[make_box_ring(0, 0, 3, 3)]]]
        ),
    )
    assert_same_rows(swapped, [(1, 1.0, 11.0, "East")])


def test_feature_scan_skips_malformed_feature_collections(run):
    islands = [
        [make_box_ring(0, 0, 4, 4), make_box_ring(1, 1, 2, 2)],
        [make_box_ring(-7, 5, -6, 6)],
    ]
    body = make_feature_collection(
        make_feature("MultiPolygon", islands, id="AA", properties={"name": "Isles"}),
        {"geometry": None},
    )
    malformed = [body + suffix for suffix in ("}", "} junk", ',"status":"OK"')] + [
        body[:-1],
        f"[{body}]",
    ]
    files = [("map", body), *((str(n), text) for n, text in enumerate(malformed))]
    assert_same_rows(
        run(widgets.geojson_feature_scan, map_files=files),
        [
            ("map", 0, "AA", "Isles", "MultiPolygon", 2, 3, 15, -7.0, 0.0, 4.0, 6.0),
            ("map", 1, None, None, None, 0, 0, 0, None, None, None, None),
        ],
    )


def test_point_is_assigned_to_first_strictly_containing_feature(run):
    ring = make_feature(
        "Polygon", [make_box_ring(0, 0, 4, 4), make_box_ring(1, 1, 3, 3)], id="ring"
    )
    square = make_feature("Polygon", [make_box_ring(0, 0, 6, 6)])
    locations = [(0.5, 0.5), (2, 2), (4, 2), (5, 5), (6, 6)]
    totals = run(
        widgets.map_feature_totals,
        widget_points=[
            (n, *location, 2.0, START) for n, location in enumerate(locations)
        ],
        map_files=[
            ("a", make_feature_collection(ring)),
            ("b", make_feature_collection(square)),
        ],
    )
    assert_same_rows(totals, [("a", 0, "ring", 1, 2.0), ("b", 0, None, 3, 6.0)])


def test_map_export_preserves_features_and_normalizes_winding_order(spark, tmp_path):
    exterior = make_box_ring(0, 0, 4, 4)
    hole = make_box_ring(1, 1, 2, 2)
    properties = {
        "name": 'É "a"',
        "map_class": "old",
        "tags": [1, None, {"deep": None}],
        "empty": None,
    }
    polygon = make_feature(
        "Polygon", [exterior[::-1], hole], id="AA", properties=properties
    )
    multipolygon = make_feature(
        "MultiPolygon", [[exterior], [hole[::-1]]], id=7, properties=None
    )
    files = {
        "../_a b.json": make_feature_collection(
            polygon, multipolygon, {"geometry": None}, title="Made up"
        ),
        "empty": make_feature_collection(),
        "other": "[]",
    }
    source = append_input_rows(
        tmp_path / "in",
        widget_points=[
            (n, 1, 1, millions * 1e6, START) for n, millions in enumerate([1, 2, 4, 9])
        ],
        state_layer=[(0, "Near")],
        state_vertices=awkward.make_vertex_rows([[[exterior]]]),
        state_codes=[("Near", "AA")],
        map_files=files.items(),
    )
    for _ in range(2):
        exported = widgets.geojson_map_export(spark, source, str(tmp_path))
    assert_same_rows(
        exported,
        [
            ("../_a b.json", 0, "AA", 'É "a"', 6.0, 6, 10, 15.0),
            ("../_a b.json", 1, "7", None, None, None, 10, 17.0),
            ("../_a b.json", 2, None, None, None, None, 0, 0.0),
        ],
    )
    added_properties = {"total_millions": 6, "map_class": 6}
    null_properties = dict.fromkeys(added_properties)
    expected = make_feature_collection(
        make_feature(
            "Polygon",
            [exterior, hole[::-1]],
            id="AA",
            properties=properties | added_properties,
        ),
        make_feature(
            "MultiPolygon", [[exterior], [hole]], id=7, properties=null_properties
        ),
        {"geometry": None, "properties": null_properties},
        title="Made up",
    )
    written = [
        json.loads(path.read_text()) for path in sorted(tmp_path.glob("maps/[!.]*"))
    ]
    assert written == [json.loads(expected), json.loads(make_feature_collection())]
    assert list(published(tmp_path, "map_legend")["total_millions"]) == [6.0] * 8
    profile = published(tmp_path, "widget_profile")[
        ["stage", "points", "median", "iqr"]
    ]
    assert_same_rows(profile, [("raw", 4, 3e6, 3.5e6), ("trimmed", 2, 3e6, 1e6)])


def test_yearly_change_decomposes_into_mix_and_rate_effects(run):
    reports = [
        make_report(0, "1/31/15", "A", count=10),
        make_report(1, "1/31/15", "B", count=30),
        make_report(2, "1/31/16", "A", miles="3,000,000", count=60),
        make_report(3, "1/31/16", "C", count=8),
        make_report(4, "1/31/18", "A", count=1),
    ]
    assert_same_rows(
        run(accidents.accident_rate_change_breakdown, accident_reports=reports),
        [
            (2016, "segment", "Segment A", 3.75, 6.25),
            (2016, "segment", "Segment B", -15.0, 0.0),
            (2016, "segment", "Segment C", 2.0, 0.0),
            (2016, "city", "1", 0.0, -3.0),
            (2016, "product", "1", 0.0, -3.0),
        ],
    )


def test_seasonal_adjustment_removes_july_peak_unless_month_is_missing(run):
    months = [date(2015 + n // 12, n % 12 + 1, 1) for n in range(24)]
    rates = [n + 12 * (month.month == 7) for n, month in enumerate(months)]
    reports = [
        make_report(100 * product + n, f"{month}", product=product, count=rates[n])
        for product in (1, 2)
        for n, month in enumerate(months)
        if (product, n) != (2, 20)
    ]
    decomposition = run(accidents.accident_rate_seasonality, accident_reports=reports)
    trends = [n + 1.0 if 6 <= n < 18 else None for n in range(24)]
    expected = [(trends[n], rates[n] - n - 1.0, n + 1.0) for n in range(24)]
    expected += [
        (trends[n] if n < 14 else None, None, None) for n in range(24) if n != 20
    ]
    assert_same_rows(
        decomposition.select("trend", "seasonal", "adjusted_rate"), expected
    )


def test_turnover_counts_new_retained_churned_and_returning_drivers(run):
    months = {
        ("a", "c"): [1, 1, 2, 5],
        ("b", "c"): [2],
        ("a", "d"): [6],
        ("test", "c"): [9],
    }
    trip_rows = [
        (f"{driver}{month}", driver, city, None, datetime(2016, month, 9), None, START)
        for (driver, city), active_months in months.items()
        for month in active_months
    ]
    expected_counts = {
        ("c", 1): (1, 1, 0, 0, 0),
        ("c", 2): (2, 1, 1, 0, 0),
        ("c", 3): (0, 0, 0, 0, 2),
        ("c", 5): (1, 0, 0, 1, 0),
        ("c", 6): (0, 0, 0, 0, 1),
        ("d", 6): (1, 1, 0, 0, 0),
    }
    assert_same_rows(
        run(trips.driver_turnover, trips=trip_rows, driver=[("test", True)]),
        [
            (city, date(2016, month, 1), *row)
            for (city, month), row in expected_counts.items()
        ],
    )
