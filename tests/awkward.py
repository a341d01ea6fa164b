"""Generate small versions of all input tables, as skewed and dirty as their constraints allow.

All data is synthetic, including the deliberately corrupted CSV and JSON text.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

NAN, INF = math.nan, math.inf
STATE_TYPES = ["administrative_area_level_1", "political"]


def make_box_ring(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


# Edge cases: an island in a hole, an enclave, an overlap, a concave polygon, an antimeridian split.
SHAPES = {
    "Lakeland": [
        [make_box_ring(0, 0, 4, 4), make_box_ring(1, 1, 3, 3)],
        [make_box_ring(1.5, 1.5, 2.5, 2.5)],
    ],
    "Ringshire": [[make_box_ring(4, 0, 8, 4)[::-1], make_box_ring(5, 1, 6, 2)]],
    'Enclave, "The" ': [[make_box_ring(5, 1, 6, 2)]],
    "Überlap": [[[(4, 2), (7, 5), (4, 8), (1, 5), (4, 2)]]],
    "comb": [
        [
            [
                (-6, -3),
                (-1, -3),
                (-1, 2),
                (-2, -2),
                (-3, 2),
                (-3, 2),
                (-4.125, -2),
                (-6, -3),
            ]
        ]
    ],
    "Dateline": [
        [make_box_ring(178, 50, 180, 52)],
        [make_box_ring(-180, 50, -178, 52)],
    ],
    "Empty": [[make_box_ring(100, 10, 101, 11)]],
}


def make_vertex_rows(shapes) -> list[tuple]:
    return [
        (record_no, polygon_no, ring_no, vertex_no, lng, lat)
        for record_no, polygons in enumerate(shapes)
        for polygon_no, rings in enumerate(polygons)
        for ring_no, ring in enumerate(rings)
        for vertex_no, (lng, lat) in enumerate(ring)
    ]


def make_geocode_result(name: str | None, types=STATE_TYPES) -> dict:
    return {
        "types": types,
        "address_components": [{"long_name": name}, {"long_name": "Country"}],
    }


def generate_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    reports = [
        (index * 3 - 50, *_generate_report(rng), _random_date(rng))
        for index in range(1500)
    ]
    points = [
        (index - 5, *_generate_reading(rng), _random_timestamp(rng))
        for index in range(1200)
    ]
    return {
        "driver": [(f"d{n}", {1: True, 2: None}.get(n % 7, False)) for n in range(16)],
        "city": _make_cities(),
        "trips": _generate_trips(rng),
        "accident_reports": reports,
        "widget_points": points,
        "geocode_responses": _generate_geocode_responses(rng),
        "csv_uploads": _generate_uploads(rng),
        "state_layer": [*enumerate(SHAPES), (99, "Shapeless")],
        "state_vertices": make_vertex_rows(SHAPES.values())[::-1],
        "state_codes": [
            ("Lakeland", "LL"),
            ("Überlap", "UB"),
            ("comb", None),
            ("Empty", "EM"),
        ]
        + [('Enclave, "The" ', "EN"), ("Dateline", "DL")],
        "map_files": _make_geojson_files(),
    }


def _maybe_edge_case(rng: random.Random, default, *edge_cases, share: float = 0.08):
    return rng.choice(edge_cases) if rng.random() < share else default


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2016, 2, 20) + timedelta(hours=3 * rng.randrange(2900), minutes=30)


def _random_date(rng: random.Random) -> date:
    return date(2015, 6, 1) + timedelta(days=rng.randrange(700))


def _make_cities() -> list[tuple]:
    target_country = "United State"
    return [
        ("c0", "Springfield", target_country, "America/New_York"),
        ("c1", "Springfield", target_country, "-08:00"),
        ("c2", "springfield ", target_country, "+05:45"),
        ("c3", None, target_country, "Pacific/Auckland"),
        ("c4", "Nowhere", target_country, "america/new_york"),
        ("c5", "Shorthand", target_country, "PST"),
        ("c6", "Unset", target_country, None),
        ("c7", "Abroad", "United States", "UTC"),
        ("c8", "Sloppy", None, "+5:00"),
    ]


def _generate_trips(rng: random.Random) -> list[tuple]:
    boundary_times = [
        datetime(2016, 12, 31, 23, 59, 59),
        datetime(2016, 12, 31, 23, 59, 59, 500_000),
        datetime(2017, 2, 1, 4, 59, 59),
        datetime(2017, 2, 1, 4, 59, 59, 1),
        datetime(2017, 1, 1, 5),
        datetime(2016, 3, 13, 2, 30),
        datetime(2016, 11, 6, 6, 30),
    ]
    trips = []
    for index in range(1400):
        driver_id = "d0" if index % 3 == 0 else f"d{rng.randrange(14)}"
        requested_at = (
            datetime(2016, 7, 4) if index % 9 == 0 else _random_timestamp(rng)
        )
        requested_at = _maybe_edge_case(rng, requested_at, None, *boundary_times)
        status = "cancelled" if rng.random() < 0.3 else "completed"
        trips.append(
            (
                f"t{rng.getrandbits(40):x}",
                _maybe_edge_case(rng, driver_id, None, "deleted", ""),
                _maybe_edge_case(
                    rng, f"c{rng.choice([0, 0, 0, 1, 1, *range(9)])}", None, "closed"
                ),
                _maybe_edge_case(
                    rng, status, None, "", "Cancelled", " completed", "no_show"
                ),
                requested_at,
                _maybe_edge_case(
                    rng, requested_at, None, datetime(2016, 1, 1), *boundary_times
                ),
                _maybe_edge_case(
                    rng, requested_at or _random_timestamp(rng), datetime(2017, 1, 1)
                ),
            )
        )
    trips += rng.choices(trips, k=100) + [trips[3]] * 400
    rng.shuffle(trips)
    return trips


def _generate_report(rng: random.Random) -> tuple:
    if rng.random() < 0.2:
        return "1/31/15", "Segment A", "City 1", "Product 1", "500,000", 40
    year, month = divmod(rng.randrange(2014 * 12, 2017 * 12), 12)
    day = date(year, month + 1, 1) - timedelta(days=1)
    date_text = rng.choice(
        [f"{day}", f"{day.month}/{day.day}/{day:%y}", f" {day:%m/%d/%Y} "]
    )
    city = rng.choice([1, 1, 2, 3, 10])
    product = rng.choice([1, 2, 2, 12])
    if day.year == 2016 and rng.random() < 0.1:
        city, product = 77, rng.choice([product, 30])
    miles = rng.randrange(20_000, 2_000_000)
    accidents = round(
        miles * (20 * city**0.5 + 8 * product) * rng.lognormvariate(0, 0.6) / 1e6
    )
    bad_dates = [
        "2/30/15",
        "2015-1-31",
        "13/1/2015",
        "1/31/015",
        "0000-01-31",
        "2015-01-31 x",
    ]
    bad_miles = [
        "NaN",
        "inf",
        "12d",
        "0x1p3",
        "1e999",
        " ",
        "1.5e5",
        ".5",
        "7.",
        "0",
        "-5",
        "500",
    ]
    return (
        _maybe_edge_case(rng, date_text, None, "", "1/15/15", "12/31/99", *bad_dates),
        _maybe_edge_case(
            rng,
            f"Segment {rng.choice('AAB')}",
            None,
            "",
            "segment B",
            "Segment É=",
            "S",
        ),
        _maybe_edge_case(
            rng,
            f"City {city}",
            None,
            "City",
            "CITY 002 ",
            "City 1.0",
            "City 99999999999",
        ),
        _maybe_edge_case(
            rng, f"Product {product}", "", "Product_2", "Product -4", "Product 3/4"
        ),
        _maybe_edge_case(rng, f"{miles:,}", None, *bad_miles),
        _maybe_edge_case(rng, accidents, None, -1, 0, 1),
    )


def _generate_reading(rng: random.Random) -> tuple:
    lat = rng.randrange(-32, 72) / 8
    lng = rng.randrange(-56, 72) / 8
    lat, lng = _maybe_edge_case(rng, (lat, lng), (0.5, 0.5), share=0.3)
    antimeridian_points = (51.0, 179.0), (51.0, -179.5), (51.0, 180.0)
    lat, lng = _maybe_edge_case(rng, (lat, lng), *antimeridian_points, (-0.0, 0.0))
    widgets = _maybe_edge_case(
        rng, round(rng.lognormvariate(5, 2), 5), 100.0, share=0.3
    )
    return (
        _maybe_edge_case(rng, lat, None, NAN, -INF, 90.0, 95.0, share=0.04),
        _maybe_edge_case(rng, lng, None, NAN, INF, 1e300, share=0.04),
        _maybe_edge_case(rng, widgets, None, NAN, INF, -INF, 0.0, -3.5, 9288.83183),
    )


def _generate_geocode_responses(rng: random.Random) -> list[tuple]:
    rows = []
    for point_id in rng.sample(range(-5, 1300), 500):
        state_result = make_geocode_result(
            rng.choice([*SHAPES, "lakeland", "Elsewhere"])
        )
        valid_body = json.dumps(
            [{"types": ["route"]}, state_result], ensure_ascii=rng.random() < 0.5
        )
        edge_case_results = [
            [],
            state_result,
            [state_result, state_result],
            [7, None, "text", [], state_result],
            [
                {"types": "text"},
                {"types": STATE_TYPES, "address_components": []},
                state_result,
            ],
            [
                make_geocode_result("Lakeland", STATE_TYPES[:1]),
                make_geocode_result("comb", STATE_TYPES[::-1]),
            ],
            [make_geocode_result(None)],
        ]
        edge_case_bodies = [
            None,
            "",
            "null",
            valid_body[:-9],
            valid_body + " x",
            *map(json.dumps, edge_case_results),
        ]
        rows.append(
            (
                point_id,
                _random_timestamp(rng),
                _maybe_edge_case(rng, valid_body, *edge_case_bodies, share=0.4),
            )
        )
    rows += rng.choices(rows, k=30) + [rows[0]] * 250
    rng.shuffle(rows)
    return rows


def _generate_csv_body(
    rng: random.Random, header: list[str], records: list[tuple]
) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    column_order = rng.sample(range(len(header) + 1), len(header) + 1)
    records_with_notes = [
        (*record, _maybe_edge_case(rng, "", 'see "notes", page 2'))
        for record in records
    ]
    lines = [
        ",".join(format_field(row[index]) for index in column_order)
        for row in [(*header, "note"), *records_with_notes]
    ]
    lines[1:] = [
        _maybe_edge_case(
            rng, line, "", " ", line + ",", line + '"', line.partition(",")[0]
        )
        for line in lines[1:]
    ]
    newline = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\N{BYTE ORDER MARK}"])
        + newline.join(lines)
        + rng.choice(["", newline])
    )


def _generate_uploads(rng: random.Random) -> list[tuple]:
    report_header = [
        "Month_Ending",
        "Segment",
        "City",
        "Product",
        "Miles",
        "Reported_Accidents",
    ]
    point_header = ["lat", "lng", "widgets"]
    files = []
    for name, num_rows in [
        ("a", 30),
        ("b", 400),
        ("a", 60),
        ("c", 20),
        ("d", 50),
        ("c", 0),
    ]:
        reports, readings = (
            [make_row(rng) for _ in range(num_rows)]
            for make_row in (_generate_report, _generate_reading)
        )
        files.append(
            ("accidents", name, _generate_csv_body(rng, report_header, reports))
        )
        files.append(("widgets", name, _generate_csv_body(rng, point_header, readings)))
    files += [
        ("widgets", "partial", 'lng,"widgets"\n 1.5E0 ,"1,5"\n"2",""\n'),
        (
            "accidents",
            "partial",
            "Miles,Reported_Accidents\n1,two\n2,3.0\n3,9223372036854775808",
        ),
        ("accidents", "nothing", ""),
        ("other", "a", "x,x,\n1, NaN,\n-2,1e3,\n"),
    ]
    uploads = [(index * 2**33, *file) for index, file in enumerate(files)]
    rng.shuffle(uploads)
    return uploads


def _make_geojson_files() -> list[tuple]:
    def build_state_feature(code, name: str, **overrides) -> dict:
        polygons = SHAPES[name]
        geometry = {"coordinates": polygons[0], "type": "Polygon"}
        if len(polygons) > 1:
            geometry = {"type": "MultiPolygon", "coordinates": polygons}
        return {
            "id": code,
            "properties": {"name": name},
            "geometry": geometry,
            **overrides,
        }

    features = [
        build_state_feature("LL", "Lakeland"),
        build_state_feature("UB", "Überlap"),
        build_state_feature("UB", "Überlap", geometry=None),
        build_state_feature(None, "comb", properties=None),
        build_state_feature(
            "EM", "Empty", geometry={"type": "Point", "coordinates": [1, 2]}
        ),
        build_state_feature("EN", 'Enclave, "The" '),
        build_state_feature(12, "Ringshire"),
    ]
    collection = {"features": features, "type": "FeatureCollection"}
    return [
        ("compact.json", json.dumps(collection)),
        (
            "indented.json",
            json.dumps({**collection, "features": features[:2]}, indent=1),
        ),
        ("cut_off.json", json.dumps(collection)[:-20]),
        ("other_type.json", json.dumps({**collection, "type": "Topology"})),
        ("array.json", json.dumps([collection])),
    ]
