"""Test that per-feature GeoJSON reads and writes are independent of split boundaries."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetlens.plans.widgets.point_layer import LAYER_FILE, publish_point_layer
from fleetlens.settings import LARGE_UPLOAD_BYTES
from fleetlens.sources.geojson import (
    geojson_bodies,
    geojson_files,
    geojson_scan,
    geojson_sink,
)
from fleetlens.sources.tables import SCHEMAS, read_table
from tests import awkward
from tests.support import (
    append_input_rows,
    assert_same_rows,
    temporary_conf,
    make_df,
    published,
)


def make_large_feature_collection() -> dict:
    names = ['{"]', "\\", '\\"{', "é,[{\U0001f600", '"features": [{']
    features = [
        {
            "type": "Feature",
            "id": str(n),
            "properties": {
                "name": names[n % 5] * (n % 7),
                "features": [{"id": "inner"}],
            },
            "geometry": {
                "type": "Polygon",
                "coordinates": [awkward.make_box_ring(n, 0, n + 0.1, 1)],
            },
        }
        for n in range(300)
    ]
    foreign_members = {
        "crs": {"a": [1, {}], "b": 2},
        "links": [{"id": "no feature"}, {}],
    }
    return {
        "bbox": [0, 0, 1, 1],
        "features": features,
        **foreign_members,
        "type": "FeatureCollection",
    }


@pytest.mark.parametrize("split_bytes", [9_001, 1 << 20])
def test_split_file_scan_matches_whole_document_scan(spark, tmp_path, split_bytes):
    # Some of these synthetic files are intentionally malformed.
    text = json.dumps(make_large_feature_collection())
    empty = '{"type": "FeatureCollection", "features": [ ]}'
    bodies = dict(awkward.generate_tables()["map_files"]) | {
        "large.json": text,
        "spread.json": json.dumps(
            make_large_feature_collection(), indent=1, ensure_ascii=False
        ),
        "bad_inside.json": text.replace('"id": "170"', '"id": oops'),
        "empty.json": empty,
        "twice.json": empty * 2,
        "comma.json": empty.replace("[ ]", "[{},]"),
        "odd_items.json": empty.replace("[ ]", '[null, 7, {"id": "a"}]'),
    }
    for name, body in bodies.items():
        (tmp_path / name).write_text(
            "\N{BYTE ORDER MARK}" * (name == "spread.json") + body
        )
    with temporary_conf(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        files = geojson_files(spark, str(tmp_path))
    expected = geojson_scan(make_df(spark, SCHEMAS["map_files"], bodies.items()))
    assert_same_rows(geojson_scan(files), expected)
    large_file_df = files.features.filter("file_name = 'large.json'")
    assert large_file_df.count() == 300
    assert (
        split_bytes > len(text)
        or large_file_df.select(F.spark_partition_id()).distinct().count() > 2
    )


@pytest.mark.parametrize("size", [1_000, 0], ids=["in pieces", "at every brace"])
def test_large_document_in_table_is_split_across_partitions(spark, tmp_path, size):
    rows = [
        *awkward.generate_tables()["map_files"],
        ("large.json", json.dumps(make_large_feature_collection())),
    ]
    table = read_table(spark, append_input_rows(tmp_path, map_files=rows), "map_files")
    with temporary_conf(spark, {LARGE_UPLOAD_BYTES: size}):
        features = geojson_scan(geojson_bodies(table))
    assert_same_rows(features, geojson_scan(table))
    partition_ids = features.filter("map_file = 'large.json'").select(
        F.spark_partition_id()
    )
    assert partition_ids.distinct().count() > 2


def test_split_file_round_trip_preserves_feature_order_and_top_level_members(
    spark, tmp_path
):
    (tmp_path / "in.json").write_text(json.dumps(make_large_feature_collection()))
    totals = make_df(spark, "feature_id string, total int", [("3", 30)])
    with temporary_conf(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        input_files = geojson_files(spark, str(tmp_path / "in.json"))
        written = geojson_sink(input_files, totals, str(tmp_path / "out"))
    expected = json.loads(json.dumps(make_large_feature_collection()))
    for feature in expected["features"]:
        feature["properties"]["total"] = 30 if feature["id"] == "3" else None
    assert json.loads((tmp_path / "out" / "in.json").read_text()) == expected
    assert written.features.count() == 300


def test_republishing_point_layer_removes_stale_tiles(spark, tmp_path):
    def publish(*locations):
        rows = [
            (9 - n, *location, 0.1, datetime(2016, 1, 1))
            for n, location in enumerate(locations)
        ]
        result = publish_point_layer(
            make_df(spark, SCHEMAS["widget_points"], rows), 1, str(tmp_path)
        )
        (template,) = json.loads((tmp_path / LAYER_FILE).read_text())["tiles"]
        tile_paths = sorted(tmp_path.glob(template.format(z=1, x="*", y="[!.]*")))
        return result, {
            "/".join(path.parts[-2:]): json.loads(path.read_text())
            for path in tile_paths
        }

    _, tiles = publish((85.0, 180.0), (-1.0, -180.0), (85.1, 0.0), (None, 0.0))
    assert list(tiles) == ["0/1.geojson", "1/0.geojson"]
    assert list(published(tmp_path, "points_off_the_map")["point_id"]) == [7]
    assert list(published(tmp_path, "rejected_points")["point_id"]) == [6]

    result, tiles = publish((1e-7, 0.1 + 0.2), (1.0, 2.0))
    assert_same_rows(
        result, [(8, 1, 0, 0, 2.0, 1.0, 0.1), (9, 1, 0, 1, 0.1 + 0.2, 1e-7, 0.1)], 0
    )
    assert list(tiles) == ["1/0.geojson"]
    assert tiles["1/0.geojson"]["features"][0] == {
        "type": "Feature",
        "id": "8",
        "geometry": {"type": "Point", "coordinates": [2.0, 1.0]},
        "properties": {"widgets": 0.1},
    }
    assert publish()[1] == {}
