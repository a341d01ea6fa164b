"""Export the readings as a GeoJSON point layer for a web map, one file per tile."""

import json
import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.filters import split_valid_points
from fleetlens.plans.widgets.readings import trim_upper_tail
from fleetlens.sources import files
from fleetlens.sources.geojson import (
    FeatureCollections,
    geojson_files,
    geojson_points,
    write_collections,
)
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.tables import read_table
from fleetlens.sources.workspace import checkpoint

LAYER_FILE = "point_layer.json"

_WITHIN_MAP_BOUNDS = "lat BETWEEN -85 AND 85 AND lng BETWEEN -180 AND 180"

# Limit the file count: a zoom level has 4**zoom tiles, and the driver names each tile's file.
_MAX_ZOOM = 10


def widget_point_layer_job(
    spark: SparkSession, source: str, output: str | None = None, *, zoom: int = 5
) -> DataFrame:
    """Publish the trimmed readings as GeoJSON points in web map tiles, and read them back.

    See `publish_point_layer` for the outputs.
    """
    return publish_point_layer(read_table(spark, source, "widget_points"), zoom, output)


def publish_point_layer(
    points_df: DataFrame, zoom: int, output: str | None = None
) -> DataFrame:
    """Write `<zoom>/<tile_x>/<tile_y>.geojson` for each non-empty tile, with points sorted by ID.

    Tiles are written to a new folder under `point_layer`. The TileJSON file `point_layer.json` is
    then replaced to reference it, so maps switch over in one step and show no stale tiles.
    `point_tiles` lists the files. Points without finite coordinates go to `rejected_points`, and
    those outside the map bounds to `points_off_the_map`. Returns the features read back from the
    written tiles.
    """
    if not 0 <= zoom <= _MAX_ZOOM:
        raise ValueError(f"zoom must be from 0 to {_MAX_ZOOM}")
    output_folder = OutputFolder(points_df.sparkSession, output)
    valid_df, rejected_df = split_valid_points(points_df)
    output_folder.publish("rejected_points", rejected_df)
    output_folder.publish(
        "points_off_the_map", valid_df.filter(f"NOT ({_WITHIN_MAP_BOUNDS})")
    )

    tiled_points_df = (
        trim_upper_tail(points_df)
        .filter(_WITHIN_MAP_BOUNDS)
        .withColumn("file_name", _tile_file(zoom))
    )
    tiles_df = checkpoint(
        tiled_points_df.groupBy("file_name").agg(F.count("*").alias("points"))
    )
    layer = FeatureCollections(
        tiles_df.select(
            "file_name", F.lit('{"type": "FeatureCollection"}').alias("frame")
        ),
        tiled_points_df.select(
            "file_name", F.col("point_id").alias("feature_no"), _point_feature()
        ),
    )
    relative_dir = f"point_layer/{uuid.uuid4().hex}"
    layer_dir = output_folder.child(relative_dir)
    if write_collections(layer, lambda file_name: f"{layer_dir}/{file_name}"):
        layer = geojson_files(
            output_folder.spark, f"{layer_dir}/*/*/*.geojson", levels=3
        )
    tile_path = F.concat(F.lit(f"{layer_dir}/"), "file_name").alias("path")
    output_folder.publish(
        "point_tiles",
        tiles_df.select(*_parse_tile_coordinates("file_name"), "points", tile_path),
    )
    url_template = relative_dir + "/{z}/{x}/{y}.geojson"
    tilejson = {
        "tilejson": "3.0.0",
        "tiles": [url_template],
        "minzoom": zoom,
        "maxzoom": zoom,
    }
    files.write_text(
        output_folder.spark, output_folder.child(LAYER_FILE), json.dumps(tilejson)
    )

    point_id = F.col("feature_id").cast("bigint").alias("point_id")
    features_df = geojson_points(layer, widgets="double")
    return features_df.select(
        point_id,
        *_parse_tile_coordinates("map_file"),
        "feature_no",
        "lng",
        "lat",
        "widgets",
    )


def _tile_file(zoom: int) -> Column:
    """Return the relative path of a point's Web Mercator tile (XYZ scheme, north-west origin)."""
    tiles_per_axis = 2**zoom
    x = F.least(
        F.floor((F.col("lng") + 180) / 360 * tiles_per_axis), F.lit(tiles_per_axis - 1)
    )
    y = F.floor(tiles_per_axis / 2 * (1 - F.asinh(F.tan(F.radians("lat"))) / math.pi))
    return F.concat(F.concat_ws("/", F.lit(zoom), x, y), F.lit(".geojson"))


def _parse_tile_coordinates(path_column: str) -> list[Column]:
    path_parts = F.split(path_column, "[/.]")
    return [
        path_parts[1].cast("int").alias("tile_x"),
        path_parts[2].cast("int").alias("tile_y"),
    ]


def _point_feature() -> Column:
    return F.expr("""
        to_json(named_struct(
            'type', 'Feature',
            'id', string(point_id),
            'geometry', named_struct('type', 'Point', 'coordinates', array(lng, lat)),
            'properties', named_struct('widgets', widgets))) AS feature""")
