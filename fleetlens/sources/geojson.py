"""Read GeoJSON feature collections as a table of features, and write them back out.

Files are read and written feature by feature, so a whole file never has to fit in a single row or
in one task's memory.
"""

from collections.abc import Callable
from typing import NamedTuple, Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.evaluation import evaluate_once
from fleetlens.functions.text import is_json, parse_json_as
from fleetlens.operators.joins import FILE_EXPANSION_FACTOR, Lookup
from fleetlens.operators.skew import estimate_scan_bytes, task_count
from fleetlens.settings import LARGE_UPLOAD_BYTES
from fleetlens.sources.files import move_part_file
from fleetlens.sources.json_parts import (
    split_bodies_into_chunks,
    read_file_chunks,
    concat_parts,
    json_parts,
)
from fleetlens.sources.workspace import checkpoint, materialize, create_scratch_folder

# Coordinates are first read as a string, because their nesting depth depends on the geometry type.
_FEATURE_SCHEMA = """struct<
    id: string,
    properties: struct<{properties}>,
    geometry: struct<type: string, coordinates: string>>"""

# Builds a document outline in which each array is reduced to its first and last item numbers.
_OUTLINE = """
    CASE mark WHEN '[' THEN '[' || item_no WHEN ']' THEN ',' || item_no || ']' ELSE mark END
    || IF(is_item, '', text)"""

_JSON_OBJECT_TYPE = "map<string, variant>"

_POLYGONS = """
    from_json(
        CASE feature.geometry.type
            WHEN 'MultiPolygon' THEN feature.geometry.coordinates
            WHEN 'Polygon' THEN concat('[', feature.geometry.coordinates, ']')
        END,
        'array<array<array<array<double>>>>')"""

_SHAPE = f"""
    transform(coalesce({_POLYGONS}, array()), polygon ->
        transform(polygon, ring ->
            transform(ring, xy -> named_struct('lng', get(xy, 0), 'lat', get(xy, 1)))))"""


def ring_area_sql(x: str, y: str) -> str:
    """Build SQL for the signed area of `ring`, which is negative if the ring is clockwise.

    `x` and `y` are the accessors for a position's coordinates, such as `[0]` or `.lng`.
    """
    cross_product = f"one{x} * next{y} - next{x} * one{y}"
    terms = (
        f"zip_with(ring, slice(ring, 2, size(ring)), (one, next) -> {cross_product})"
    )
    return f"aggregate({terms}, 0D, (twice, term) -> twice + coalesce(term, 0)) / 2"


class FeatureCollections(NamedTuple):
    """Feature collections as JSON text, keyed by `file_name`.

    `frames` holds each file's top-level object as `frame`; any features embedded in it are ignored.
    `features` has one row per `feature`, with its position in the file as `feature_no`.
    """

    frames: DataFrame
    features: DataFrame

    @classmethod
    def of_bodies(cls, files: DataFrame) -> Self:
        """Parse the feature collections in a table of whole files (`file_name`, `body`)."""
        document = evaluate_once(parse_json_as("body", _JSON_OBJECT_TYPE)).alias(
            "document"
        )
        is_collection = (
            f"{_get_member_sql('document', 'type', 'string')} = 'FeatureCollection'"
        )
        collections_df = materialize(
            files.select("file_name", document).filter(is_collection)
        )
        features_sql = f"transform({_get_member_sql('document', 'features', 'array<variant>')}, f -> to_json(f))"
        return cls(
            collections_df.selectExpr(
                "file_name", f"{_drop_features_sql('document')} AS frame"
            ),
            collections_df.selectExpr(
                "file_name", f"posexplode({features_sql}) AS (feature_no, feature)"
            ),
        )


def geojson_files(
    spark: SparkSession, path: str | list[str], levels: int = 1
) -> FeatureCollections:
    """Read the feature collections at a path, splitting large files across tasks.

    The result does not depend on split boundaries or line breaks. A file with malformed JSON
    anywhere in it is skipped. `file_name` includes at least `levels` path segments.
    """
    return _assemble_collections(json_parts(read_file_chunks(spark, path, levels)))


def geojson_bodies(files: DataFrame) -> FeatureCollections | DataFrame:
    """Return a stored table of `file_name` and `body`, split by feature if any body is large."""
    max_bytes = LARGE_UPLOAD_BYTES.of(files.sparkSession)
    is_small = estimate_scan_bytes(files) * FILE_EXPANSION_FACTOR <= max_bytes
    if is_small or files.filter(F.octet_length("body") > max_bytes).isEmpty():
        return files
    return _assemble_collections(json_parts(split_bodies_into_chunks(files, max_bytes)))


def geojson_scan(files: FeatureCollections | DataFrame, **properties: str) -> DataFrame:
    """Return one row per feature, with the typed `properties`.

    `files` may be a DataFrame of (`file_name`, `body`). `shape` has the same structure as in
    `boundary_layer` and is empty unless the geometry is a Polygon or a MultiPolygon. A body that is
    not a FeatureCollection produces no rows.
    """
    return _parse_features(files, {"name": "string", **properties}).selectExpr(
        "file_name AS map_file",
        "INT(feature_no) AS feature_no",
        "feature.id AS feature_id",
        "feature.properties.name AS feature_name",
        "feature.geometry.type AS geometry_type",
        f"{_SHAPE} AS shape",
        *[f"feature.properties.{name}" for name in properties],
    )


def geojson_points(
    files: FeatureCollections | DataFrame, **properties: str
) -> DataFrame:
    """Return one row per Point feature, with its `lng` and `lat` and the typed `properties`."""
    position = evaluate_once(
        F.from_json("feature.geometry.coordinates", "array<double>")
    )
    points = _parse_features(files, properties).filter(
        "feature.geometry.type = 'Point'"
    )
    return points.withColumn("position", position).selectExpr(
        "file_name AS map_file",
        "BIGINT(feature_no) AS feature_no",
        "feature.id AS feature_id",
        "get(position, 0) AS lng",
        "get(position, 1) AS lat",
        "feature.properties.*",
    )


def geojson_sink(
    files: FeatureCollections | DataFrame, values: DataFrame, folder: str
) -> FeatureCollections:
    """Write each FeatureCollection in `files` to `folder`, then read back and return the output.

    `values` is joined on `feature_id`, and its other columns are added as feature properties. Outer
    rings are oriented counterclockwise and holes clockwise, per RFC 7946; everything else is
    preserved. Each file keeps its name, percent-encoded, and atomically replaces any existing file.
    """
    collections = (
        files
        if isinstance(files, FeatureCollections)
        else FeatureCollections.of_bodies(files)
    )
    parsed_df = collections.features.withColumn(
        "feature", evaluate_once(parse_json_as("feature", _JSON_OBJECT_TYPE))
    )
    parsed_df = parsed_df.withColumns(
        {
            "feature_id": F.expr(_get_member_sql("feature", "id", "string")),
            "properties": F.expr(
                _get_member_sql("feature", "properties", _JSON_OBJECT_TYPE)
            ),
            "geometry": F.expr(
                _get_member_sql("feature", "geometry", _JSON_OBJECT_TYPE)
            ),
        }
    )
    new_properties = {
        name: f"CAST({name} AS VARIANT)" for name in values.drop("feature_id").columns
    }
    properties_sql = _set_members_sql("properties", **new_properties)
    feature_sql = _set_members_sql(
        "feature", properties=properties_sql, geometry=_orient_rings_sql()
    )
    joined_df = Lookup.computed(values).join(parsed_df, ["feature_id"], "left")
    features = joined_df.withColumn("feature", F.expr(f"to_json({feature_sql})"))
    updated = FeatureCollections(collections.frames, features)
    if not (
        paths := write_collections(
            updated, lambda name: f"{folder}/{_sanitize_file_name(name)}"
        )
    ):
        return collections
    written = geojson_files(values.sparkSession, paths)
    decoded_dfs = [
        df.withColumn("file_name", F.url_decode("file_name")) for df in written
    ]
    return FeatureCollections(*decoded_dfs)


def write_collections(
    collections: FeatureCollections, get_path: Callable[[str], str]
) -> list[str]:
    """Write each collection to `get_path(file_name)`, one feature per line, and return the paths.

    Features are serialized in parallel before the shuffle. A file must be written sequentially, so
    a single task then sorts its lines, spilling to disk if necessary.
    """
    frames = checkpoint(collections.frames)
    features = collections.features
    file_key = F.concat(F.lit("f"), F.sha2("file_name", 256)).alias("file")
    members = frames.withColumn("members", parse_json_as("frame", _JSON_OBJECT_TYPE))
    members = members.select(
        file_key, F.expr(_drop_features_sql("members")).alias("members")
    )
    header_sql = """concat(left(members, length(members) - 1), ',"features":[')"""
    headers_and_footers = members.selectExpr(
        "file", f"stack(2, 0, {header_sql}, 2, ']}}') AS (section, line)"
    )
    line = F.coalesce("feature", F.lit("null")).alias("line")
    lines = features.select(file_key, F.lit(1).alias("section"), "feature_no", line)
    lines = lines.unionByName(headers_and_footers, allowMissingColumns=True)

    sort_keys = ["section", "feature_no"]
    previous_section = F.lag("section").over(
        Window.partitionBy("file").orderBy(*sort_keys)
    )
    comma = F.when((F.col("section") == 1) & (previous_section == 1), ",").otherwise("")
    lines = lines.withColumn("line", F.concat(comma, "line")).sortWithinPartitions(
        "file", *sort_keys
    )
    staging_path = f"{create_scratch_folder(frames.sparkSession)}/collections"
    writer = lines.select("file", "line").write.option("maxRecordsPerFile", 0)
    writer.partitionBy("file").text(staging_path)
    paths = {
        key: get_path(name)
        for key, name in frames.select(file_key, "file_name").collect()
    }
    for key, path in paths.items():
        move_part_file(frames.sparkSession, f"{staging_path}/file={key}", path)
    return sorted(paths.values())


def _assemble_collections(parts: DataFrame) -> FeatureCollections:
    outline_parts = parts.filter("mark != ',' AND (mark != '' OR NOT is_item)").groupBy(
        "file_name"
    )
    outline = parse_json_as("outline", "struct<type: string, features: array<bigint>>")
    feature_ranges = Lookup.computed(
        outline_parts.agg(concat_parts(F.expr(_OUTLINE)).alias("outline"))
        .withColumn("outline", evaluate_once(outline))
        .filter("outline.type = 'FeatureCollection'")
        .selectExpr(
            "file_name", "outline.features[0] AS first", "outline.features[1] AS last"
        )
    )
    parts = feature_ranges.join(parts, ["file_name"])
    is_feature = F.expr("(is_item AND item_no BETWEEN first AND last) IS TRUE")
    frames = parts.filter(~is_feature | (F.col("mark") == "[")).groupBy("file_name")
    frame_text = F.concat("mark", F.when(is_feature, "").otherwise(F.col("text")))
    frames = checkpoint(frames.agg(concat_parts(frame_text).alias("frame")))

    feature_parts = parts.filter(is_feature).withColumns(
        {"feature_no": F.expr("item_no - first"), "is_alone": F.expr("first = last")}
    )
    keys = ["file_name", "feature_no", "is_alone"]
    fragments = feature_parts.filter("NOT is_whole").repartition(
        task_count(parts.sparkSession), *keys
    )
    reassembled_df = fragments.groupBy(*keys).agg(
        concat_parts(F.col("text")).alias("text")
    )
    items = (
        feature_parts.filter("is_whole")
        .select(*keys, "text")
        .union(checkpoint(reassembled_df))
    )
    items = items.filter(~(F.col("is_alone") & F.col("text").rlike(r"\A[ \t\r\n]*+\z")))
    features = items.selectExpr("file_name", "feature_no", "text AS feature")

    json_texts = features.select("file_name", "feature").union(frames)
    malformed_files = Lookup.computed(
        json_texts.filter(~is_json("feature")).select("file_name").distinct()
    )
    valid_dfs = [
        malformed_files.join(df, ["file_name"], "left_anti")
        for df in (frames, features)
    ]
    return FeatureCollections(*valid_dfs)


def _parse_features(
    files: FeatureCollections | DataFrame, properties: dict[str, str]
) -> DataFrame:
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in properties.items())
    feature_schema = _FEATURE_SCHEMA.format(properties=fields)
    if isinstance(files, FeatureCollections):
        parsed_feature = evaluate_once(parse_json_as("feature", feature_schema))
        return files.features.withColumn("feature", parsed_feature)
    document = parse_json_as(
        "body", f"struct<type: string, features: array<{feature_schema}>>"
    )
    features_sql = "IF(document.type = 'FeatureCollection', document.features, NULL)"
    parsed_df = files.select("file_name", document.alias("document"))
    return parsed_df.selectExpr(
        "file_name", f"posexplode({features_sql}) AS (feature_no, feature)"
    )


def _drop_features_sql(members: str) -> str:
    return f"to_json(to_variant_object(map_filter({members}, (name, _) -> name != 'features')))"


def _get_member_sql(members: str, name: str, data_type: str) -> str:
    return f"try_variant_get({members}['{name}'], '$', '{data_type}')"


def _set_members_sql(members: str, **updates: str) -> str:
    names = ", ".join(f"'{name}'" for name in updates)
    unchanged_sql = (
        f"map_filter(coalesce({members}, map()), (name, _) -> name NOT IN ({names}))"
    )
    pairs = ", ".join(f"'{name}', {value}" for name, value in updates.items())
    return f"to_variant_object(map_concat({unchanged_sql}, map({pairs})))"


def _orient_rings_sql() -> str:
    """Build SQL for a feature's `geometry` with its polygon rings in RFC 7946 winding order."""
    has_wrong_winding = f"IF(ring_no = 0, 1, -1) * {ring_area_sql('[0]', '[1]')} < 0"
    rings_template = f"transform({{}}, (ring, ring_no) -> IF({has_wrong_winding}, reverse(ring), ring))"
    polygon_type = "array<array<array<double>>>"
    polygon_sql = _get_member_sql("geometry", "coordinates", polygon_type)
    multipolygon_sql = _get_member_sql(
        "geometry", "coordinates", f"array<{polygon_type}>"
    )
    coords_by_type = {
        "Polygon": rings_template.format(polygon_sql),
        "MultiPolygon": f"transform({multipolygon_sql}, polygon -> {rings_template.format('polygon')})",
    }
    cases = [
        f"WHEN '{geometry_type}' THEN "
        + _set_members_sql("geometry", coordinates=f"to_variant_object({coords})")
        for geometry_type, coords in coords_by_type.items()
    ]
    geometry_type = _get_member_sql("geometry", "type", "string")
    return f"CASE {geometry_type} {' '.join(cases)} ELSE feature['geometry'] END"


def _sanitize_file_name(name: str) -> str:
    """Percent-encode a file name to prevent path traversal and stop Spark treating it as hidden."""
    encoded = quote(name, safe="")
    return (
        f"%{ord(encoded[0]):02X}{encoded[1:]}"
        if encoded.startswith((".", "_"))
        else encoded
    )
