"""Input table schemas, and batch and streaming readers that load the tables by name."""

import os
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fleetlens.settings import FILES_PER_BATCH

CATALOG_PREFIX = "catalog:"

# Timestamps are stored in UTC without a time zone.
SCHEMAS = {
    "trips": (
        "uuid string, driver_uuid string, city_uuid string, status string, "
        "request_at timestamp_ntz, completed_at timestamp_ntz, recorded_at timestamp_ntz"
    ),
    "driver": "uuid string, is_test_account boolean",
    "city": "uuid string, city_name string, country_name string, timezone string",
    "accident_reports": (
        "row_id bigint, month_ending string, segment string, city string, product string, "
        "miles string, reported_accidents bigint, received_on date"
    ),
    "widget_points": (
        "point_id bigint, lat double, lng double, widgets double, observed_at timestamp_ntz"
    ),
    "geocode_responses": "point_id bigint, fetched_at timestamp_ntz, response string",
    "csv_uploads": "upload_id bigint, feed string, file_name string, body string",
    "state_layer": "record_no bigint, state_name string",
    "state_vertices": (
        "record_no bigint, polygon_no int, ring_no int, vertex_no int, lng double, lat double"
    ),
    "state_codes": "state_name string, state_code string",
    "map_files": "file_name string, body string",
}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the table called `name` from a source.

    A source is either a folder containing `<name>.parquet` (a file or a folder of files), or
    `catalog:<database>`. A bare `catalog:` refers to the current database and temporary views.
    """
    if source.startswith(CATALOG_PREFIX):
        return spark.table(get_qualified_table_name(source, name))
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def read_table_stream(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Like `read_table`, but as a stream that picks up files as they are added to the table."""
    reader = create_stream_reader(spark).option(
        "maxFilesPerTrigger", FILES_PER_BATCH.of(spark)
    )
    return open_stream(reader, source, name)


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader whose micro-batches include all new files, regardless of count or age."""
    # By default, a file that arrives with a modification time over a week old is skipped.
    return spark.readStream.option("maxFileAge", "36500d")


def open_stream(reader: DataStreamReader, source: str, name: str) -> DataFrame:
    if source.startswith(CATALOG_PREFIX):
        return reader.table(get_qualified_table_name(source, name))
    # The streaming file source accepts a single file only through a glob pattern.
    return reader.schema(SCHEMAS[name]).parquet(f"{source}/{{{name}.parquet}}")


def with_file_metadata(df: DataFrame, levels: int = 1) -> DataFrame:
    """Add each row's `file_name` and input `split` offset to a scan of text files.

    The name is the file's path relative to the deepest common parent of all input files, or its
    last `levels` path segments if that is longer.
    """
    paths = [urlsplit(file).path for file in df.inputFiles()]
    common_depth = os.path.commonprefix(paths).count("/")
    prefix_depth = min(
        [common_depth, *[path.count("/") + 1 - levels for path in paths]]
    )
    relative_path = F.regexp_replace(
        "_metadata.file_path", f"^[^/]*(//[^/]*)?([^/]*/){{{prefix_depth}}}", ""
    )
    file_name = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )
    return df.select(
        file_name, F.col("_metadata.file_block_start").alias("split"), "value"
    )


def get_qualified_table_name(source: str, name: str) -> str:
    database = source.removeprefix(CATALOG_PREFIX)
    return f"{database}.{name}" if database else name
