"""Read CSV data from files in storage or from uploads stored as whole files in a table.

An upload has `upload_id` (higher is later), `feed`, `file_name` and `body`. Every file and upload
has its own header, so columns are matched by name. Records are delimited by LF or CRLF. A
byte-order mark and empty lines are ignored.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.evaluation import evaluate_once
from fleetlens.functions.numbers import looks_numeric, parse_integer
from fleetlens.functions.text import split_csv_line, csv_unquote
from fleetlens.operators.joins import Lookup
from fleetlens.operators.skew import repartition_small_scan, is_small_scan, task_count
from fleetlens.settings import LARGE_UPLOAD_BYTES
from fleetlens.sources.tables import with_file_metadata, read_table
from fleetlens.sources.workspace import materialize

_BEFORE_HEADER = r"\A\x{FEFF}?[\r\n]*+"
_CHUNK_LINES = 256

# Maps each header name to a function that converts its text, or to None for string columns.
CsvSchema = Mapping[str, Callable[[Column], Column] | None]


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    infer_types: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files that share one header.

    Without a `schema`, columns are strings unless `infer_types` enables an extra inference pass.
    With `multi_line`, fields may contain line breaks, but files cannot be split across tasks.
    """
    reader = spark.read.options(
        header=True, escape='"', enforceSchema=False, multiLine=multi_line
    )
    return reader.csv(path, schema=schema, inferSchema=infer_types)


def latest_uploads(uploads: DataFrame, feed: str) -> DataFrame:
    """Return the latest upload for each file name in a feed.

    Only IDs and names are aggregated, and only the few duplicate names are joined to the bodies.
    """
    feed_uploads = uploads.filter(F.col("feed") == feed)
    file_stats = feed_uploads.groupBy("file_name").agg(
        F.max("upload_id").alias("latest"), F.count("*").alias("times")
    )
    joined = Lookup.computed(file_stats.filter("times > 1")).join(
        feed_uploads, ["file_name"], "left"
    )
    return joined.filter("latest IS NULL OR latest = upload_id").select(
        *uploads.columns
    )


def upload_records(uploads: DataFrame, schema: CsvSchema) -> DataFrame:
    """Parse uploads into one row per record, with the schema's column names in lower case.

    Rows also have `upload_id`, `file_name`, `line_no` (the header is 1), `malformed` and, if
    malformed, the raw `line`. A line is malformed if it has an unclosed quote or its field count
    differs from the header's. Values are null for malformed lines, missing columns and empty fields.
    """
    return _parse_records(
        _with_column_positions(_distribute_chunks(uploads), schema),
        schema,
        "upload_id",
        "file_name",
    )


def file_records(spark: SparkSession, path: str, schema: CsvSchema) -> DataFrame:
    """Parse the CSV files at `path` like `upload_records`, but without `upload_id`.

    Large files are split across tasks, and line numbers do not depend on the split boundaries.
    `file_name` is the path relative to the files' common parent directory.
    """
    lines = materialize(
        with_file_metadata(spark.read.text(path, lineSep="\n")).selectExpr(
            "file_name", "split", "monotonically_increasing_id() AS row", "value"
        )
    )
    is_non_empty = ~F.col("value").isin("", "\r")
    split_stats = lines.groupBy("file_name", "split").agg(
        F.count("*").alias("lines"),
        F.min("row").alias("first_row"),
        F.min(F.when(is_non_empty, F.col("row"))).alias("filled_row"),
    )
    # Row IDs are consecutive within a split, so adding an offset gives the position in the file.
    file_window = Window.partitionBy("file_name")
    offset = (
        F.sum("lines").over(file_window.orderBy("split"))
        - F.col("lines")
        - F.col("first_row")
    )
    header_position = F.min(F.col("filled_row") + F.col("shift")).over(file_window)
    split_offsets = Lookup.computed(
        split_stats.withColumn("shift", offset).select(
            "file_name", "split", (F.col("shift") - header_position).alias("shift")
        )
    )
    numbered_lines = split_offsets.join_balanced(
        lines, ["file_name", "split"]
    ).selectExpr("file_name", "row + shift AS lines_before", "array(value) AS lines")
    header_lines = numbered_lines.filter("lines_before = 0").selectExpr(
        "file_name", "lines[0] AS header"
    )
    headers = Lookup.computed(
        _with_column_positions(_with_header_names(header_lines), schema)
    )
    return _parse_records(
        headers.join(numbered_lines, ["file_name"], like=lines), schema, "file_name"
    )


def feed_records(
    spark: SparkSession,
    source: str,
    feed: str,
    schema: CsvSchema,
    files: str | None = None,
) -> DataFrame:
    """Return a feed's well-formed records with `file_name`, `line_no` and their hash, `record_id`.

    Reads the CSV files at `files` if given, and the feed's latest uploads otherwise.
    Identical content produces identical records from either source.
    """
    if files:
        records = file_records(spark, files, schema)
    else:
        uploads = latest_uploads(read_table(spark, source, "csv_uploads"), feed)
        records = upload_records(uploads, schema)
    key_columns = ["file_name", F.col("line_no").cast("bigint")]
    record_id = F.xxhash64(*key_columns).alias("record_id")
    return records.filter("NOT malformed").select(
        record_id, *key_columns, *map(str.lower, schema)
    )


def infer_upload_schemas(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest type of each upload's columns and count non-empty and empty values."""
    lines = _parse_lines(_distribute_chunks(uploads), "upload_id")
    cells = lines.select(
        "upload_id", "line_no", F.posexplode("fields").alias("column_no", "field")
    )
    cells = cells.withColumn("text", csv_unquote(F.col("field")))
    text = F.col("text")
    is_header = F.col("line_no") == 1
    has_value = ~is_header & (text != "")
    types_by_rank = ["bigint", "double", "string"]
    type_rank = (
        F.when(parse_integer(text).isNotNull(), 0)
        .when(looks_numeric(text), 1)
        .otherwise(2)
    )
    # Group the header separately to keep strings out of the aggregation buffers.
    partial_stats = cells.groupBy(
        "upload_id", "column_no", F.when(is_header, text).alias("name")
    ).agg(
        F.max(F.when(has_value, type_rank)).alias("width"),
        F.count_if(has_value).alias("filled"),
        F.count_if(~is_header & ~has_value).alias("missing"),
    )
    return partial_stats.groupBy("upload_id", "column_no").agg(
        F.max("name").alias("column_name"),
        F.get(F.lit(types_by_rank), F.max("width")).alias("inferred_type"),
        F.sum("filled").alias("filled"),
        F.sum("missing").alias("missing"),
    )


def _parse_records(
    chunks: DataFrame, schema: CsvSchema, *source_columns: str
) -> DataFrame:
    lines = _parse_lines(chunks, *source_columns, "positions").filter("line_no > 1")
    raw_records = lines.withColumns(
        {
            name: csv_unquote(F.expr(f"get(fields, positions[{n}])"))
            for n, name in enumerate(schema)
        }
    )
    typed_columns = [
        (convert(F.col(name)) if convert else F.nullif(name, F.lit(""))).alias(
            name.lower()
        )
        for name, convert in schema.items()
    ]
    line = F.expr("IF(fields IS NULL, line, NULL) AS line")
    return raw_records.select(
        *source_columns,
        "line_no",
        line,
        F.isnull("fields").alias("malformed"),
        *typed_columns,
    )


def _distribute_chunks(uploads: DataFrame) -> DataFrame:
    """Split uploads into chunks of `lines`, each with `lines_before` and its file's `header`.

    Parsing costs far more than reading, so chunks of large uploads are repartitioned across
    tasks, while other uploads are not shuffled. A table that is too small to use every core
    is repartitioned in full.
    """
    if is_small_scan(uploads):
        return _with_header_names(repartition_small_scan(_split_into_chunks(uploads)))
    is_large = F.octet_length("body") > LARGE_UPLOAD_BYTES.of(uploads.sparkSession)
    num_partitions = task_count(uploads.sparkSession)
    large_upload_chunks = _split_into_chunks(uploads.filter(is_large)).repartition(
        num_partitions, "upload_id", "lines_before"
    )
    return _with_header_names(
        _split_into_chunks(uploads.filter(~is_large.eqNullSafe(True))).union(
            large_upload_chunks
        )
    )


def _split_into_chunks(uploads: DataFrame) -> DataFrame:
    lines = F.split(F.regexp_replace("body", _BEFORE_HEADER, ""), "\n").alias("lines")
    offsets_expr = f"sequence(0, size(lines) - 1, {_CHUNK_LINES})"
    chunk_expr = f"struct(start AS lines_before, slice(lines, start + 1, {_CHUNK_LINES}) AS lines)"
    chunks = uploads.select("upload_id", "file_name", lines).selectExpr(
        "upload_id",
        "file_name",
        "lines[0] AS header",
        f"transform({offsets_expr}, start -> {chunk_expr}) AS chunks",
    )
    return chunks.selectExpr("* EXCEPT (chunks)", "inline_outer(chunks)")


def _with_header_names(rows: DataFrame) -> DataFrame:
    names = F.transform(split_csv_line(_strip_carriage_return("header")), csv_unquote)
    return rows.withColumn("header", names)


def _with_column_positions(rows: DataFrame, schema: CsvSchema) -> DataFrame:
    positions = [F.array_position("header", name).cast("int") - 1 for name in schema]
    return rows.withColumn("positions", F.array(*positions))


def _parse_lines(chunks: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per non-empty line with its parsed `fields` (null if the line is malformed)."""
    lines = (
        chunks.withColumn("width", F.array_size("header"))
        .select(
            *passthrough_columns,
            "width",
            "lines_before",
            F.posexplode("lines").alias("position", "line"),
        )
        .filter(~F.col("line").isin("", "\r"))
        .withColumn("line", _strip_carriage_return("line"))
        .withColumn("fields", evaluate_once(split_csv_line(F.col("line"))))
    )
    return lines.selectExpr(
        *passthrough_columns,
        "lines_before + position + 1 AS line_no",
        "line",
        "IF(array_size(fields) = width, fields, NULL) AS fields",
    )


def _strip_carriage_return(line: str) -> Column:
    return F.expr(
        f"IF(endswith({line}, '\\r'), left({line}, length({line}) - 1), {line})"
    )
