"""Incremental reads of the files added to or modified in a table since it was last processed."""

import re
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.joins import Lookup
from fleetlens.sources.stored import SnapshotTable
from fleetlens.sources.tables import (
    CATALOG_PREFIX,
    get_qualified_table_name,
    read_table,
)
from fleetlens.sources.workspace import checkpoint_with_metrics

FILES = "file_path string, file_size bigint, modified_at bigint"

_MODIFIED_AT = "unix_micros(_metadata.file_modification_time)"

# Above this many new files, filter by modification time instead of by path.
_MOST_NAMED_FILES = 10_000


class Increment(NamedTuple):
    """The `rows` to apply, and the listing of `files` to store with the result."""

    rows: DataFrame
    files: DataFrame
    has_new_files: bool
    is_whole_table: bool = False


def read_increment(
    spark: SparkSession, source: str, name: str, applied: DataFrame
) -> Increment:
    """Read all rows not in the `applied` files. Some already applied rows may also be returned.

    Other files are pruned from the scan, for both folder and catalog tables. A catalog table that
    is not file-based, such as a view, is read in full each time.
    """
    if source.startswith(CATALOG_PREFIX):
        spark.catalog.refreshTable(get_qualified_table_name(source, name))
        df = read_table(spark, source, name)
        if not (paths := _file_patterns(df)):
            return Increment(df, applied, has_new_files=False, is_whole_table=True)
        files = _list_files(spark, paths)
    else:
        # List the files first, so the listing never includes a file that the scan missed.
        files = _list_files(spark, [f"{source}/{name}.parquet"])
        df = read_table(spark, source, name)
    new_files, metrics = checkpoint_with_metrics(
        files.subtract(applied), count=F.count("*"), oldest=F.min("modified_at")
    )
    if metrics["count"] <= _MOST_NAMED_FILES:
        is_new = F.col("_metadata.file_path").isin(
            [file.file_path for file in new_files.collect()]
        )
    else:
        is_new = F.expr(_MODIFIED_AT) >= metrics["oldest"]
    return Increment(df.filter(is_new), files, metrics["count"] > 0)


def update_file_summaries(
    table: SnapshotTable,
    source: str,
    name: str,
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally update the per-file aggregates of input `name` in `table`, and return them.

    `summarise` receives input rows with their `file_path`, and must group by it. Only new and
    modified files are read, and stale aggregates of modified or deleted files are dropped, so
    rolling up the result is equivalent to a full scan of the current input. An input that is not
    file-based is aggregated in full, under a null path, and the result is not stored.
    """
    applied = table.state("files", FILES)
    join_keys = ["file_path"]
    df, files, has_new_files, is_whole_table = read_increment(
        table.spark, source, name, applied
    )
    if is_whole_table:
        return summarise(df.withColumn("file_path", F.lit(None).cast("string")))
    if has_new_files or not applied.subtract(files).isEmpty():
        unchanged_files = Lookup.computed(files.intersect(applied).select(*join_keys))
        new_files = Lookup.computed(files.subtract(applied).select(*join_keys))
        summary_df = summarise(df.withColumn("file_path", F.col("_metadata.file_path")))
        unchanged_df = unchanged_files.join_balanced(
            table.stored(), join_keys, "left_semi"
        )
        table.write(
            unchanged_df.unionByName(
                new_files.join_balanced(summary_df, join_keys, "left_semi")
            ),
            files=files,
        )
    return table.stored()


def _list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    files = spark.read.format("binaryFile").load(paths)
    modified_at = f"{_MODIFIED_AT} AS modified_at"
    return files.selectExpr("_metadata.file_path", "_metadata.file_size", modified_at)


def _file_patterns(table: DataFrame) -> list[str]:
    """Return the table's glob-escaped input paths, or an empty list if it has no file metadata."""
    try:
        table.selectExpr(_MODIFIED_AT)
    except AnalysisException:
        return []
    return [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)) for file in table.inputFiles()
    ]
