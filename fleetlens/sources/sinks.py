"""Where jobs put their results: plain Parquet in an output folder, named in the catalog."""

import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlens.sources import files
from fleetlens.sources.catalog import TableName, quote_identifier
from fleetlens.sources.stored import (
    COLUMNS_FOLDER,
    KeyedTable,
    PartitionedTable,
    SnapshotTable,
    get_latest_version_folder,
    get_partition_folders,
    get_partitions_glob,
    get_public_schema,
)
from fleetlens.sources.timelines import TimelineTable
from fleetlens.sources.workspace import generate_unique_path, create_scratch_folder

_TRIAL_FOLDER = re.compile(r"/fleetlens/trial-[0-9a-f]{32}$")
_WILDCARD = re.compile(r"[][{}*?\\]")


class OutputFolder:
    """A job's output tables, each under the same name in the folder and in `database`.

    The database defaults to the session's current one. Without a path, tables are written to the
    shared folder. With neither, the run is a trial, and later runs may reuse its table names.
    A missing database or a path containing glob characters is rejected before any work starts.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, database: str | None = None
    ) -> None:
        self.spark = spark
        self.path = _validate_table_path(
            spark, path or generate_unique_path(spark, "trial")
        )
        if database and not spark.catalog.databaseExists(database):
            raise AnalysisException(
                f"[SCHEMA_NOT_FOUND] There is no database {database}"
            )
        self.database = database or quote_identifier(spark.catalog.currentDatabase())
        self._is_trial = not database and _TRIAL_FOLDER.search(self.path) is not None

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def name_of(self, name: str) -> TableName:
        return TableName(
            self.spark, f"{self.database}.{quote_identifier(name)}", self._is_trial
        )

    def whole(self, name: str, schema: StructType | str) -> SnapshotTable:
        return SnapshotTable(*self._placed(name, schema))

    def partitioned(self, name: str, schema: StructType | str) -> PartitionedTable:
        return PartitionedTable(*self._placed(name, schema))

    def keyed(
        self, name: str, schema: StructType | str, key: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(*self._placed(name, schema), key)

    def timeline(
        self,
        name: str,
        schema: StructType | str,
        key: str,
        time_column: str,
        summary_schema: str,
    ) -> TimelineTable:
        return TimelineTable(
            *self._placed(name, schema), key, time_column, summary_schema
        )

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Write `rows` as a table, replacing any previous result, and read it from the catalog."""
        return self.whole(name, rows.schema).write(rows)

    def create(self, name: str, rows: DataFrame) -> DataFrame:
        """Write `rows` as a new, write-once table directly in `<path>/<name>`."""
        return create_table_as_select(rows, self.name_of(name), self.child(name))

    def require_new(self, name: str) -> None:
        """Fail fast with the error `create` would raise if the table or its folder exists."""
        _require_new_table(self.name_of(name), self.child(name))

    def published(self, name: str) -> DataFrame:
        """Read the current rows of any table stored in this folder, without using the catalog."""
        if not (location := self.location(name)):
            raise FileNotFoundError(f"There is no table at {self.child(name)}")
        rows = self.spark.read.parquet(location)
        return rows.select(*map(quote_identifier, get_public_schema(rows.schema).names))

    def location(self, name: str) -> str | None:
        """Return the Parquet path or glob of a table's current rows, or None if there is none."""
        path = self.child(name)
        if files.matching(self.spark, f"{path}/{{_SUCCESS,_spark_metadata}}"):
            return path
        if not (latest_folder := get_latest_version_folder(self.spark, path)):
            return None
        if self._is_partitioned(name):
            return get_partitions_glob(self.spark, path)
        return f"{path}/{latest_folder}"

    def register(self) -> list[str]:
        """Register all the folder's existing tables in the catalog, and return their names."""
        names = [name for name in self._children(self.path) if self.location(name)]
        for name in names:
            schema = self.published(name).schema
            if self._is_partitioned(name):
                self.partitioned(name, schema).read()
            else:
                self.name_of(name).point_at(self.location(name), schema)
        return names

    def superseded(self, name: str) -> list[str]:
        """List a table's stale version and partition folders, for a retention policy to remove."""
        path = self.child(name)
        latest_folder = get_latest_version_folder(self.spark, path) or ""
        active_partitions = set(get_partition_folders(self.spark, path).values())
        active_versions, stale_folders = {
            partition.split("/")[0] for partition in active_partitions
        }, []
        for folder in self._children(path, "[0-9]*"):
            if folder in active_versions:
                partitions = self._children(f"{path}/{folder}", "*=*")
                stale_folders += sorted(
                    {f"{folder}/{part}" for part in partitions} - active_partitions
                )
            elif folder < latest_folder:
                stale_folders.append(folder)
        return [f"{path}/{folder}" for folder in stale_folders]

    def _placed(
        self, name: str, schema: StructType | str
    ) -> tuple[TableName, str, StructType]:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return self.name_of(name), self.child(name), schema

    def _is_partitioned(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.child(name)}/{COLUMNS_FOLDER}")

    def _children(self, path: str, pattern: str = "[!._]*") -> list[str]:
        return [
            child_path.split("/")[-1]
            for child_path in files.matching(self.spark, f"{path}/{pattern}")
        ]


def create_table_as_select(
    rows: DataFrame, name: TableName | str, folder: str | None = None
) -> DataFrame:
    """Write `rows` as a new catalog table and read it. Raises if the table or folder exists.

    With a `folder`, the table is external. It is staged in a sibling folder and then moved into
    place, so an interrupted write does not block a retry. Without one, it is a managed table.
    """
    spark = rows.sparkSession
    table = TableName(spark, name) if isinstance(name, str) else name
    if folder is None:
        rows.write.mode("errorifexists").saveAsTable(table.name, format="parquet")
        return spark.table(table.name)
    folder = _validate_table_path(spark, folder)
    _require_new_table(table, folder)
    staging_path = f"{folder.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    rows.write.parquet(staging_path)
    files.move_to_new_path(spark, staging_path, folder)
    return table.point_at(folder, rows.schema)


def write_csv_report(report: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write an aggregated report as one sorted CSV file with a header, replacing it atomically."""
    staging_path = f"{create_scratch_folder(report.sparkSession)}/report"
    report.repartition(1).sortWithinPartitions(*order_by).write.csv(
        staging_path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    files.move_part_file(report.sparkSession, staging_path, path)


def _validate_table_path(spark: SparkSession, path: str) -> str:
    """Qualify a path and reject wildcards, which Spark writes literally but expands on read."""
    path = files.qualify_path(spark, path)
    if wildcard_match := _WILDCARD.search(path):
        raise ValueError(
            f"Tables at {path} could not be read back, since {wildcard_match[0]} is a wildcard"
        )
    return path


def _require_new_table(name: TableName, folder: str) -> None:
    if files.exists(name.spark, folder):
        raise FileExistsError(f"The table {folder} already exists")
    name.require_free()
