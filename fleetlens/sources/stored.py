"""Versioned plain Parquet tables: each write adds a numbered folder and never deletes a file.

A version is committed once Spark writes its `_SUCCESS` marker, so an interrupted write leaves
either the old version or the new one. Stored rows are final: nothing is merged or derived on read.
Data that a job needs to resume is stored in the same folder, as `state` or in underscore-prefixed
columns, which are hidden from readers. Each table supports one writer at a time.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.operators.joins import Lookup
from fleetlens.settings import TABLE_BUCKETS
from fleetlens.sources import files
from fleetlens.sources.catalog import TableName, quote_identifier
from fleetlens.sources.workspace import materialize

# Holds an empty Parquet file, so readers can infer the schema of a table with no partitions yet.
COLUMNS_FOLDER = "columns"

_PARTITION_COLUMN = "part"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class PartitionedData:
    """Rows to write with one folder per value of `partition`, which must not be null.

    The partitions listed in `named` are created even if they are empty.
    """

    rows: DataFrame
    columns: Sequence[str]
    partition: Column
    named: Iterable[object]

    def write_to(self, folder: str) -> None:
        for value in self.named:
            files.make_folder(
                self.rows.sparkSession, f"{folder}/{_PARTITION_COLUMN}={value}"
            )
        output_df = self.rows.select(
            *map(quote_identifier, self.columns),
            self.partition.alias(_PARTITION_COLUMN),
        )
        _writer_with_success_marker(output_df).partitionBy(_PARTITION_COLUMN).parquet(
            folder
        )


@dataclass(frozen=True)
class _VersionedTable:
    name: TableName
    path: str
    schema: StructType

    @property
    def spark(self) -> SparkSession:
        return self.name.spark

    def version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        latest_folder = get_latest_version_folder(self.spark, self.path)
        return int(latest_folder.partition("-")[0]) if latest_folder else -1

    def state(self, key: str, schema: str) -> DataFrame:
        """Read the latest version's state for `key`. It is empty before the first write."""
        return self._from_newest(f"/_state/{key}", schema)

    def _state_parts(
        self, key: str, schema: str, folders: Mapping[str, str]
    ) -> DataFrame:
        """Read partitions of the `PartitionedData` under `key` from their given version folders."""
        paths = [
            f"{self.path}/{folder}/_state/{key}/{_PARTITION_COLUMN}={part}"
            for part, folder in folders.items()
        ]
        return _read_parquet(self.spark, schema, paths)

    def _from_newest(self, subpath: str, schema: StructType | str) -> DataFrame:
        latest_folder = get_latest_version_folder(self.spark, self.path)
        return _read_parquet(
            self.spark,
            schema,
            [f"{self.path}/{latest_folder}{subpath}"] if latest_folder else [],
        )

    def _begin(
        self, number: int | None, state: dict[str, DataFrame | PartitionedData]
    ) -> str | None:
        """Write `state` to a new version folder and return its path.

        Return None if the table is already at version `number` or later.
        """
        next_version = self.version() + 1
        if number is not None and number < next_version:
            return None
        self.name.require_replaceable()
        # Each attempt gets a unique folder, so files left by a failed write never block a retry.
        folder = f"{self.path}/{number or next_version:08d}-{uuid.uuid4().hex[:8]}"
        for key, rows in state.items():
            write = (
                rows.write_to
                if isinstance(rows, PartitionedData)
                else rows.write.parquet
            )
            write(f"{folder}/_state/{key}")
        return folder


class SnapshotTable(_VersionedTable):
    """A table written as full snapshots and registered as an external table on the latest one."""

    def stored(self) -> DataFrame:
        """Read the current rows, including internal columns."""
        return self._from_newest("", self.schema)

    def write(
        self, rows: DataFrame, number: int | None = None, **state: DataFrame
    ) -> DataFrame:
        """Replace the table's contents with `rows`, and `read` the table.

        The write is skipped if the table is already at version `number` or later.
        """
        if folder := self._begin(number, state):
            _writer_with_success_marker(
                rows.select(*map(quote_identifier, self.schema.names))
            ).parquet(folder)
        return self.read()

    def read(self) -> DataFrame:
        """Point the catalog table at the latest version, and read it."""
        if not (latest_folder := get_latest_version_folder(self.spark, self.path)):
            return _read_parquet(self.spark, get_public_schema(self.schema), [])
        return self.name.point_at(
            f"{self.path}/{latest_folder}", get_public_schema(self.schema)
        )


class PartitionedTable(_VersionedTable):
    """A table in which each write replaces only the affected partitions.

    Each partition is read from the latest version that contains it. The catalog entry is a view
    over those partitions.
    """

    def partitions(self) -> list[str]:
        return list(get_partition_folders(self.spark, self.path))

    def stored(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current rows of some or all partitions, including internal columns."""
        folders = get_partition_folders(self.spark, self.path)
        selected = (
            folders.keys()
            if partitions is None
            else folders.keys() & map(str, partitions)
        )
        return _read_parquet(
            self.spark,
            self.schema,
            [f"{self.path}/{folders[p]}" for p in sorted(selected)],
        )

    def write(
        self,
        rows: DataFrame,
        partition: Column,
        touched: Iterable[object] = (),
        number: int | None = None,
        **state: DataFrame | PartitionedData,
    ) -> DataFrame:
        """Overwrite the partitions present in `rows`, and `read` the table.

        Partitions in `touched` that receive no rows become empty. `partition` must not be null.
        The write is skipped if the table is already at version `number` or later.
        """
        if folder := self._begin(number, state):
            if not files.exists(self.spark, f"{self.path}/{COLUMNS_FOLDER}/_SUCCESS"):
                empty_df = _read_parquet(self.spark, self.schema, [])
                _writer_with_success_marker(empty_df).parquet(
                    f"{self.path}/{COLUMNS_FOLDER}"
                )
            PartitionedData(rows, self.schema.names, partition, touched).write_to(
                folder
            )
        return self.read()

    def read(self) -> DataFrame:
        """Point the catalog view at the current partitions, and read it."""
        if self.version() < 0:
            return _read_parquet(self.spark, get_public_schema(self.schema), [])
        columns = ", ".join(map(quote_identifier, get_public_schema(self.schema).names))
        partitions_glob = quote_identifier(get_partitions_glob(self.spark, self.path))
        return self.name.define_as(f"SELECT {columns} FROM parquet.{partitions_glob}")


@dataclass(frozen=True)
class KeyedTable(PartitionedTable):
    """A table hash-partitioned by a unique, non-null `key`."""

    key: Sequence[str]

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows that match `keys`, scanning only their partitions."""
        key_lookup = Lookup.computed(keys.select(*self.key).distinct())
        return key_lookup.join_balanced(
            self._beside(key_lookup.rows), self.key, "left_semi"
        )

    def upsert(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Upsert `rows` by key. They are materialized so that they are computed only once."""
        rows = materialize(rows)
        key_lookup = Lookup.stored(rows.select(*self.key))
        unchanged_df = key_lookup.join_balanced(
            self._beside(rows), self.key, "left_anti"
        )
        # The first write creates every partition, which permanently fixes the bucket count.
        initial_buckets = range(self._buckets()) if self.version() < 0 else ()
        updates_df = rows.repartition(self._bucket())
        return self.write(
            unchanged_df.unionByName(updates_df),
            self._bucket(),
            initial_buckets,
            number,
        )

    def _buckets(self) -> int:
        return len(self.partitions()) or TABLE_BUCKETS.of(self.spark)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self._buckets()))

    def _beside(self, rows: DataFrame) -> DataFrame:
        return self.stored(get_distinct_partitions(rows, self._bucket()))


def get_distinct_partitions(rows: DataFrame, partition: Column) -> set[str]:
    """Return the distinct non-null partition values in `rows`."""
    values = (
        rows.select(partition.cast("string").alias(_PARTITION_COLUMN))
        .distinct()
        .dropna()
    )
    return {value for (value,) in values.collect()}


def get_latest_version_folder(spark: SparkSession, path: str) -> str | None:
    """Return the folder name of a table's latest committed version, if any."""
    folders = reversed(files.matching(spark, f"{path}/[0-9]*"))
    committed = (
        folder for folder in folders if files.exists(spark, f"{folder}/_SUCCESS")
    )
    return next((folder.rpartition("/")[2] for folder in committed), None)


def get_partition_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each partition value to its current folder, relative to the table's path."""
    committed = {
        marker.split("/")[-2]
        for marker in files.matching(spark, f"{path}/[0-9]*/_SUCCESS")
    }
    candidates = [
        part_path.split("/")[-2:]
        for part_path in files.matching(spark, f"{path}/[0-9]*/{_PARTITION_COLUMN}=*")
    ]
    return {
        partition_folder.partition("=")[2]: f"{version_folder}/{partition_folder}"
        for version_folder, partition_folder in sorted(candidates)
        if version_folder in committed
    }


def get_partitions_glob(spark: SparkSession, path: str) -> str:
    """Return a glob that any Spark reader can use to load a partitioned table's current rows."""
    return f"{path}/{{{','.join([COLUMNS_FOLDER, *get_partition_folders(spark, path).values()])}}}"


def get_public_schema(schema: StructType) -> StructType:
    return StructType([field for field in schema if not field.name.startswith("_")])


def _writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    return rows.write.mode("append").options(**_SUCCESS_MARKER_OPTIONS)


def _read_parquet(
    spark: SparkSession, schema: StructType | str, folders: Sequence[str]
) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*folders)
