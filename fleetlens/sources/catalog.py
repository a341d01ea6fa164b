"""Register stored results in the Spark catalog so they can be queried by name.

Each entry is an external Parquet table or a view, so dropping it never deletes data files. A table
property identifies the entries created by jobs. Other entries are never altered or dropped.
"""

import threading
import zlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_HOLDER = "fleetlens.holder"
_LAYOUT = "fleetlens.layout"
_TRIAL, _OUTPUT, _VIEW = "trial", "output", "view"

# Concurrent jobs may register the same name, and each must read back its own data.
_CATALOG_LOCK = threading.RLock()


@dataclass(frozen=True)
class TableName:
    """A table or view name in the catalog, optionally qualified with a database.

    A trial is a run with no output path. It can only replace entries created by trials.
    """

    spark: SparkSession
    name: str
    is_trial: bool = False

    def require_free(self) -> None:
        """Raise if the name already exists, unless a trial owns it."""
        if not self._is_free_of_all_but(_TRIAL):
            raise self._taken()

    def require_replaceable(self) -> None:
        """Raise if this is not a trial and the name belongs to a table that no job published."""
        if not self.is_trial and not self._is_available():
            raise self._taken()

    def point_at(self, path: str, schema: StructType) -> DataFrame:
        """Register the Parquet files at `path` as an external table and return its DataFrame.

        If the schema is unchanged, readers switch to the new location atomically.
        """
        columns = ", ".join(
            f"{quote_identifier(f.name)} {_sql_type(f.dataType)}" for f in schema
        )
        schema_hash = str(zlib.crc32(columns.encode()))
        location = f"LOCATION {_string_literal(path)}"
        create_sql = f"CREATE TABLE {self.name} ({columns}) USING parquet {location}"
        alter_sql = f"ALTER TABLE {self.name} SET {location}"
        table_df = self._take(
            schema_hash, f"{create_sql} {self._marks(schema_hash)}", alter_sql
        )
        return (
            self.spark.read.schema(schema).parquet(path)
            if table_df is None
            else table_df
        )

    def define_as(self, query: str) -> DataFrame:
        """Register a view and return its DataFrame. An existing view is updated atomically."""
        create_sql = f"CREATE VIEW {self.name} {self._marks(_VIEW)} AS {query}"
        view_df = self._take(_VIEW, create_sql, f"ALTER VIEW {self.name} AS {query}")
        return self.spark.sql(query) if view_df is None else view_df

    def _take(self, layout: str, create_sql: str, alter_sql: str) -> DataFrame | None:
        with _CATALOG_LOCK:
            properties = self._properties()
            if properties is None:
                self.spark.sql(create_sql)
                # This session may have cached a table of this name that another session dropped.
                self.spark.catalog.refreshTable(self.name)
            elif properties.get(_HOLDER) not in (_TRIAL, self._holder):
                self.require_replaceable()
                return None
            elif (properties[_HOLDER], properties[_LAYOUT]) == (self._holder, layout):
                self.spark.sql(alter_sql)
            else:
                self.spark.sql(
                    f"DROP {'VIEW' if properties[_LAYOUT] == _VIEW else 'TABLE'} {self.name}"
                )
                self.spark.sql(create_sql)
            return self.spark.table(self.name)

    @property
    def _holder(self) -> str:
        return _TRIAL if self.is_trial else _OUTPUT

    def _marks(self, layout: str) -> str:
        return (
            f"TBLPROPERTIES ('{_HOLDER}' = '{self._holder}', '{_LAYOUT}' = '{layout}')"
        )

    def _properties(self) -> dict[str, str] | None:
        with _CATALOG_LOCK:
            if not self.spark.catalog.tableExists(self.name):
                return None
            return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def _is_available(self) -> bool:
        return self._is_free_of_all_but(_TRIAL, self._holder)

    def _is_free_of_all_but(self, *allowed_owners: str) -> bool:
        return (properties := self._properties()) is None or properties.get(
            _HOLDER
        ) in allowed_owners

    def _taken(self) -> AnalysisException:
        hint = "Drop it, or make another database the current one."
        return AnalysisException(
            f"[TABLE_OR_VIEW_ALREADY_EXISTS] {self.name} exists. {hint}"
        )


def quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _sql_type(data_type: DataType) -> str:
    """Render a data type as DDL, with nested field names quoted and all fields nullable."""
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"{quote_identifier(field.name)}: {_sql_type(field.dataType)}"
            for field in data_type
        )
        return f"struct<{fields}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_sql_type(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{_sql_type(data_type.keyType)}, {_sql_type(data_type.valueType)}>"
    return data_type.simpleString()


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
