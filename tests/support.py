"""Helpers for building small test tables and comparing results."""

import json
import math
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from fleetlens.settings import (
    SUB_BINS_PER_BIN,
    BROADCAST_BYTES,
    BUCKET_BYTES,
    FILES_PER_BATCH,
    MIN_SLICE_ROWS,
    Setting,
)
from fleetlens.sources.tables import SCHEMAS

# Low thresholds that make small test tables exercise the code paths meant for very large ones.
LARGE_SCALE_SETTINGS = {
    BROADCAST_BYTES: 0,
    MIN_SLICE_ROWS: 40,
    SUB_BINS_PER_BIN: 4,
    FILES_PER_BATCH: 1,
    BUCKET_BYTES: 20_000,
}

_METRICS = {
    "read": ("Input Metrics", "Records Read"),
    "shuffled": ("Shuffle Write Metrics", "Shuffle Records Written"),
    "shuffled bytes": ("Shuffle Write Metrics", "Shuffle Bytes Written"),
    "written": ("Output Metrics", "Records Written"),
}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    rows = list(rows)
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(fields)
        }
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_input_rows(source: Path, **tables: Iterable[Sequence]) -> str:
    """Append the given rows to each named input table as one new Parquet file."""
    for name, rows in tables.items():
        table_dir = source / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows),
            table_dir / f"part-{part_index}.parquet",
        )
    return str(source)


def sql(source: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in the `source` directory."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def published(output_dir: Path, name: str) -> pd.DataFrame:
    """Read the latest published version of a job's output table."""
    return pq.read_table(list_table_versions(output_dir, name)[-1]).to_pandas()


def list_table_versions(output_dir: Path, name: str) -> list[Path]:
    """Return a table's committed version directories, oldest first."""
    return sorted(
        marker.parent for marker in (output_dir / name).glob("[0-9]*/_SUCCESS")
    )


@contextmanager
def inject_failure_after(owner: object, step: str, times: int = 1) -> Iterator[None]:
    """Patch `step` on `owner` to raise after completing `times` calls; assert that the block fails."""
    original = getattr(owner, step)
    call_counter = count(1)

    def call_then_fail(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) >= times:
            raise OSError("stopped for the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        patch.setattr(owner, step, call_then_fail)
        yield


@contextmanager
def capture_task_metrics(spark: SparkSession) -> Iterator[Counter]:
    """Sum `_METRICS` over the tasks run in the block, using an event log scoped to that block."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    totals = Counter()
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf = log_conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "block",
            jvm.scala.Option.empty(),
            log_uri,
            log_conf,
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield totals
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(
            json.loads, Path(log_dir, "block").read_text().split("\n")[:-1]
        ):
            if task_metrics := event.get("Task Metrics"):
                totals.update(
                    {
                        name: task_metrics[group][key]
                        for name, (group, key) in _METRICS.items()
                    }
                )


def create_test_database(spark: SparkSession) -> str:
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def collect_rows(
    table: DataFrame | pa.Table | pd.DataFrame | Iterable[Sequence],
) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pd.DataFrame):
        table = pa.Table.from_pandas(table, preserve_index=False)
    if isinstance(table, pa.Table):
        return list(zip(*[column.to_pylist() for column in table.columns]))
    return [
        tuple(v.item() if isinstance(v, np.generic) else v for v in row)
        for row in table
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables match in any row order, with a relative or absolute float tolerance."""
    actual, expected = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def temporary_conf(
    spark: SparkSession, settings: dict[Setting | str, object]
) -> Iterator[None]:
    keys = [getattr(setting, "key", setting) for setting in settings]
    original_conf = {key: spark.conf.get(key, None) for key in keys}
    for key, value in zip(keys, settings.values()):
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        float(f"{value:.8g}") for value in row if isinstance(value, float)
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
