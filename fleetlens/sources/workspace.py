"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fleetlens.session import is_local
from fleetlens.sources.files import file_system

_SHARED_FOLDER_KEY = "spark.checkpoint.dir"

_SCOPED_SCRATCH_FOLDERS: ContextVar[list[str]] = ContextVar("short_lived")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(_SHARED_FOLDER_KEY, None) or checkpoint_dir
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {_SHARED_FOLDER_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="fleetlens-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/fleetlens/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder in the shared folder, to be deleted when the application exits."""
    path = generate_unique_path(spark, "scratch")
    fs, hadoop_path = file_system(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _SCOPED_SCRATCH_FOLDERS.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this context on exit, e.g. after each micro-batch."""
    token = _SCOPED_SCRATCH_FOLDERS.set(scratch_paths := [])
    try:
        yield
    finally:
        _SCOPED_SCRATCH_FOLDERS.reset(token)
        for fs, hadoop_path in (file_system(spark, path) for path in scratch_paths):
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate to compute it once and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and return it with the aggregate `metrics` observed in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(df.observe(observation, *metric_columns)), observation.get


def materialize(df: DataFrame) -> DataFrame:
    """Materialize row-level data as Parquet for reuse across multiple passes.

    Unlike a checkpoint, the copy is columnar and compressed, and supports predicate pushdown.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
