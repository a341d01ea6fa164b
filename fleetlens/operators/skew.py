"""Skew mitigation helpers. Samples and size estimates affect partitioning only, never results."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from fleetlens.settings import MIN_SLICE_ROWS
from fleetlens.sources.workspace import checkpoint

SAMPLES_PER_SLICE = 32

# Slices are hash-partitioned, so several small slices per partition balance better than one.
_SLICES_PER_PARTITION = 8

# Typical maximum size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def estimate_scan_bytes(df: DataFrame) -> int:
    """Estimate the number of bytes `df` scans, based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small_scan(df: DataFrame) -> bool:
    """Return whether `df` may be too small to use every core. False for streams (size unknown)."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return not df.isStreaming and estimate_scan_bytes(df) < cores * _ROW_GROUP_BYTES


def task_count(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the shuffle partition count."""
    return max(spark.sparkContext.defaultParallelism, _shuffle_partitions(spark))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that may otherwise be too small to use every core.

    The shuffle pays off before parsing that costs far more per row. Large scans are unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if is_small_scan(df) else df


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce input splits, without a shuffle, before building sketches from them.

    One task merges all of a group's sketches, so it should receive one per core, not one per split.
    """
    return df.coalesce(task_count(df.sparkSession))


@dataclass
class Sample:
    """A sample of `table` in which `SAMPLES_PER_SLICE` rows represent one slice (a small task).

    Its expected size depends on the shuffle partition count, not the data volume. It is drawn
    lazily, then reused by every join and window it is passed to.
    """

    table: DataFrame

    @cached_property
    def rows(self) -> DataFrame | None:
        sample_df = _draw_sample(self.table)
        return None if sample_df is None else checkpoint(sample_df)


def slice_sample(
    sample_source: DataFrame | Sample, *columns: Column | str
) -> DataFrame | None:
    """Select `columns` from an existing or new sample. Return None if the table fits one slice."""
    sample_df = (
        sample_source.rows
        if isinstance(sample_source, Sample)
        else _draw_sample(sample_source)
    )
    return None if sample_df is None else sample_df.select(*columns)


def _draw_sample(df: DataFrame) -> DataFrame | None:
    spark = df.sparkSession
    num_rows = df.count()
    num_slices = _shuffle_partitions(spark) * _SLICES_PER_PARTITION
    rows_per_slice = max(num_rows / num_slices, MIN_SLICE_ROWS.of(spark))
    if num_rows <= rows_per_slice:
        return None
    return df.sample(min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=0)


def _shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
