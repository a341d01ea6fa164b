"""Exact-size random splits that are independent of input order and partitioning.

Rows are permuted by a seeded hash of a unique integer ID. The hash is a bijection on 64-bit
integers, so there are no collisions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.histogram import Histogram
from fleetlens.operators.ranking import add_row_numbers


def training_size(num_rows: int, fraction: float) -> int:
    return math.floor(fraction * num_rows)


def add_shuffle_positions(
    df: DataFrame, id_col: str, seed: int, output_col: str
) -> DataFrame:
    """Add each row's 0-based position in a random permutation."""
    numbered = add_row_numbers(df, None, _shuffle_key(id_col, seed), output_col)
    return numbered.withColumn(output_col, F.col(output_col) - 1)


def shuffle_split(df: DataFrame, id_col: str, fraction: float, seed: int) -> DataFrame:
    """Add `is_train`, true for the first floor(fraction * n) rows in `add_shuffle_positions` order.

    The hash at that rank is used as a threshold, so the rows are not shuffled. `df` is scanned
    several times, so materialize it first if it is expensive to compute.
    """
    key = _shuffle_key(id_col, seed)
    histogram = Histogram(df.select(key.alias("key")), "key")
    cutoff_rank = training_size(histogram.rows, fraction) - 1
    is_train = (
        key <= histogram.values_at([cutoff_rank])[cutoff_rank]
        if cutoff_rank >= 0
        else F.lit(False)
    )
    return df.withColumn("is_train", is_train)


def contiguous_fold(position: Column, num_rows: int, num_folds: int) -> Column:
    """Map a 0-based position to a contiguous fold. Remainder rows go to the first folds."""
    fold_size, remainder = divmod(num_rows, num_folds)
    fold_starts = [
        fold * fold_size + min(fold, remainder) for fold in range(1, num_folds)
    ]
    return sum(
        [(position >= start).cast("int") for start in fold_starts], start=F.lit(0)
    )


def hash_sample(df: DataFrame, id_col: str, probability: float, seed: int) -> DataFrame:
    """Return a deterministic Bernoulli sample that keeps each row with the given probability."""
    num_buckets = 1 << 32
    return df.filter(
        F.pmod(_shuffle_key(id_col, seed), F.lit(num_buckets))
        < probability * num_buckets
    )


def _shuffle_key(id_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col).cast("bigint"))
