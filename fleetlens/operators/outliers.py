"""Box-plot statistics and outlier removal using interquartile range (IQR) fences."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import is_finite
from fleetlens.operators.histogram import refine_bins
from fleetlens.operators.joins import Lookup
from fleetlens.operators.quantiles import grouped_quantiles
from fleetlens.settings import SUB_BINS_PER_BIN

# The fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5


def box_stats(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute each group's row count, quartiles, whiskers and outlier count."""
    group_key = F.struct(*by).alias("_group")
    quartiles = grouped_quantiles(df, by, column, q1=0.25, median=0.5, q3=0.75)
    stat_columns = ["rows", "q1", "median", "q3"]
    values = df.where(is_finite(column)).select(
        *by, group_key, F.col(column).alias("_value")
    )
    values = Lookup.computed(quartiles.select(group_key, *stat_columns)).join(
        values, ["_group"]
    )
    fence_offset = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = F.col("_value").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    return values.groupBy(*by).agg(
        *[F.max(name).alias(name) for name in stat_columns],
        F.min(F.when(is_inlier, F.col("_value"))).alias("whisker_low"),
        F.max(F.when(is_inlier, F.col("_value"))).alias("whisker_high"),
        F.count_if(~is_inlier).alias("outliers"),
    )


def trim_outliers_iteratively(
    df: DataFrame, by: Sequence[str], column: str
) -> DataFrame:
    """Repeatedly remove each group's outliers and recompute its fences until no outliers remain.

    Returns, per group, the number of `rounds` that removed values and the remaining range,
    `kept_low` to `kept_high`.

    All iterations are simulated on the group's histogram. When a bin is too coarse, the simulation
    continues with an estimate and flags the bin for splitting. Once no bin is flagged, the result
    is exact. This takes a few scans of `df` in total, rather than a few per iteration.
    """
    small_group_threshold = SUB_BINS_PER_BIN.of(df.sparkSession)

    def simulate_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("low")
        result = _simulate_trim(
            group.select(["low", "high", "rows"]).to_pandas(), small_group_threshold
        )
        for name in result:
            group = group.append_column(name, pa.array(result[name]))
        return group

    def flag_bins_to_split(bins: DataFrame) -> DataFrame:
        result_ddl = "split boolean, rounds int, kept_low double, kept_high double"
        return bins.groupBy(*by).applyInArrow(
            simulate_group, f"{bins.schema.toDDL()}, {result_ddl}"
        )

    refined_bins = refine_bins(df, by, column, flag_bins_to_split)
    return refined_bins.where("low = kept_low").select(
        *by, "rounds", "kept_low", "kept_high"
    )


def _simulate_trim(bins: pd.DataFrame, small_group_threshold: int) -> pd.DataFrame:
    """Simulate trimming on one group's sorted bins, assuming evenly spaced values in each bin."""
    low, high, counts = (bins[name].to_numpy() for name in ("low", "high", "rows"))
    cumulative_counts = counts.cumsum()
    ranks = np.column_stack([cumulative_counts - counts, cumulative_counts - 1]).ravel()
    edges = np.column_stack([low, high]).ravel()
    is_used = np.zeros(len(bins), dtype=bool)

    def value_at(base_rank: int, offset: float = 0.0) -> float:
        adjacent_ranks = base_rank + np.array([np.floor(offset), np.ceil(offset)])
        is_used[cumulative_counts.searchsorted(adjacent_ranks, "right")] = True
        lower, upper = np.interp(adjacent_ranks, ranks, edges)
        return lower + (upper - lower) * (offset - np.floor(offset))

    def count_below(fence: float, side: str) -> int:
        """Count the values below the fence (`left`), or at or below it (`right`)."""
        edge_index = edges.searchsorted(fence, side)
        if edge_index % 2 == 0:
            return int(cumulative_counts[edge_index // 2 - 1]) if edge_index else 0
        is_used[edge_index // 2] = True
        return int(np.interp(fence, edges, ranks)) + 1

    start, stop, rounds = 0, int(cumulative_counts[-1]), 0
    while True:
        q1, q3 = (value_at(start, p * (stop - start - 1)) for p in (0.25, 0.75))
        fence_offset = IQR_MULTIPLIER * (q3 - q1)
        inlier_range = (
            max(start, count_below(q1 - fence_offset, "left")),
            min(stop, count_below(q3 + fence_offset, "right")),
        )
        if inlier_range == (start, stop) or inlier_range[0] >= inlier_range[1]:
            break
        (start, stop), rounds = inlier_range, rounds + 1
    inlier_bounds = {"kept_low": value_at(start), "kept_high": value_at(stop - 1)}

    is_splittable = low < high
    # An estimate may be off by one bin, so also splitting the adjacent bins saves a pass.
    is_used_or_adjacent = np.convolve(is_used, [1, 1, 1])[1:-1] > 0
    should_split = (
        is_splittable
        & (is_used_or_adjacent | (cumulative_counts[-1] <= small_group_threshold))
        & (is_splittable & is_used).any()
    )
    return pd.DataFrame(
        {"split": should_split, "rounds": np.int32(rounds), **inlier_bounds}
    )
