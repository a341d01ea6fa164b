"""Fractions, ratios and totals. All use partial aggregation before the shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import rate_per
from fleetlens.operators.skew import coalesce_to_cores

# 2**14 HyperLogLog registers keep the standard error of a distinct count below one percent.
_SKETCH_BITS = 14


def fraction_where(condition: Column | str) -> Column:
    """Return the fraction of a group's rows for which `condition` is true."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def pooled_rate(events_col: str, exposure_col: str) -> Column:
    """Return events per million units of exposure, as a ratio of sums (not a mean of rates)."""
    return rate_per(F.sum(events_col), F.sum(exposure_col))


def aggregate_by_each_dimension(
    df: DataFrame,
    dimensions: Mapping[str, str],
    *aggregates: Column,
    within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by each of several columns separately, in one scan and one shuffle.

    `dimensions` maps labels to columns, and `within` lists extra keys for every grouping set. The
    result has the label as `dimension`, the column's value as the string `member`, the `within`
    columns and the aggregates.
    """
    columns = list(dimensions.values())
    labels = [
        F.when(F.grouping(column) == 0, label) for label, column in dimensions.items()
    ]
    member = F.coalesce(*[F.col(column).cast("string") for column in columns])
    grouped = df.groupingSets(
        [[column, *within] for column in columns], *columns, *within
    )
    dimension_exprs = [F.coalesce(*labels).alias("dimension"), member.alias("member")]
    return grouped.agg(*dimension_exprs, *aggregates).drop(*columns)


def merge_totals(partial_totals: Iterable[DataFrame], by: Sequence[str]) -> DataFrame:
    """Merge partial totals by grouping on `by` and summing every other column."""
    unioned = reduce(DataFrame.unionByName, partial_totals)
    return unioned.groupBy(*by).agg(
        *[F.sum(name).alias(name) for name in unioned.drop(*by).columns]
    )


def fill_missing_groups(
    totals: DataFrame, key: str, expected_keys: Iterable[int | str]
) -> DataFrame:
    """Return one row per expected key, zero-filling those missing from `totals`."""
    keys_df = totals.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit([*expected_keys])).alias(key)
    )
    return keys_df.join(totals, key, "left").fillna(0)


def approx_distinct_cube(
    df: DataFrame, by: Sequence[str], entity_col: str
) -> DataFrame:
    """Count `rows` exactly and distinct `entities` approximately for every subset of `by`.

    HyperLogLog sketches are built only at the finest grain, then merged for the subtotals.
    """
    sketch = F.hll_sketch_agg(F.xxhash64(entity_col), _SKETCH_BITS)
    grouped = coalesce_to_cores(df).groupBy(*by)
    base_sketches = grouped.agg(F.count("*").alias("rows"), sketch.alias("_sketch"))
    merged = base_sketches.cube(*by).agg(
        F.sum("rows").alias("rows"), F.hll_union_agg("_sketch").alias("_sketch")
    )
    # An unmerged sketch's estimate depends on input order. Merging it with itself makes the
    # estimate depend only on the set of values.
    estimate = F.hll_sketch_estimate(F.hll_union("_sketch", "_sketch"))
    return merged.select(*by, "rows", estimate.alias("entities"))
