"""Adaptive histograms, refined only where needed for an exact result.

A bin is a contiguous range of values, described by its minimum (`low`), maximum (`high`) and
count (`rows`). The first pass buckets values into logarithmic bands. Later passes split the
relevant bins until each contains one distinct value. Every pass is a plain aggregation with
bounded output size, so input rows are never shuffled or sorted, and a heavily repeated value
causes no skew: it is just a bin with a large count.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import is_finite
from fleetlens.operators.joins import Lookup, estimate_row_bytes
from fleetlens.settings import SUB_BINS_PER_BIN
from fleetlens.sources.workspace import checkpoint_with_metrics

# Bands are 3% wide, so fewer than 100,000 cover the full range of doubles. The offset keeps the
# second factor positive, so that bands sort in the same order as their values.
_BAND_SQL = "coalesce(CAST(signum(_value) * (floor(32 * ln(abs(_value))) + 24000) AS INT), 0) AS band"


class _Bin(NamedTuple):
    low: float
    high: float
    rows: int


class Histogram:
    """A histogram of a numeric column's finite values that supports exact lookup by rank.

    The column is scanned several times and must return the same values each time.
    """

    def __init__(self, df: DataFrame, column: str) -> None:
        self._values = df.select(F.col(column).alias("_value")).filter(
            is_finite("_value")
        )
        self._parts = SUB_BINS_PER_BIN.of(df.sparkSession)
        self._bins = sorted(
            _collect_bins(
                self._values.groupBy(F.expr(_BAND_SQL)).agg(*_bin_aggregates())
            )
        )
        self.rows = sum(bin_.rows for bin_ in self._bins)

    def values_at(self, ranks: Iterable[int]) -> dict[int, float]:
        """Return the values at the given 0-based ranks of the sorted column."""
        ranks = sorted(set(ranks))
        while True:
            end_ranks = list(accumulate(bin_.rows for bin_ in self._bins))
            bin_by_rank = {
                rank: self._bins[bisect_right(end_ranks, rank)] for rank in ranks
            }
            bins_to_split = {
                bin_ for bin_ in bin_by_rank.values() if bin_.low < bin_.high
            }
            if not bins_to_split:
                return {rank: bin_.low for rank, bin_ in bin_by_rank.items()}
            start_ranks = {
                bin_: end - bin_.rows
                for bin_, end in zip(self._bins, end_ranks)
                if bin_ in bins_to_split
            }
            sub_bins = self._split(start_ranks, ranks)
            if sum(bin_.rows for bin_ in sub_bins) != sum(
                bin_.rows for bin_ in bins_to_split
            ):
                raise RuntimeError(
                    "The column changed between scans; materialize it first"
                )
            self._bins = sorted({*self._bins, *sub_bins} - bins_to_split)

    def rows_through(self, value: float | None) -> int:
        """Count values <= `value`, which must be a `values_at` result or lie between two of them."""
        return sum(bin_.rows for bin_ in self._bins if bin_.high <= value)

    def _split(self, start_ranks: dict[_Bin, int], ranks: list[int]) -> list[_Bin]:
        """Split bins around the target `ranks`. `start_ranks` maps each bin to its first rank.

        Adjacent sub-bins with no target rank are merged, so only a few rows per rank are collected.
        """
        in_bin = {
            bin_: F.col("_value").between(bin_.low, bin_.high) for bin_ in start_ranks
        }
        bin_structs = {
            bin_: _struct_literal(start=start, **bin_._asdict())
            for bin_, start in start_ranks.items()
        }
        parent_bin = F.coalesce(
            *[F.when(in_bin[bin_], bin_structs[bin_]) for bin_ in start_ranks]
        )
        values = self._values.filter(reduce(or_, in_bin.values())).withColumn(
            "_bin", parent_bin
        )
        grouped = values.select("_value", "_bin.*").groupBy(
            "start", *_sub_bin_keys(self._parts)
        )
        stop = F.col("start") + F.sum("rows").over(
            Window.partitionBy("start").orderBy("low")
        )
        sub_bins = grouped.agg(*_bin_aggregates()).withColumn("stop", stop)
        run_id_sql = " + ".join(
            f"int({rank} < stop - rows) + int({rank} < stop)" for rank in ranks
        )
        merged = sub_bins.groupBy("start", F.expr(run_id_sql).alias("run")).agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("rows").alias("rows"),
        )
        return _collect_bins(merged)


def refine_bins(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    mark_splits: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Refine one histogram per group until `mark_splits` flags no bins, and return its result.

    `mark_splits` receives the bins (`by`, `band`, `low`, `high`, `rows`) and adds a boolean `split`
    column, which may be true only where `low < high`. It may add other columns too. The bins stay
    on the executors, so there can be any number of groups.
    """
    # Wrap the grouping keys in a struct to make the join null-safe.
    group_key = F.struct(*by).alias("_group")
    values = df.select(*by, F.col(column).cast("double").alias("_value"))
    values = values.filter(is_finite("_value")).select(
        "*", group_key, F.expr(_BAND_SQL)
    )
    sub_bin_keys = _sub_bin_keys(SUB_BINS_PER_BIN.of(df.sparkSession))
    bins = values.groupBy(*by, "band").agg(*_bin_aggregates())
    while True:
        lookup_bytes = F.sum(F.when(F.col("split"), estimate_row_bytes(bins)))
        marked, metrics = checkpoint_with_metrics(mark_splits(bins), size=lookup_bytes)
        if not metrics["size"]:
            return marked
        bins_to_split = marked.filter("split").select(
            group_key, "band", "low", "high", "rows"
        )
        bin_values = Lookup(bins_to_split, metrics["size"]).join(
            values, ["_group", "band"]
        )
        bin_values = bin_values.filter("_value BETWEEN low AND high")
        sub_bins = bin_values.groupBy(*by, "band", *sub_bin_keys).agg(
            *_bin_aggregates()
        )
        bins = (
            marked.filter("NOT split")
            .select(*bins.columns)
            .union(sub_bins.select(*bins.columns))
        )


def _bin_aggregates() -> list[Column]:
    return [
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
        F.count("*").alias("rows"),
    ]


def _sub_bin_keys(num_sub_bins: int) -> list[Column]:
    """Return grouping keys that split a bin into equal widths, or by value if it has few rows.

    The minimum and maximum always fall in different sub-bins, so refinement terminates.
    """
    sub_bin_sql = f"IF(rows <= {num_sub_bins}, _value, floor((_value - low) / (high - low) * {num_sub_bins}))"
    return [F.col("low").alias("_parent"), F.expr(sub_bin_sql).alias("_part")]


def _struct_literal(**fields: float) -> Column:
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def _collect_bins(bins: DataFrame) -> list[_Bin]:
    table = bins.toArrow()
    return list(map(_Bin, *[table[name].to_pylist() for name in _Bin._fields]))
