"""Exact quantiles at any scale, with quantile-based trimming and binning.

Quantile p of n values lies at position p * (n - 1) of their sorted order, interpolated linearly.
Null, NaN and infinite values are ignored. Spark's built-in `percentile` gives the same results but
holds all distinct values of a group in one task.
"""

import math
from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import is_finite
from fleetlens.operators.histogram import Histogram, refine_bins
from fleetlens.operators.skew import coalesce_to_cores

TrimSide = Literal["upper", "both"]


def quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Return a column's exact quantiles, or None for each if it has no finite values."""
    histogram = Histogram(df, column)
    return interpolate_at_positions(
        histogram, quantile_positions(probabilities, histogram.rows)
    )


def quantile_positions(probabilities: Sequence[float], row_count: int) -> list[float]:
    """Return the fractional position of each quantile among `row_count` sorted values."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(
            f"Probabilities must lie between 0 and 1, got {list(probabilities)}"
        )
    return [p * (row_count - 1) for p in probabilities]


def interpolate_at_positions(
    histogram: Histogram, positions: Sequence[float]
) -> list[float | None]:
    """Linearly interpolate the values at fractional positions of the sorted column."""
    if histogram.rows == 0:
        return [None] * len(positions)
    adjacent_ranks = [
        (math.floor(position), math.ceil(position)) for position in positions
    ]
    value_by_rank = histogram.values_at(
        rank for pair in adjacent_ranks for rank in pair
    )
    return [
        value_by_rank[lower]
        + (value_by_rank[upper] - value_by_rank[lower]) * float(position - lower)
        for position, (lower, upper) in zip(positions, adjacent_ranks)
    ]


def grouped_quantiles(
    df: DataFrame, by: Sequence[str], column: str, **probabilities: float
) -> DataFrame:
    """Return one row per group with its value count (`rows`) and the named quantiles.

    `df` is scanned two to four times, so materialize it first if it is expensive to compute.
    """
    positions = {
        name: f"{float(p)!r}D * (total - 1)" for name, p in probabilities.items()
    }

    def contains_rank(rank: str) -> str:
        return f"{rank} BETWEEN through - rows AND through - 1"

    def flag_bins_to_split(bins: DataFrame) -> DataFrame:
        running_window = Window.partitionBy(*by).orderBy("low")
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = bins.withColumns(
            {
                "through": F.sum("rows").over(running_window),
                "total": F.sum("rows").over(full_window),
            }
        )
        contains_quantile = " OR ".join(
            contains_rank(f"{round_fn}({position})")
            for position in positions.values()
            for round_fn in ("floor", "ceil")
        )
        return ranked.withColumn(
            "split", F.expr(f"low < high AND ({contains_quantile})")
        )

    def interpolate(position: str) -> Column:
        lower, upper = (
            f"max(low) FILTER (WHERE {contains_rank(f'{round_fn}({position})')})"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(
            f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
        )

    quantile_columns = [
        interpolate(position).alias(name) for name, position in positions.items()
    ]
    return (
        refine_bins(df, by, column, flag_bins_to_split)
        .groupBy(*by)
        .agg(F.sum("rows").alias("rows"), *quantile_columns)
    )


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    probabilities: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Compute each group's `rows` and `estimates` in one pass (rank error <= rows / accuracy)."""
    values = coalesce_to_cores(df.filter(is_finite(column)))
    estimates = F.percentile_approx(column, list(probabilities), accuracy).alias(
        "estimates"
    )
    return values.groupBy(*by).agg(F.count("*").alias("rows"), estimates)


def within_bounds(
    column: str, low: float | None = None, high: float | None = None
) -> Column:
    """Return a predicate for finite values within the given inclusive bounds.

    The bounds are literals, so they can be pushed down to the scan.
    """
    condition = is_finite(column)
    if low is not None:
        condition &= F.col(column) >= low
    if high is not None:
        condition &= F.col(column) <= high
    return condition


def trims_lower_tail(side: TrimSide) -> bool:
    if side not in get_args(TrimSide):
        raise ValueError(f"side must be 'upper' or 'both', got {side!r}")
    return side == "both"


def quantile_trim_condition(
    df: DataFrame, column: str, tail_fraction: float, side: TrimSide = "upper"
) -> Column:
    """Return a predicate for the finite values left after trimming the upper tail, or both."""
    if trims_lower_tail(side):
        return within_bounds(
            column, *quantiles(df, column, [tail_fraction, 1 - tail_fraction])
        )
    return within_bounds(column, None, *quantiles(df, column, [1 - tail_fraction]))


def quantile_trim(
    df: DataFrame, column: str, tail_fraction: float, side: TrimSide = "upper"
) -> DataFrame:
    """Trim `tail_fraction` from the upper tail, or both, and drop null and non-finite values."""
    return df.filter(quantile_trim_condition(df, column, tail_fraction, side))


def quantile_class(column: str, edges: Sequence[float | None]) -> Column:
    """Return each value's zero-based bin index, given ascending bin `edges`.

    Bins include their lower edge, and the last also includes its upper edge. Edges may repeat.
    """
    edge_indicators = [
        (F.col(column) >= F.lit(edge)).cast("int") for edge in edges[1:-1]
    ]
    return sum(edge_indicators, start=F.lit(0))
