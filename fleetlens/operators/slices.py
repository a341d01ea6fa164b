"""Skew-aware ordered windows that spread a hot key across multiple tasks.

A hot key's rows are range-partitioned into slices at boundaries sampled from the ordering column.
Even-numbered slices hold the rows between two boundaries and use a regular window. Odd-numbered
slices hold the rows equal to a boundary. Those all tie, so they need no window, and large groups
of them skip the shuffle. Totals of preceding slices are then added from a small table with one row
per slice. Every other key is a single slice, and no row is shuffled more than once.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlens.operators.skew import SAMPLES_PER_SLICE, Sample, slice_sample
from fleetlens.sources.workspace import materialize

ORDER_COLUMN = "_order"
SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Slices:
    """The input with slice IDs, split into windowed `rows` and `ties` that bypass the window.

    `heavy` is a materialized copy of the hot-key rows, so tables derived from it do not rescan the
    input. The number of boundaries depends on the shuffle partition count, so a table with one row
    per slice or key of `heavy` can be broadcast regardless of data volume. `ties` is set only if
    the rows on some boundary, or those with no slice, are too many for one task.
    """

    rows: DataFrame
    keys: list[str]
    heavy: DataFrame | None = None
    ties: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str | None,
        order: Column,
        sample_source: DataFrame | Sample | None = None,
    ) -> Self:
        """Slice the rows of each `key`, or all rows if it is None, by `order`.

        Rows with a null key or order belong to no slice. If given, `sample_source` supplies the
        boundaries: a similarly distributed table that is cheaper to scan than `df`, or its sample.
        """
        keys = [key] if key else []
        is_sliceable = F.expr(
            " AND ".join(f"`{name}` IS NOT NULL" for name in [*keys, ORDER_COLUMN])
        )
        sample = slice_sample(
            df if sample_source is None else sample_source,
            *keys,
            order.alias(ORDER_COLUMN),
        )
        boundaries = (
            None
            if sample is None
            else _SliceBoundaries.find(sample, keys, is_sliceable)
        )
        rows = df.withColumn(ORDER_COLUMN, order)
        if boundaries is None:
            return cls(rows.withColumn(SLICE_COLUMN, F.when(is_sliceable, 0)), keys)
        is_unskewed = is_sliceable & ~boundaries.covers
        sliced = materialize(boundaries.assign(rows.filter(~is_unskewed), is_sliceable))
        is_tie = (
            ~_is_between_boundaries() if boundaries.has_large_ties else F.lit(False)
        )
        rows = (
            rows.filter(is_unskewed)
            .withColumn(SLICE_COLUMN, F.lit(0))
            .unionByName(sliced.filter(~is_tie))
        )
        ties = sliced.filter(is_tie) if boundaries.has_large_ties else None
        return cls(rows, keys, sliced.filter(is_sliceable), ties)

    def window(self, *tiebreak_cols: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            ORDER_COLUMN, *tiebreak_cols
        )

    def sums_within(
        self, values: Mapping[str, Column], inclusive: bool = True
    ) -> DataFrame:
        """Add running sums per slice, including the current row and its ties if `inclusive`.

        Sums are 0 for rows with no slice, and for boundary rows, which `add_preceding` handles.
        """
        running_window = self.window()
        ties_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)

        def running_sum(value: Column) -> Column:
            total = F.sum(value).over(running_window)
            total = total if inclusive else total - F.sum(value).over(ties_window)
            return F.when(_is_between_boundaries(), total).otherwise(0)

        sums = {name: running_sum(value) for name, value in values.items()}
        with_sums = self.rows.withColumns(sums)
        if self.ties is None:
            return with_sums
        return with_sums.unionByName(
            self.ties.withColumns(dict.fromkeys(sums, F.lit(0)))
        )

    def add_preceding(
        self, with_sums: DataFrame, values: Mapping[str, Column], inclusive: bool = True
    ) -> DataFrame:
        """Add per-slice offsets to the output of `sums_within` to get running sums per key."""
        if self.heavy is None:
            return with_sums
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)

        def slice_offset(value: Column) -> Column:
            offset = F.coalesce(F.sum(F.sum(value)).over(preceding_window), F.lit(0))
            return (
                offset + F.when(is_on_boundary(), F.sum(value)).otherwise(0)
                if inclusive
                else offset
            )

        offsets = F.struct(
            *[slice_offset(value).alias(name) for name, value in values.items()]
        )
        offsets_by_slice = self.heavy.groupBy(*self.keys, SLICE_COLUMN).agg(
            offsets.alias("_carried")
        )
        joined = with_sums.join(
            F.broadcast(offsets_by_slice), [*self.keys, SLICE_COLUMN], "left"
        )
        totals = {
            name: F.expr(f"`{name}` + coalesce(_carried.`{name}`, 0)")
            for name in values
        }
        return joined.withColumns(totals).drop("_carried")


def is_on_boundary() -> Column:
    return F.col(SLICE_COLUMN) % 2 == 1


def _is_between_boundaries() -> Column:
    return (F.col(SLICE_COLUMN) % 2).eqNullSafe(0)


@dataclass(frozen=True)
class _SliceBoundaries:
    """Sorted slice boundaries, one row per hot key. `most` is the maximum count for any key."""

    table: DataFrame
    keys: list[str]
    most: int
    covers: Column
    has_large_ties: bool

    @classmethod
    def find(
        cls, sample: DataFrame, keys: list[str], is_sliceable: Column
    ) -> Self | None:
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy(ORDER_COLUMN)
        )
        boundary_values = F.sort_array(
            F.collect_set(F.when(is_sliceable, F.col(ORDER_COLUMN)))
        )
        boundaries = (
            sample.withColumn("_position", row_number)
            .filter(F.col("_position") % SAMPLES_PER_SLICE == 0)
            .groupBy(*keys)
            .agg(
                boundary_values.alias("_cuts"),
                (F.size(boundary_values) < F.count("*")).alias("_tie"),
            )
        )
        collected = boundaries.toArrow()
        if collected.num_rows == 0:
            return None
        # Drop nulls, or `isin` would return null instead of false for all other keys.
        hot_key_filters = [
            F.col(key).isin(collected[key].drop_null().to_pylist()) for key in keys
        ]
        return cls(
            table=sample.sparkSession.createDataFrame(
                collected, boundaries.schema
            ).drop("_tie"),
            keys=keys,
            most=max(map(len, collected["_cuts"])),
            covers=hot_key_filters[0] if keys else F.lit(True),
            has_large_ties=any(collected["_tie"].to_pylist()),
        )

    def assign(self, rows: DataFrame, is_sliceable: Column) -> DataFrame:
        """Add each row's slice ID, using a binary search unrolled into projections."""
        if self.keys:
            rows = rows.join(F.broadcast(self.table), self.keys, "left")
        else:
            rows = rows.withColumn("_cuts", self.table.scalar())
        rows = rows.withColumn("_passed", F.lit(0))
        for bit in reversed(range(self.most.bit_length())):
            probe_sql = f"_passed + {1 << bit}"
            step_sql = f"IF(get(_cuts, {probe_sql} - 1) <= {ORDER_COLUMN}, {probe_sql}, _passed)"
            rows = rows.withColumn("_passed", F.expr(step_sql))
        slice_id = F.expr(
            f"2 * _passed - IF(get(_cuts, _passed - 1) = {ORDER_COLUMN}, 1, 0)"
        )
        return rows.withColumn(SLICE_COLUMN, F.when(is_sliceable, slice_id)).drop(
            "_cuts", "_passed"
        )
