"""Row numbering and top-N selection, per key or across a whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.skew import Sample
from fleetlens.operators.slices import Slices


def add_row_numbers(
    df: DataFrame,
    key: str | None,
    order: Column,
    output_col: str,
    sample: Sample | None = None,
) -> DataFrame:
    """Add 1-based row numbers per `key`, or globally, sorted by `order`, which must be unique."""
    slices = Slices.of(df, key, order, sample)
    increments = {output_col: F.lit(1)}
    return slices.add_preceding(slices.sums_within(increments), increments).select(
        *df.columns, output_col
    )


def first_n_per_key(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows per key, with 1-based row numbers.

    Each input partition is reduced to `n` rows per key before the shuffle by key. Spark does this
    automatically up to `windowGroupLimitThreshold`; a larger `n` needs an explicit extra window.
    """

    def limit_per_group(input_df: DataFrame, *group_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        return input_df.withColumn(output_col, row_number).filter(
            F.col(output_col) <= n
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_partition", F.spark_partition_id())
        df = limit_per_group(with_partition_id, *by, "_partition").drop("_partition")
    return limit_per_group(df, *by)
