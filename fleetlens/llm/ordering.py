"""Global row numbering in which no task holds more than one range partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.workspace import materialize

# `monotonically_increasing_id` stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def add_row_number(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a one-based row number by sorting range partitions and accumulating their sizes.

    Range boundaries are sampled, so rows are materialized with their ids before being counted.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=1
    )
    offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<long>")[
        partition_id
    ]
    return with_ids.withColumn(
        output_col, offset + F.col(output_col) % (1 << _ROW_OFFSET_BITS)
    )
