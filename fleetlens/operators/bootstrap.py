"""Bootstrap confidence intervals for ratios of sums, with bounded resampling cost per group."""

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 2048
_DRAWS_PER_BATCH = 100


def random_block(row_id: str, seed: int, num_blocks: int = BLOCKS) -> Column:
    """Hash each row to a block. Sum by group and block, then pass the sums to `ratio_intervals`.

    In a small group, almost every row gets its own block. In a large group, blocks are independent
    random subsets, so resampling them gives the ratio the same variance as resampling rows.
    With `num_blocks=0`, every row is its own block, and a group's rows must fit in one task.
    """
    row_hash = F.xxhash64(F.lit(seed), row_id)
    return (F.pmod(row_hash, F.lit(num_blocks)) if num_blocks else row_hash).alias(
        "block"
    )


def ratio_intervals(
    block_sums: DataFrame,
    by: Sequence[str],
    numerator_col: str,
    denominator_col: str,
    confidence: float,
    num_resamples: int,
) -> DataFrame:
    """Return each group's `rows`, `ratio` of sums and confidence bounds `low` and `high`.

    Resampling is seeded by the group key, so results are reproducible for any input partitioning.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def resample(group: pa.Table) -> pa.Table:
        group, key = group.sort_by("block"), group.select(by).slice(0, 1)
        numerators, denominators, counts = (
            group[name].to_numpy() for name in (numerator_col, denominator_col, "rows")
        )
        rng = np.random.default_rng(zlib.crc32(repr(key.to_pylist()).encode()))
        ratios = []
        for batch_start in range(0, num_resamples, _DRAWS_PER_BATCH):
            indices = rng.integers(
                len(counts),
                size=(min(_DRAWS_PER_BATCH, num_resamples - batch_start), len(counts)),
            )
            ratios.append(
                numerators[indices].sum(axis=1) / denominators[indices].sum(axis=1)
            )
        low, high = np.quantile(np.concatenate(ratios), quantiles)
        stats = {
            "rows": counts.sum(),
            "ratio": numerators.sum() / denominators.sum(),
            "low": low,
            "high": high,
        }
        return pa.table(
            [*key.columns, *([value] for value in stats.values())], [*by, *stats]
        )

    key_ddl = block_sums.select(*by).schema.toDDL()
    schema = f"{key_ddl}, rows long, ratio double, low double, high double"
    return block_sums.groupBy(*by).applyInArrow(resample, schema)
