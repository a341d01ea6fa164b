"""A Bloom filter of a table's keys, small enough to broadcast when the table itself is not.

The filter is a table of blocks, built by one aggregation and probed by a broadcast join, so it runs
entirely in generated code. As in Parquet's split-block filters, a key's hash selects one block and
sets one bit in each of that block's eight words.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fleetlens.settings import KEY_FILTER_BYTES

_WORD_COLUMNS = [f"_filter_word_{i}" for i in range(8)]
_BIT_MASKS = [
    f"shiftleft(1L, INT(shiftright(_filter_bits, {6 * i}) & 63))" for i in range(8)
]
_BLOCK_BYTES = 16 + 8 * (1 + len(_WORD_COLUMNS))

# Keys per block. The false positive rate is about 0.1% at `_ROOMY_KEYS`. At `_FULL_KEYS` it is
# about two thirds, and the filter is no longer worth probing.
_ROOMY_KEYS, _FULL_KEYS = 32, 192


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter on join keys. False positives are possible; false negatives are not."""

    blocks: DataFrame
    block_count: int
    on: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, on: Sequence[str], most_keys: int) -> Self | None:
        """Build a filter of the `on` keys, or return None if they would saturate the largest one.

        The filter has one fixed-width row per block, so it stays within `KEY_FILTER_BYTES` for any
        data. `most_keys` is an upper bound on the key count, used to avoid counting the rows.
        """
        max_blocks = _max_blocks(df.sparkSession)
        capacity = max_blocks * _FULL_KEYS
        if not capacity or (most_keys > capacity and df.count() > capacity):
            return None
        block_count = min(most_keys // _ROOMY_KEYS + 1, max_blocks)
        words = [
            F.expr(f"bit_or({mask}) AS {word}")
            for word, mask in zip(_WORD_COLUMNS, _BIT_MASKS)
        ]
        return cls(
            _with_filter_hashes(df, on, block_count)
            .groupBy("_filter_block")
            .agg(*words),
            block_count,
            on,
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._where(df, "TRUE")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows that the filter rejects, including those with a null key column."""
        return self._where(df, "NOT TRUE")

    def _where(self, df: DataFrame, truth_value: str) -> DataFrame:
        conditions = [f"`{column}` IS NOT NULL" for column in self.on]
        conditions += [
            f"{word} & {mask} != 0" for word, mask in zip(_WORD_COLUMNS, _BIT_MASKS)
        ]
        hashed = _with_filter_hashes(df, self.on, self.block_count)
        probed = hashed.join(F.broadcast(self.blocks), "_filter_block", "left")
        filtered = probed.filter(f"({' AND '.join(conditions)}) IS {truth_value}")
        return filtered.drop("_filter_block", "_filter_bits", *_WORD_COLUMNS)


def key_capacity(spark: SparkSession) -> tuple[int, int]:
    """Return how many keys the largest allowed filter holds while selective, and at saturation."""
    return _max_blocks(spark) * _ROOMY_KEYS, _max_blocks(spark) * _FULL_KEYS


def are_hash_compatible(left: DataFrame, right: DataFrame, on: Sequence[str]) -> bool:
    """Check that matching join keys have equal hashes. Coercion or collation can break this."""
    key_types = [
        [_hash_input_type(df, column) for column in on] for df in (left, right)
    ]
    return key_types[0] == key_types[1] and not any(
        "collate" in type_name for type_name in key_types[0]
    )


def _max_blocks(spark: SparkSession) -> int:
    return KEY_FILTER_BYTES.of(spark) // _BLOCK_BYTES


def _with_filter_hashes(
    df: DataFrame, on: Sequence[str], block_count: int
) -> DataFrame:
    key_hash = F.xxhash64(
        *[F.col(column).cast(_hash_input_type(df, column)) for column in on]
    )
    block_index = F.pmod(key_hash, F.lit(block_count))
    return df.withColumns(
        {"_filter_block": block_index, "_filter_bits": F.xxhash64(key_hash)}
    )


def _hash_input_type(df: DataFrame, column: str) -> str:
    data_type = df.schema[column].dataType
    return "bigint" if isinstance(data_type, IntegralType) else data_type.simpleString()
