"""Joins of a large, possibly skewed fact table with a lookup table of any size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from fleetlens.operators.key_filter import KeyFilter, are_hash_compatible, key_capacity
from fleetlens.operators.skew import (
    SAMPLES_PER_SLICE,
    Sample,
    slice_sample,
    estimate_scan_bytes,
)
from fleetlens.settings import BROADCAST_BYTES, MIN_SLICE_ROWS
from fleetlens.sources.workspace import checkpoint_with_metrics

# Conservative ratio of in-memory size to compressed file size.
FILE_EXPANSION_FACTOR = 16

# The result of `estimate_row_bytes` for a row with a single numeric column.
_MIN_ROW_BYTES = 24


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per join key, and its size in bytes.

    The table is broadcast if it is within the broadcast threshold. Otherwise a Bloom filter of its
    keys is broadcast, and only the fact rows that pass it are shuffled, with skewed keys salted
    across several tasks. Inner and semi joins drop the other fact rows; anti joins keep them
    without a shuffle. A table with too many keys for a selective filter is first pruned by a filter
    of the fact keys and measured again, so only one side's keys need to fit in a filter.
    """

    rows: DataFrame
    size: int

    @classmethod
    def stored(cls, df: DataFrame) -> Self:
        """Create a lookup from a subset of a stored table. Tiny files skip the sizing scan."""
        estimated = cls(df, estimate_scan_bytes(df) * FILE_EXPANSION_FACTOR)
        if estimated.is_small:
            return estimated
        return cls(df, df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0)

    @classmethod
    def computed(cls, df: DataFrame) -> Self:
        """Create a lookup from an expensive DataFrame, checkpointing and sizing it in one pass."""
        df, metrics = checkpoint_with_metrics(df, size=F.sum(estimate_row_bytes(df)))
        return cls(df, metrics["size"] or 0)

    @classmethod
    def local(cls, spark: SparkSession, table: pa.Table) -> Self:
        """Create a lookup from an in-memory Arrow table, such as a fitted model."""
        return cls(
            spark.createDataFrame(table),
            table.nbytes + 8 * table.num_rows * table.num_columns,
        )

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_BYTES.of(self.rows.sparkSession)

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a filter or rename. Neither can grow the table, so the size estimate is kept."""
        return replace(self, rows=transform(self.rows))

    def join(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        like: DataFrame | Sample | None = None,
        *,
        sparse: bool = False,
    ) -> DataFrame:
        """Join `facts` to this table. `how` is inner, left, left_semi or left_anti.

        If given, `like` is used to detect skewed keys. It is a table with the same keys as `facts`
        that is cheaper to scan, or a sample of one. Set `sparse` for a left join in which few fact
        rows match, where it is worth scanning them twice so that unmatched rows skip the shuffle.
        """
        lookup = self._reduced_for(facts, on)
        if lookup.is_small:
            return lookup.join_balanced(facts, on, how)
        if (sample := slice_sample(facts if like is None else like, *on)) is not None:
            return lookup._shuffled(facts, on, how, sparse, sample)
        return lookup._narrowed_to(facts, on)._shuffled(facts, on, how, sparse)

    def join_balanced(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        *,
        sparse: bool = False,
    ) -> DataFrame:
        """Like `join`, for `facts` with no key skew, such as aggregates grouped by the join key."""
        lookup = self._reduced_for(facts, on)
        if lookup.is_small:
            return facts.join(F.broadcast(lookup.rows), list(on), how)
        return lookup._shuffled(facts, on, how, sparse)

    def _reduced_for(self, facts: DataFrame, on: Sequence[str]) -> Self:
        """Prune by the fact keys if this table is too big for a selective filter and mostly unused.

        This costs two extra passes over the fact keys. Their approximate count only sizes the
        filter, so an inaccurate estimate cannot drop matches.
        """
        selective_capacity, max_capacity = key_capacity(facts.sparkSession)
        if (
            self.is_small
            or facts.isStreaming
            or not 0 < selective_capacity < self.size // _MIN_ROW_BYTES
        ):
            return self
        if (
            not are_hash_compatible(facts, self.rows, on)
            or (row_count := self.rows.count()) <= selective_capacity
        ):
            return self
        (fact_key_count,) = facts.agg(F.approx_count_distinct(F.xxhash64(*on))).first()
        if 2 * fact_key_count > min(row_count, max_capacity):
            return self
        return self.computed(KeyFilter.of(facts, on, fact_key_count).passing(self.rows))

    def _narrowed_to(self, small_facts: DataFrame, on: Sequence[str]) -> Self:
        """Prune by the keys of facts that fit in one task, to avoid shuffling the whole lookup."""
        if small_facts.isStreaming or not are_hash_compatible(
            small_facts, self.rows, on
        ):
            return self
        key_filter = KeyFilter.of(
            small_facts, on, MIN_SLICE_ROWS.of(small_facts.sparkSession)
        )
        return self.view(key_filter.passing) if key_filter else self

    def _shuffled(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str,
        sparse: bool,
        sample: DataFrame | None = None,
    ) -> DataFrame:
        def shuffle_join(df: DataFrame) -> DataFrame:
            if sample is None:
                return df.join(self.rows.hint("merge"), list(on), how)
            return _salted_join(df, self.rows, sample, how)

        keeps_unmatched = how in ("left", "left_anti")
        # Reading a stream twice would also double its state.
        can_split = (sparse or how == "left_anti") and not facts.isStreaming
        use_filter = (can_split or not keeps_unmatched) and are_hash_compatible(
            facts, self.rows, on
        )
        if not (
            key_filter := use_filter
            and KeyFilter.of(self.rows, on, self.size // _MIN_ROW_BYTES)
        ):
            return shuffle_join(facts)
        joined = shuffle_join(key_filter.passing(facts))
        if not keeps_unmatched:
            return joined
        return joined.unionByName(key_filter.failing(facts), allowMissingColumns=True)


def exclude_keys(
    df: DataFrame, key: str, excluded: DataFrame, like: Sample | None = None
) -> DataFrame:
    """Apply SQL's `key NOT IN (excluded)` without the unconditional broadcast Spark plans for it.

    As in SQL, a null key is dropped unless `excluded` is empty, and a null among the excluded
    keys drops every row.
    """
    excluded = excluded.toDF(key)
    row_count, non_null_count, size_bytes = excluded.agg(
        F.count("*"), F.count(key), F.sum(estimate_row_bytes(excluded))
    ).first()
    if row_count == 0:
        return df
    if non_null_count < row_count:
        return df.filter(F.lit(False))
    filtered = Lookup(excluded, size_bytes).join(
        df.filter(F.col(key).isNotNull()), [key], "left_anti", like
    )
    return filtered.select(*df.columns)


def add_state_code(
    df: DataFrame, state_column: str, state_codes: DataFrame
) -> DataFrame:
    """Add the `state_code` for the state name in `state_column`. Unknown names get a null code."""
    codes_by_name = state_codes.select(
        F.col("state_name").alias(state_column), "state_code"
    )
    return Lookup.stored(codes_by_name).join(df, [state_column], "left")


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row of `df`, in bytes."""
    field_sizes = [
        _value_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
    ]
    return F.expr(" + ".join(["16L", *field_sizes]))


def _value_bytes_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = [
            _value_bytes_sql(f"{expr}.`{field.name}`", field.dataType, depth)
            for field in data_type
        ]
        return " + ".join(["16", *field_sizes])
    if isinstance(data_type, ArrayType):
        acc, item = f"total{depth}", f"item{depth}"
        item_size = _value_bytes_sql(item, data_type.elementType, depth + 1)
        return f"24 + coalesce(aggregate({expr}, 0L, ({acc}, {item}) -> {acc} + {item_size}), 0)"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _value_bytes_sql(f"map_entries({expr})", ArrayType(entry_type), depth)
    return "8"


def _salted_join(
    facts: DataFrame, lookup: DataFrame, sample: DataFrame, how: str
) -> DataFrame:
    """Run a shuffle join, giving each skewed key (including null) one salt per slice of rows."""
    on = sample.columns
    key_hash = F.xxhash64(*on).alias("_key_hash")
    salt_count = F.ceil(F.count("*") / SAMPLES_PER_SLICE).cast("int").alias("_salts")
    skewed_keys = (
        sample.groupBy(key_hash).agg(salt_count).filter("_salts > 1").toArrow()
    )
    skewed_keys_df = F.broadcast(facts.sparkSession.createDataFrame(skewed_keys))

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = df.select("*", key_hash).join(
            skewed_keys_df, "_key_hash", "left"
        )
        return with_salt_counts.select(*df.columns, F.expr(salt_sql).alias("_salt"))

    # Salts are deterministic across retries because a retried task reads the same partition.
    salted_facts = add_salt(facts, "spark_partition_id() % coalesce(_salts, 1)")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return salted_facts.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
