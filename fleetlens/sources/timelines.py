"""Per-key history tables stored as Parquet, partitioned by key hash bucket and month.

A late-arriving row changes its key's history from that point on, and deleting a key changes all of
it. With monthly partitions alone, either would rewrite the affected months for every key.
Bucketing limits the rewrite to a single bucket.
"""

import dataclasses
from collections.abc import Iterable, Set
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import month_start
from fleetlens.operators.skew import estimate_scan_bytes
from fleetlens.settings import BUCKET_BYTES
from fleetlens.sources.stored import (
    PartitionedTable,
    PartitionedData,
    get_partition_folders,
    get_distinct_partitions,
)

_UNDATED = "undated"

# Cap the bucket count because the table's view lists every partition.
_MOST_BUCKETS = 256

# Rebucket when the required bucket count grows by this factor, so at most four times in total.
_GROWTH = 4


@dataclasses.dataclass(frozen=True)
class TimelineTable(PartitionedTable):
    """A table partitioned by a non-null `key` and a `time`, e.g. `3_201612` or `3_undated`.

    The bucket count is derived from the table size; a small table has one bucket. Each bucket also
    stores one summary row per key, which is rewritten whenever the bucket changes.
    """

    key: str
    time: str
    summary_schema: str

    def create(
        self, rows: DataFrame, summaries: DataFrame, **state: DataFrame
    ) -> DataFrame:
        """Write the full table. `rows` must be file-backed so that its size can be estimated."""
        buckets = _estimate_bucket_count(rows)
        # Create every bucket's undated partition, even if empty: later runs use them to count buckets.
        partitions = {f"{bucket}_{_UNDATED}" for bucket in range(buckets)}.union(
            self.partitions()
        )
        return self._write(
            self._placed(rows, buckets), summaries, buckets, partitions, state
        )

    def replace(
        self,
        partitions: Set[str],
        kept: DataFrame,
        changed: DataFrame,
        summaries: DataFrame,
        **state: DataFrame,
    ) -> DataFrame:
        """Overwrite `partitions` with the union of `kept` and `changed`, without shuffling `kept`.

        `summaries` must cover every key in the buckets of these partitions.
        """
        rows = kept.unionByName(self._placed(changed, self._buckets))
        return self._write(rows, summaries, self._buckets, partitions, state)

    def with_enough_buckets(self, **state: DataFrame) -> Self:
        """Return the table, rebucketing it in one step if it has far outgrown its bucket count."""
        rows = self.stored()
        if _estimate_bucket_count(rows) < _GROWTH * self._buckets:
            return self
        self.create(rows, self.summaries(self.partitions()), **state)
        return dataclasses.replace(self)

    def summaries(self, partitions: Iterable[str]) -> DataFrame:
        """Return the summary rows for all keys in the buckets of `partitions`."""
        bucket_ids = set(map(_parse_bucket_id, partitions))
        latest_versions = {}
        for partition, folder in get_partition_folders(self.spark, self.path).items():
            if (bucket := _parse_bucket_id(partition)) in bucket_ids:
                latest_versions[bucket] = max(
                    latest_versions.get(bucket, ""), folder.partition("/")[0]
                )
        return self._state_parts("summaries", self.summary_schema, latest_versions)

    def partitions_for(self, rows: DataFrame) -> set[str]:
        return get_distinct_partitions(rows, self._partition(self._buckets))

    def beside(self, keys: DataFrame) -> DataFrame:
        """Read all stored rows in the buckets that `keys` hash to."""
        bucket_ids = get_distinct_partitions(keys, self._bucket(self._buckets))
        return self.stored(
            name for name in self.partitions() if _parse_bucket_id(name) in bucket_ids
        )

    def onwards_from(self, rows: DataFrame) -> DataFrame:
        """Read each bucket's monthly partitions, starting at its earliest month in `rows`."""
        by_bucket = rows.filter(F.isnotnull(self.time)).groupBy(
            self._bucket(self._buckets)
        )
        start_months = dict(by_bucket.agg(F.min(self._month())).collect())

        def is_in_range(partition: str) -> bool:
            bucket, month = partition.split("_")
            return (
                bucket in start_months
                and month != _UNDATED
                and int(month) >= start_months[bucket]
            )

        return self.stored(filter(is_in_range, self.partitions()))

    @cached_property
    def _buckets(self) -> int:
        return sum(name.endswith(_UNDATED) for name in self.partitions())

    def _write(
        self,
        rows: DataFrame,
        summaries: DataFrame,
        buckets: int,
        touched: Set[str],
        state: dict,
    ) -> DataFrame:
        bucket = self._bucket(buckets)
        bucket_ids = set(map(_parse_bucket_id, touched))
        summary_data = PartitionedData(
            _repartition_for_write(summaries, bucket, buckets),
            summaries.columns,
            bucket,
            bucket_ids,
        )
        return self.write(
            rows, self._partition(buckets), touched, summaries=summary_data, **state
        )

    def _placed(self, rows: DataFrame, buckets: int) -> DataFrame:
        return _repartition_for_write(
            rows.select(*self.schema.names), self._partition(buckets), buckets
        )

    def _partition(self, buckets: int) -> Column:
        month = F.coalesce(self._month().cast("string"), F.lit(_UNDATED))
        return F.concat_ws("_", self._bucket(buckets), month)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("string")

    def _month(self) -> Column:
        return F.year(month_start(self.time)) * 100 + F.month(month_start(self.time))


def _estimate_bucket_count(rows: DataFrame) -> int:
    return min(
        estimate_scan_bytes(rows) // BUCKET_BYTES.of(rows.sparkSession) + 1,
        _MOST_BUCKETS,
    )


def _parse_bucket_id(partition: str) -> str:
    return partition.partition("_")[0]


def _repartition_for_write(
    rows: DataFrame, partition: Column, buckets: int
) -> DataFrame:
    """Rebalance so tasks do not each write a file to every bucket. Spark splits large partitions."""
    if buckets == 1:
        return rows
    with_partition = rows.withColumn("_partition", partition)
    return with_partition.hint("rebalance", "_partition").drop("_partition")
