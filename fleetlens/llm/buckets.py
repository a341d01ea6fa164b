"""Group billions of small records by bucket, packing many records into each Spark row.

With one row per record, a hash and a position would take several times their size in the shuffle.
Instead, records in a batch that share a destination are shuffled as one compressed row.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlens.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    get_string_buffers,
    find_run_bounds,
    split_text_batches,
)
from fleetlens.settings import Setting

# Approximate number of records that a task holds in memory at once.
BUCKET_RECORDS = Setting("spark.fleetlens.llm.bucketRecords", 1_000_000)

# Maximum fan-out of a batch in one shuffle. Higher bucket counts use multiple shuffle rounds,
# so that packed rows stay large regardless of corpus size.
FAN_OUT = Setting("spark.fleetlens.llm.fanOut", 2048)

_PACKED_SCHEMA = pa.schema(
    {
        "route": pa.int64(),
        "lane": pa.int64(),
        "widths": pa.binary(),
        "numbers": pa.binary(),
        "content": pa.binary(),
    }
)


def choose_bucket_count(df: DataFrame, num_records: float) -> int:
    """Return a bucket count that bounds bucket size and is at least the shuffle partition count."""
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, int(num_records // BUCKET_RECORDS.of(spark)) + 1)


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).view(
        np.int64
    )


@dataclass(frozen=True)
class Records:
    """Packed records with int64 columns `bucket` and `fields`, and an optional binary `content`.

    Routing depends only on a record's bucket and source partition, so retries are deterministic.
    """

    parcels: DataFrame
    fields: Sequence[str]
    spans: Sequence[int]

    @classmethod
    def of(
        cls,
        texts_df: DataFrame,
        map_fn: Callable[[pa.RecordBatch], pa.Table],
        fields: Sequence[str],
        num_buckets: int,
    ) -> Self:
        """Create records by applying `map_fn` to each batch of texts."""
        num_rounds = next(
            n for n in count(1) if FAN_OUT.of(texts_df.sparkSession) ** n >= num_buckets
        )
        fan_out = next(n for n in count(1) if n**num_rounds >= num_buckets)
        spans = [fan_out**level for level in reversed(range(num_rounds))]

        def map_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for batch in split_text_batches(batches):
                yield from _pack_records(
                    map_fn(batch), fields, spans[0], partition_id
                ).to_batches()

        return cls(
            texts_df.mapInArrow(map_and_pack, from_arrow_schema(_PACKED_SCHEMA)),
            fields,
            spans,
        )

    def relay(
        self, transform_fn: Callable[[pa.Table], pa.Table], fields: Sequence[str]
    ) -> Self:
        """Apply `transform_fn` to each bucket and repack its output for the next shuffle."""
        packed_df = self._repacked(
            self._delivered(), transform_fn, fields, self.spans[0], "route"
        )
        return replace(self, parcels=packed_df, fields=fields)

    def reduce(
        self, reduce_fn: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `reduce_fn` to each bucket and return the results as a DataFrame."""
        fields = self.fields
        by_bucket = self._delivered().groupBy("route")
        return by_bucket.applyInArrow(
            lambda packed: reduce_fn(_unpack_records(packed, fields)), schema
        )

    def _delivered(self) -> DataFrame:
        packed_df = self.parcels
        for span in self.spans[1:]:
            packed_df = self._repacked(
                packed_df, lambda records: records, self.fields, span, "lane"
            )
        return packed_df

    def _repacked(
        self,
        packed_df: DataFrame,
        transform_fn: Callable,
        fields: Sequence[str],
        span: int,
        salt_col: str,
    ) -> DataFrame:
        input_fields = self.fields

        def repack(group: pa.Table) -> pa.Table:
            return _pack_records(
                transform_fn(_unpack_records(group, input_fields)),
                fields,
                span,
                group[salt_col][0].as_py(),
            )

        return packed_df.groupBy("route", "lane").applyInArrow(repack, packed_df.schema)


def _pack_records(
    records: pa.Table, fields: Sequence[str], span: int, salt: int
) -> pa.Table:
    """Pack records into one row per `span` buckets, with integers as delta-encoded byte planes."""
    if not len(records):
        return _PACKED_SCHEMA.empty_table()
    routes = records["bucket"].to_numpy() // span
    order = np.argsort((routes - routes.min()).astype(np.uint16), kind="stable")
    routes = routes[order]
    columns = [records[name].to_numpy()[order] for name in ("bucket", *fields)]
    has_content = "content" in records.column_names
    if has_content:
        content, offsets = get_string_buffers(
            records["content"].take(order).combine_chunks()
        )
        columns.append(np.diff(offsets))
    widths = [
        (int(column.view(np.uint64).max()).bit_length() + 7) // 8 or 1
        for column in columns
    ]
    planes = np.empty((sum(widths), len(order)), np.uint8)
    column_planes = [
        column.view(np.uint8).reshape(-1, 8).T[:w] for column, w in zip(columns, widths)
    ]
    np.concatenate(column_planes, out=planes)
    compressor = zstandard.ZstdCompressor(level=1)
    packed_rows = []
    for start, stop in zip(*find_run_bounds(routes)):
        packed_numbers = _compress_by_row(
            compressor, np.diff(planes[:, start:stop], prepend=np.uint8())
        )
        packed_content = (
            compressor.compress(content[offsets[start] : offsets[stop]])
            if has_content
            else None
        )
        packed_rows.append(
            (routes[start], salt % span, bytes(widths), packed_numbers, packed_content)
        )
    return pa.table(list(zip(*packed_rows)), _PACKED_SCHEMA)


def _compress_by_row(compressor: zstandard.ZstdCompressor, rows: np.ndarray) -> bytes:
    """Compress one block per row, so high-entropy rows do not hurt compression of the others."""
    stream = compressor.compressobj(rows.size)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [stream.compress(row) + stream.flush(flush_mode) for row in rows]
    return b"".join([*blocks, stream.flush()])


def _unpack_records(packed: pa.Table, fields: Sequence[str]) -> pa.Table:
    decompress = zstandard.ZstdDecompressor().decompress
    rows = packed.to_pylist()
    sizes = [
        zstandard.frame_content_size(row["numbers"]) // sum(row["widths"])
        for row in rows
    ]
    column_bytes = np.zeros((len(rows[0]["widths"]), sum(sizes), 8), np.uint8)
    for row, start, size in zip(rows, lengths_to_offsets(sizes), sizes):
        deltas = np.frombuffer(decompress(row["numbers"]), np.uint8)
        planes = deltas.reshape(-1, size).cumsum(axis=1, dtype=np.uint8)
        for column, width in zip(column_bytes, row["widths"]):
            column[start : start + size, :width], planes = (
                planes[:width].T,
                planes[width:],
            )
    content = [decompress(row["content"]) for row in rows if row["content"] is not None]
    columns = column_bytes.view(np.int64)[..., 0]
    # Arrow's allocator would otherwise retain the memory freed after the previous bucket.
    pa.default_memory_pool().release_unused()
    records = dict(zip(("bucket", *fields), columns))
    if content:
        records["content"] = build_binary_array(b"".join(content), columns[-1])
    return pa.table(records)
