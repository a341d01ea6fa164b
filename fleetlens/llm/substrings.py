"""Remove all occurrences of repeated passages from a corpus, using a count-min sketch prefilter.

The texts are partitioned once into chunks of a few megabytes, then processed in three passes:

1. Each chunk sketches its windows with a cheap rolling hash. The sketches are merged per shard, and
   each shard returns one bit per probe to each chunk, flagging estimated counts of two or more.
2. Only these candidate windows are hashed with SHA-256 and grouped by digest for exact matching.
3. The confirmed duplicate windows are removed.

The sketch scales with the corpus and is never broadcast. Each chunk pre-aggregates identical
windows before the shuffle, so even a very frequent passage reaches its shard only once per chunk.
A chunk with a very long text is split into overlapping blocks, and a task holds only one block's
words in memory at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import (
    build_binary_array,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    get_string_buffers,
    find_run_bounds,
    splitmix64_mix,
    split_words,
)
from fleetlens.llm.corpus import select_texts
from fleetlens.llm.count_min import CountMin
from fleetlens.llm.shingles import hash_words
from fleetlens.settings import Setting

# Approximate per-task limits: bytes of text per chunk, and windows per shard.
CHUNK_BYTES = Setting("spark.fleetlens.llm.chunkBytes", 6_000_000)
SHARD_WINDOWS = Setting("spark.fleetlens.llm.shardWindows", 2_000_000)

# Used to size the sketch. Shorter words only increase its false positive rate.
_BYTES_PER_WORD = 6

# `CHUNK_BYTES` divided by this is the block size in words, so a typical chunk fits in one block.
_BYTES_PER_BLOCK_WORD = 5

_HASH_BASE = 0x9E3779B97F4A7C15

# Windows are identified by the first 128 bits of their SHA-256 digest.
_DIGEST_DTYPE = np.dtype("V16")

_SKETCH_SCHEMA = "chunk long, shard long, probes binary, counts binary, block long"
_ESTIMATE_SCHEMA = "chunk long, shard long, block long, is_suspect binary"
_CANDIDATE_SCHEMA = "chunk long, shard long, digests binary, starts binary"
_REPEAT_SCHEMA = "chunk long, starts binary"
_CLEANED_SCHEMA = (
    "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, "
    "text string"
)


def remove_repeated_windows(docs: DataFrame, *, width: int = 35) -> DataFrame:
    """Remove every word covered by a `width`-word window that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Windows never span
    documents and are matched against the original input, so all occurrences are removed, including
    the first one and repeats within a single document.

    Returns one row per document: `doc_id`, `n_words`, `n_removed`, the maximal removed `spans` as
    word offsets (`start`, `end`), and the `text` without those words and their trailing whitespace.
    Null text is treated as empty, text shorter than `width` words is unchanged, and long text is
    not truncated. Rows are deduplicated by id before matching, and rows with a null id are dropped.
    Other columns are ignored, and empty input produces an empty result.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    spark = docs.sparkSession
    texts = select_texts(docs)
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + _BYTES_PER_WORD)).first()[0] or 0
    )
    num_windows = total_bytes // _BYTES_PER_WORD
    cores = spark.sparkContext.defaultParallelism
    sketch = CountMin.sized_for(
        num_windows, max(math.ceil(num_windows / SHARD_WINDOWS.of(spark)), cores)
    )
    num_chunks = max(math.ceil(total_bytes / CHUNK_BYTES.of(spark)), cores)

    # All three passes reuse this shuffle. Chunk assignment depends only on the document id, so a
    # retried task sees the same windows at the same positions.
    chunks = (
        texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(num_chunks)))
        .repartition("chunk")
        .groupBy("chunk", "doc_id")
        .agg(F.max("text").alias("text"))
        .groupBy("chunk")
    )
    block_words = math.ceil(CHUNK_BYTES.of(spark) / _BYTES_PER_BLOCK_WORD)
    build_chunk = partial(_Chunk.of, width=width, block_words=block_words)
    sketches = chunks.applyInArrow(
        lambda rows: _build_chunk_sketch(build_chunk(rows), sketch), _SKETCH_SCHEMA
    )
    estimates = sketches.groupBy("shard").applyInArrow(
        lambda parts: _merge_and_estimate(parts, sketch), _ESTIMATE_SCHEMA
    )
    candidates = chunks.cogroup(estimates.groupBy("chunk")).applyInArrow(
        lambda rows, flags: _hash_chunk_candidates(build_chunk(rows), sketch, flags),
        _CANDIDATE_SCHEMA,
    )
    repeats = candidates.groupBy("shard").applyInArrow(
        _find_exact_duplicates, _REPEAT_SCHEMA
    )
    return chunks.cogroup(repeats.groupBy("chunk")).applyInArrow(
        lambda rows, matches: _remove_chunk_repeats(build_chunk(rows), matches),
        _CLEANED_SCHEMA,
    )


@dataclass(frozen=True)
class _Chunk:
    """A batch of documents sorted by id. Window starts are word offsets into the whole chunk.

    `offsets` and `word_at` hold the byte offset of each text and each word in the concatenated
    texts. Both end with the total byte length.
    """

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray
    word_at: np.ndarray
    width: int
    block_words: int

    @classmethod
    def of(cls, rows: pa.Table, width: int, block_words: int) -> Self:
        # Arrow's allocator would otherwise retain the memory freed by the previous chunk.
        pa.default_memory_pool().release_unused()
        (rows,) = rows.sort_by("doc_id").combine_chunks().to_batches()
        data, offsets = get_string_buffers(rows["text"])
        offsets = offsets.astype(np.int32)
        return cls(
            rows, data, offsets, _find_word_starts(data, offsets), width, block_words
        )

    def blocks(self) -> Iterator["_Block"]:
        """Yield blocks that overlap by `width - 1` words, so exactly one contains each window."""
        chunk_id = self.rows["chunk"][0].as_py()
        num_words = len(self.word_at) - 1
        for first_word in range(0, max(num_words, 1), self.block_words):
            end_word = min(first_word + self.block_words + self.width - 1, num_words)
            begin = self.word_at[first_word]
            end = self.word_at[end_word]
            texts = build_binary_array(
                self.data[begin:end], np.diff(self.offsets.clip(begin, end))
            )
            yield _Block(
                chunk_id, first_word, *split_words(texts.cast(pa.string())), self.width
            )


@dataclass(frozen=True)
class _Block:
    """A slice of a chunk's words starting at index `first`, with per-document word counts."""

    chunk: int
    first: int
    words: pa.Array
    word_counts: np.ndarray
    width: int

    def hashed_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start and polynomial rolling hash, computed from prefix sums."""
        window_counts = np.maximum(self.word_counts - self.width + 1, 0)
        starts = concat_ranges(lengths_to_offsets(self.word_counts)[:-1], window_counts)
        if not len(starts):
            return starts, np.empty(0, np.uint64)
        sums = np.zeros(len(self.words) + 1, np.uint64)
        np.cumsum(
            hash_words(self.words) * _powers(_HASH_BASE, len(self.words)), out=sums[1:]
        )
        inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(self.words))[starts]
        return starts, splitmix64_mix(
            (sums[starts + self.width] - sums[starts]) * inverse_powers
        )

    def digests(self, starts: np.ndarray) -> np.ndarray:
        """Return the digests of the windows at `starts`, with a space appended to each word."""
        data, offsets = get_string_buffers(
            pc.binary_join_element_wise(self.words, "", " ")
        )
        encoded = data.tobytes()
        bounds = zip(offsets[starts].data, offsets[starts + self.width].data)
        digests = (
            sha256(encoded[start:end]).digest()[: _DIGEST_DTYPE.itemsize]
            for start, end in bounds
        )
        return np.fromiter(digests, _DIGEST_DTYPE, len(starts))

    def to_shards(self, shards: np.ndarray, **columns: np.ndarray) -> pa.Table:
        """Pack each shard's slice of `columns` into one row as binary. `shards` must be sorted."""
        run_starts, run_ends = find_run_bounds(shards)
        return pa.table(
            {
                "chunk": pa.repeat(self.chunk, len(run_starts)),
                "shard": shards[run_starts].astype(np.int64),
                **{
                    name: _pack_arrays(column, run_ends - run_starts)
                    for name, column in columns.items()
                },
            }
        )


def _build_chunk_sketch(chunk: _Chunk, sketch: CountMin) -> pa.Table:
    return pa.concat_tables(
        _build_block_sketch(block, sketch) for block in chunk.blocks()
    )


def _build_block_sketch(block: _Block, sketch: CountMin) -> pa.Table:
    """Group the block's probes by shard. Counts are capped at two, enough to detect a duplicate."""
    _, hashes = block.hashed_windows()
    addresses, counts = np.unique(sketch.addresses(hashes), return_counts=True)
    probes = addresses.astype(np.uint32)
    counts = np.minimum(counts, 2).astype(np.uint8)
    shard_rows = block.to_shards(addresses >> 32, probes=probes, counts=counts)
    return shard_rows.append_column("block", pa.repeat(block.first, len(shard_rows)))


def _merge_and_estimate(parts: pa.Table, sketch: CountMin) -> pa.Table:
    probes, sizes = _unpack_arrays(parts["probes"], np.uint32)
    counts, _ = _unpack_arrays(parts["counts"], np.uint8)
    candidate_masks = np.split(
        sketch.merged_estimates(probes, counts) > 1, lengths_to_offsets(sizes)[1:-1]
    )
    bitmaps = pa.array(
        [np.packbits(mask).tobytes() for mask in candidate_masks], pa.binary()
    )
    return parts.select(["chunk", "shard", "block"]).append_column(
        "is_suspect", bitmaps
    )


def _hash_chunk_candidates(
    chunk: _Chunk, sketch: CountMin, flags: pa.Table
) -> pa.Table:
    return pa.concat_tables(
        _hash_block_candidates(
            block, sketch, flags.filter(pc.equal(flags["block"], block.first))
        )
        for block in chunk.blocks()
    )


def _hash_block_candidates(
    block: _Block, sketch: CountMin, flags: pa.Table
) -> pa.Table:
    """Hash the windows flagged by the sketch. Each shard's bitmap is in original probe order."""
    starts, hashes = block.hashed_windows()
    order = np.argsort(addresses := sketch.addresses(hashes))
    starts = starts[order]
    addresses = addresses[order]
    run_starts, run_ends = find_run_bounds(addresses)
    probe_starts, probe_ends = find_run_bounds(addresses[run_starts] >> 32)
    bitmaps, sizes = _unpack_arrays(flags.sort_by("shard")["is_suspect"], np.uint8)
    is_candidate = np.unpackbits(bitmaps)[
        concat_ranges(8 * lengths_to_offsets(sizes)[:-1], probe_ends - probe_starts)
    ]
    candidate_idx = np.flatnonzero(np.repeat(is_candidate, run_ends - run_starts))
    starts = starts[candidate_idx]
    shards = addresses[candidate_idx] >> 32

    # Confirm duplicates within the block locally, and emit each digest only once for matching
    # against other blocks.
    digests = block.digests(starts)
    starts = starts + block.first
    group_ids = _factorize_digests(digests)
    is_local_duplicate = np.bincount(group_ids)[group_ids] > 1
    unique_idx = np.flatnonzero(np.diff(np.maximum.accumulate(group_ids), prepend=-1))
    pending_starts = np.where(is_local_duplicate, -1, starts).astype(np.int32)
    candidate_rows = block.to_shards(
        shards[unique_idx],
        digests=digests[unique_idx],
        starts=pending_starts[unique_idx],
    )
    confirmed_starts = np.sort(starts[is_local_duplicate]).astype(np.int32)
    confirmed_rows = block.to_shards(
        np.full(len(confirmed_starts), ~block.chunk), starts=confirmed_starts
    )
    return pa.concat_tables([candidate_rows, confirmed_rows], promote_options="default")


def _find_exact_duplicates(parts: pa.Table) -> pa.Table:
    """Return, for each chunk, the starts of the windows whose digest occurs more than once.

    A negative shard holds one chunk's locally confirmed duplicates, which are passed through.
    """
    if parts["shard"][0].as_py() < 0:
        return parts.select(["chunk", "starts"])
    group_ids = _factorize_digests(_unpack_arrays(parts["digests"], _DIGEST_DTYPE)[0])
    starts, sizes = _unpack_arrays(parts["starts"], np.int32)
    is_duplicate = (np.bincount(group_ids)[group_ids] > 1) & (starts >= 0)
    match_counts = np.diff(lengths_to_offsets(is_duplicate)[lengths_to_offsets(sizes)])
    matches = pa.table(
        {
            "chunk": parts["chunk"],
            "starts": _pack_arrays(starts[is_duplicate], match_counts),
        }
    )
    return matches.filter(match_counts > 0)


def _remove_chunk_repeats(chunk: _Chunk, matches: pa.Table) -> pa.Table:
    doc_starts = np.searchsorted(chunk.word_at, chunk.offsets)
    window_starts = np.sort(_unpack_arrays(matches["starts"], np.int32)[0])
    span_starts, span_ends = _merge_windows_into_spans(
        window_starts, chunk.width, doc_starts
    )
    doc_idx = np.searchsorted(doc_starts, span_starts, "right") - 1
    bounds = [span_starts - doc_starts[doc_idx], span_ends - doc_starts[doc_idx]]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.table(
        {
            "doc_id": chunk.rows["doc_id"],
            "n_words": np.diff(doc_starts),
            "n_removed": np.bincount(
                doc_idx, span_ends - span_starts, len(chunk.rows)
            ).astype(np.int64),
            "spans": build_list_array(
                spans, np.bincount(doc_idx, minlength=len(chunk.rows))
            ),
            "text": _remove_word_spans(chunk, doc_idx, span_starts, span_ends),
        }
    )


def _merge_windows_into_spans(
    starts: np.ndarray, width: int, doc_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the windows at the sorted `starts` into spans that never cross a document boundary."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = np.diff(starts) > width
    is_boundary[np.searchsorted(starts, doc_starts.astype(starts.dtype))] = True
    boundaries = np.flatnonzero(is_boundary)
    return starts[boundaries[:-1]], starts[boundaries[1:] - 1] + width


def _remove_word_spans(
    chunk: _Chunk, doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove each span from its first word up to the next retained word or the document's end."""
    data = chunk.data
    offsets = chunk.offsets
    word_offsets = chunk.word_at
    ranges = np.stack(
        [word_offsets[starts], np.minimum(word_offsets[ends], offsets[doc_idx + 1])],
        axis=1,
    )
    segment_lengths = np.diff(ranges.ravel(), prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_bytes = np.bincount(
        doc_idx, ranges[:, 1] - ranges[:, 0], len(chunk.rows)
    ).astype(np.int64)
    return build_binary_array(data[keep_mask], np.diff(offsets) - removed_bytes).cast(
        pa.string()
    )


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_space = np.append((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)), False)
    is_start = np.roll(is_space, 1)
    is_start[offsets] = True
    is_start &= ~is_space
    return np.flatnonzero(is_start).astype(np.int32)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _factorize_digests(digests: np.ndarray) -> np.ndarray:
    """Encode digests as integer ids, assigned in order of first occurrence."""
    arrow_type = pa.binary(_DIGEST_DTYPE.itemsize)
    buffers = [None, pa.py_buffer(digests.view(np.uint8))]
    return (
        pa.Array.from_buffers(arrow_type, len(digests), buffers)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _pack_arrays(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return build_binary_array(values.view(np.uint8), sizes * values.itemsize).cast(
        pa.binary()
    )


def _unpack_arrays(
    column: pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_string_buffers(column.combine_chunks())
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize
