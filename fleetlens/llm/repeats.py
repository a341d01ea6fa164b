"""Exact substring deduplication across documents using suffix arrays.

A corpus-wide suffix array does not fit on one machine, so suffixes are partitioned by anchor: a
substring of a suffix's prefix that depends only on that prefix. Suffixes with a long enough common
prefix share an anchor and land in the same small suffix array. An initial shuffle of anchor hashes
identifies anchors that occur in multiple documents, and only their suffixes are shuffled and
sorted. Content repeated within a text, such as a long run of one character, is shuffled only once.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import (
    build_binary_array,
    build_list_array,
    sliding_8byte_values,
    concat_ranges,
    get_string_buffers,
    find_run_bounds,
    splitmix64_mix,
    split_text_batches,
)
from fleetlens.llm.buckets import Records, hash_to_bucket
from fleetlens.llm.corpus import select_texts
from fleetlens.llm.postings import KeyLayout, Postings
from fleetlens.llm.suffix_arrays import longest_previous_factors, sort_suffixes

# Select anchors in blocks of 2**_BLOCK_BITS windows so the working set fits in the CPU cache.
_BLOCK_BITS = 15

# Process long texts in segments of this many windows to bound task memory.
_WINDOWS_PER_SEGMENT = 1 << 18

# Matches never cross a bucket's slices, so slices can be sorted in small batches.
_SLICES_PER_BUCKET = 256
_SUFFIXES_PER_BATCH = 100_000
_SEGMENTS_PER_BATCH = 2_000

_SPAN_COLUMNS = ("doc_id", "start", "end")


class _Runs(NamedTuple):
    """Runs of consecutive windows in a text that share an anchor, keyed by the anchor hash."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray

    def take(self, indices: np.ndarray) -> "_Runs":
        return self._make(column[indices] for column in self)

    def numbers(self) -> np.ndarray:
        """Return the index of each run within its text."""
        return concat_ranges(0, np.bincount(self.row))


class _Spans(NamedTuple):
    """Byte ranges in a shared buffer, each contained in its owner's region."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def take(self, indices: np.ndarray) -> "_Spans":
        return self._make(column[indices] for column in self)

    def merged(self) -> "_Spans":
        """Merge overlapping or adjacent spans per owner. Spans must be sorted by start."""
        running_max_end = np.maximum.accumulate(self.end)
        group_ids = np.cumsum(self.start > np.append(-1, running_max_end)[:-1])
        group_starts, group_stops = find_run_bounds(self.owner, group_ids)
        return self.take(group_starts)._replace(end=running_max_end[group_stops - 1])


def remove_repeats(docs: DataFrame, *, min_bytes: int = 50) -> DataFrame:
    """Remove substrings of at least `min_bytes` that also occur in a document with a smaller id.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. Matching uses
    the original input, so the first occurrence is always retained, as is content that only repeats
    within a single document.

    Returns one row per document, even if input rows are duplicated: `doc_id`, `n_bytes`, the
    maximal removed `spans` (`start`, `end`) and the `kept` bytes. A span boundary may split a
    multi-byte character. Null texts are treated as empty, and texts shorter than `min_bytes` are
    unchanged. Rows with a null id are dropped, other columns are ignored, and empty input produces
    an empty result.
    """
    if not 8 <= min_bytes < 1 << _BLOCK_BITS:
        raise ValueError(f"min_bytes must be at least 8 and below {1 << _BLOCK_BITS}")
    binary_texts = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    total_bytes = binary_texts.agg(F.sum(F.length("text"))).first()[0] or 0
    build_postings = partial(_build_anchor_postings, min_bytes)
    layout = KeyLayout.plan(
        binary_texts,
        build_postings,
        1.5 * total_bytes / _count_anchor_offsets(min_bytes),
    )
    shared_runs = layout.index(binary_texts, build_postings).relay(
        partial(_find_shared_runs, layout), ("doc_id", "run")
    )

    # Shuffle the texts once and reuse the partitioning for both joins.
    texts = (
        binary_texts.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    contexts = Records.of(
        texts.join(_group_by_document(shared_runs, "runs"), "doc_id"),
        partial(_extract_contexts, min_bytes, layout),
        (*_SPAN_COLUMNS, "slice"),
        layout.buckets,
    )
    covered_spans = contexts.relay(
        partial(_find_covered_spans, min_bytes, layout.buckets), _SPAN_COLUMNS
    )
    return texts.join(
        _group_by_document(covered_spans, "bounds"), "doc_id", "left"
    ).mapInArrow(
        partial(_remove_spans, min_bytes),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _route_to_document_buckets(
    buckets: int, doc_id: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build a table of records, each assigned to a bucket by the hash of its `doc_id`."""
    bucket = hash_to_bucket(splitmix64_mix(doc_id), buckets)
    return pa.table({"bucket": bucket, "doc_id": doc_id, **columns}).take(
        np.argsort(doc_id)
    )


def _group_by_document(records: Records, output_col: str) -> DataFrame:
    """Return one row per document, with its record values flattened into the array `output_col`."""
    _, *fields = records.fields

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.take(np.argsort(bucket["doc_id"].to_numpy()))
        starts, stops = find_run_bounds(bucket["doc_id"].to_numpy())
        values = np.stack(
            [bucket[field].to_numpy() for field in fields], axis=1, dtype=np.int32
        )
        lists = build_list_array(values.ravel(), (stops - starts) * len(fields))
        return pa.table({"doc_id": bucket["doc_id"].take(starts), output_col: lists})

    return records.reduce(
        aggregate_bucket, f"doc_id long, {output_col} array<int>"
    ).hint("merge")


def _count_anchor_offsets(window: int) -> int:
    """Count the possible anchor offsets in a window. Anchors are as long as the last one allows."""
    return max((window - 7) // 2, 1)


def _find_anchor_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> _Runs:
    """Group windows into runs by anchor, using mod-sampling (Groot Koerkamp and Pibiri, 2024).

    The anchor starts at the offset of the window's 8-byte minimizer, modulo the number of possible
    offsets. Anchors are long enough to rarely match by chance, yet each covers many windows.
    """
    num_offsets = _count_anchor_offsets(window)
    words = sliding_8byte_values(data)
    num_candidates = min(2 * num_offsets, window - 7)
    anchor_positions = np.zeros(len(data) + 1, np.int32)
    for start in range(0, len(data) - window + 1, 1 << _BLOCK_BITS):
        size = min(1 << _BLOCK_BITS, len(data) - window + 1 - start)
        positions = np.arange(size, dtype=np.int32)
        minimizers = _find_minimizer_positions(
            words[start : start + size + num_candidates - 1], num_candidates
        )
        anchor_positions[start : start + size] = (
            start + positions + (minimizers - positions) % num_offsets
        )
    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.append(True, anchor_positions[1:] != anchor_positions[:-1])
    is_boundary[offsets] = is_boundary[stops] = True
    boundaries = np.flatnonzero(is_boundary)
    first_runs = np.searchsorted(boundaries, offsets[:-1])
    run_counts = np.searchsorted(boundaries, stops) - first_runs
    runs = concat_ranges(first_runs, run_counts)
    rows = np.repeat(np.arange(len(run_counts)), run_counts)
    keys = _hash_substrings(
        words, anchor_positions[boundaries[runs]], window - num_offsets + 1
    )
    return _Runs(rows, boundaries[runs], boundaries[runs + 1] - boundaries[runs], keys)


def _find_minimizer_positions(words: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum hash in each window of `width` words, leftmost on ties."""
    position_mask = np.uint64((2 << _BLOCK_BITS) - 1)
    minima = (words * np.uint64(0x9E3779B97F4A7C15) & ~position_mask).view(np.int64)
    minima |= np.arange(len(words))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.astype(np.uint16).astype(np.int32)


def _hash_substrings(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = splitmix64_mix(words[starts + length - 8])
    for offset in range(0, length - 8, 8):
        hashes = splitmix64_mix(hashes ^ words[starts + offset])
    return hashes


def _iter_runs_by_segment(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[tuple[_Runs, np.ndarray]]:
    """Yield batches of runs, with the index of the first identical run in each run's segment.

    Segment boundaries are relative to the start of each text, so they are independent of batching.
    """
    segment_counts = np.diff(offsets) // _WINDOWS_PER_SEGMENT + 1
    rows = np.repeat(np.arange(len(segment_counts)), segment_counts)
    starts = offsets[rows] + _WINDOWS_PER_SEGMENT * concat_ranges(0, segment_counts)
    ends = np.minimum(starts + _WINDOWS_PER_SEGMENT + window - 1, offsets[rows + 1])
    for first, stop in zip(*find_run_bounds(starts // _WINDOWS_PER_SEGMENT)):
        bounds = np.append(starts[first:stop], ends[stop - 1])
        runs = _find_anchor_runs(
            data[bounds[0] : bounds[-1]], bounds - bounds[0], window
        )
        runs = runs._replace(row=rows[first + runs.row], start=runs.start + bounds[0])
        yield runs, _find_first_equal_runs(data, runs, window)


def _find_first_equal_runs(data: np.ndarray, runs: _Runs, window: int) -> np.ndarray:
    """Map each run to the index of the first identical run in the same text.

    Bytes are compared only for runs whose anchor occurs more than once in that text.
    """
    anchor_ids = (
        pa.array(runs.key + runs.row.view(np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    candidates = np.flatnonzero(np.bincount(anchor_ids)[anchor_ids] > 1)
    contents = _copy_segments(
        data, runs.start[candidates], runs.windows[candidates] + window - 1
    )
    dedup_keys = (
        runs.row[candidates] << 32 | contents.dictionary_encode().indices.to_numpy()
    )
    _, first_indices, group_ids = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    canonical_indices = np.arange(len(anchor_ids))
    canonical_indices[candidates] = candidates[first_indices][group_ids]
    return canonical_indices


def _find_distinct_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> _Runs:
    segments = _iter_runs_by_segment(data, offsets, window)
    parts = [
        runs.take(canonical_indices == np.arange(len(canonical_indices)))
        for runs, canonical_indices in segments
    ]
    return _Runs(*map(np.concatenate, zip(*parts)))


def _build_anchor_postings(window: int, batch: pa.RecordBatch) -> Postings:
    runs = _find_distinct_runs(*get_string_buffers(batch["text"]), window)
    return Postings(runs.key, batch["doc_id"].to_numpy()[runs.row], runs.numbers())


def _find_shared_runs(layout: KeyLayout, bucket: pa.Table) -> pa.Table:
    shared = layout.shared(bucket)
    return _route_to_document_buckets(layout.buckets, shared.doc_id, run=shared.tag)


def _extract_contexts(
    window: int, layout: KeyLayout, batch: pa.RecordBatch
) -> pa.Table:
    """Extract the bytes of each run with a shared anchor and route them to the anchor's bucket.

    Windows of a heavy (hot-key) anchor are routed individually by their full content hash. Among
    identical windows in a batch, only the earliest document's content is sent. The rest are known
    duplicates and are routed by document without content, so a frequent string cannot skew a bucket.
    """
    data, offsets = get_string_buffers(batch["text"])
    runs = _find_distinct_runs(data, offsets, window)
    shared_run_rows = batch["runs"].value_parent_indices().to_numpy()
    shared_run_keys = shared_run_rows << 32 | batch["runs"].flatten().to_numpy()
    is_shared = pc.is_in(
        runs.row << 32 | runs.numbers(), pa.array(shared_run_keys)
    ).to_numpy(False)
    is_heavy = layout.is_heavy(layout.shortened(runs.key))
    light_runs = runs.take(is_shared & ~is_heavy)
    heavy_runs = runs.take(is_heavy)
    doc_ids = batch["doc_id"].to_numpy()

    def build_records(
        spans: _Spans, keys: np.ndarray, with_content: bool = True
    ) -> pa.Table:
        lengths = (spans.end - spans.start) * with_content
        return pa.table(
            {
                "bucket": hash_to_bucket(keys, layout.buckets),
                "doc_id": doc_ids[spans.owner],
                "start": spans.start - offsets[spans.owner],
                "end": spans.end - offsets[spans.owner],
                "slice": keys.view(np.int64) % _SLICES_PER_BUCKET,
                "content": _copy_segments(data, spans.start, lengths),
            }
        )

    run_spans = _Spans(
        light_runs.row,
        light_runs.start,
        light_runs.start + light_runs.windows + window - 1,
    )
    starts = concat_ranges(heavy_runs.start, heavy_runs.windows)
    window_spans = _Spans(
        np.repeat(np.arange(len(heavy_runs.row)), heavy_runs.windows),
        starts,
        starts + window,
    )
    is_covered = _has_earlier_match(
        data, starts, doc_ids[heavy_runs.row][window_spans.owner], window
    )
    # Merge spans only within a run so they can be propagated to duplicates of that run.
    uncovered_spans, covered_spans = (
        spans._replace(owner=heavy_runs.row[spans.owner])
        for spans in (
            window_spans.take(~is_covered),
            window_spans.take(is_covered).merged(),
        )
    )
    return pa.concat_tables(
        [
            build_records(run_spans, light_runs.key),
            build_records(
                uncovered_spans,
                _hash_substrings(
                    sliding_8byte_values(data), uncovered_spans.start, window
                ),
            ),
            build_records(
                covered_spans,
                splitmix64_mix(doc_ids[covered_spans.owner]),
                with_content=False,
            ),
        ]
    )


def _copy_segments(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Copy possibly overlapping segments in chunks, as fixed-width rows trimmed to length."""
    max_length = lengths.max(initial=0)
    num_chunks = len(starts) // _SEGMENTS_PER_BATCH + 1
    rows = sliding_window_view(np.pad(data, (0, max_length)), max_length)
    chunks = zip(
        np.array_split(starts, num_chunks), np.array_split(lengths, num_chunks)
    )
    copies = [
        rows[chunk_starts][np.arange(max_length) < sizes[:, None]]
        for chunk_starts, sizes in chunks
    ]
    return build_binary_array(np.concatenate(copies), lengths)


def _find_covered_spans(window: int, buckets: int, contexts: pa.Table) -> pa.Table:
    """Find a bucket's spans that match an earlier document, using suffix arrays over its slices.

    Identical contexts are indexed only for their earliest document. Copies in later documents are
    marked as fully covered.
    """
    content = contexts["content"].combine_chunks()
    doc_ids, starts, ends, slices = (
        contexts[name].to_numpy() for name in (*_SPAN_COLUMNS, "slice")
    )
    window_counts = pc.binary_length(content).to_numpy() - window + 1
    content_ids = content.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(content_ids), doc_ids.max())
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    should_index = (window_counts > 0) & (doc_ids == min_doc_ids[content_ids])
    spans = [(doc_ids[~should_index], starts[~should_index], ends[~should_index])]
    num_chunks = int(window_counts[should_index].sum()) // _SUFFIXES_PER_BATCH + 1
    chunk_ids = np.where(should_index, slices * num_chunks // _SLICES_PER_BUCKET, -1)
    for chunk_id in range(num_chunks):
        indices = np.flatnonzero(chunk_ids == chunk_id)
        data, offsets = get_string_buffers(content.take(indices))
        suffixes = concat_ranges(offsets[:-1], window_counts[indices])
        rows = np.repeat(np.arange(len(indices)), window_counts[indices])
        is_covered = _has_earlier_match(data, suffixes, doc_ids[indices][rows], window)
        rows, span_starts, span_ends = (
            _Spans(rows, suffixes, suffixes + window).take(is_covered).merged()
        )
        shift = starts[indices[rows]] - offsets[rows]
        spans.append((doc_ids[indices[rows]], span_starts + shift, span_ends + shift))
    return _route_to_document_buckets(
        buckets, **dict(zip(_SPAN_COLUMNS, map(np.concatenate, zip(*spans))))
    )


def _has_earlier_match(
    data: np.ndarray, suffixes: np.ndarray, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Flag suffixes whose longest previous factor, in document order, is at least `window` bytes."""
    order, lcp = sort_suffixes(data, suffixes, window)
    factors = np.empty(len(order), np.int32)
    factors[order] = longest_previous_factors(doc_ids[order], lcp, window)
    return factors >= window


def _propagate_spans_to_duplicates(
    data: np.ndarray, offsets: np.ndarray, window: int, spans: _Spans
) -> _Spans:
    """Copy `spans`, which must be sorted, from each run's first occurrence to its duplicates."""
    parts = []
    for runs, canonical_indices in _iter_runs_by_segment(data, offsets, window):
        source_starts = runs.start[canonical_indices]
        lower, upper = np.searchsorted(
            spans.start, [source_starts, source_starts + runs.windows]
        )
        owners, starts, ends = spans.take(concat_ranges(lower, upper - lower))
        shifts = np.repeat(runs.start - source_starts, upper - lower)
        parts.append(_Spans(owners, starts + shifts, ends + shifts).merged())
    return _Spans(*map(np.concatenate, zip(*parts))).merged()


def _remove_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        data, offsets = get_string_buffers(batch["text"])
        rows = batch["bounds"].value_parent_indices().to_numpy()[::2]
        starts, ends = (
            batch["bounds"].flatten().to_numpy().reshape(-1, 2).T + offsets[rows]
        )
        covered_spans = _Spans(rows, starts, ends).take(np.argsort(starts))
        rows, starts, ends = _propagate_spans_to_duplicates(
            data, offsets, window, covered_spans
        )
        retained_lengths = np.diff(offsets) - np.bincount(
            rows, ends - starts, len(batch)
        ).astype(np.int64)
        lengths = np.diff(
            np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
        )
        retained_bytes = build_binary_array(
            data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)], retained_lengths
        )
        bounds = [starts - offsets[rows], ends - offsets[rows]]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": build_list_array(
                    spans, np.bincount(rows, minlength=len(batch))
                ),
                "kept": retained_bytes.cast(pa.binary()),
            }
        )
