"""Array helpers for processing Arrow batches in Spark tasks."""

import gc
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BATCH_BYTES = 3 * 1024 * 1024
_MAX_CACHE_CHUNKS = 1000


def split_text_batches(
    batches: Iterable[pa.RecordBatch], text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into at most a few megabytes of text plus one row each."""
    for batch in batches:
        sizes = pc.binary_length(batch[text_col]).to_numpy()
        for start, stop in zip(
            *find_run_bounds(lengths_to_offsets(sizes)[:-1] // _BATCH_BYTES)
        ):
            yield batch.slice(start, stop - start)
            # Arrow's allocator would otherwise retain the memory freed while processing this batch.
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item when concatenated, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def find_run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of runs of consecutive rows equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets into that buffer."""
    _, offsets, data = (strings := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray | bytes, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` into values of the given lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def sliding_8byte_values(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Read the 8-byte window at each offset as one number, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finalizer."""
    values = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and each text's word count."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    empty_word_rows = (
        np.searchsorted(
            word_lists.offsets.to_numpy(), np.flatnonzero(~is_word), "right"
        )
        - 1
    )
    counts = word_lists.value_lengths().to_numpy() - np.bincount(
        empty_word_rows, minlength=len(texts)
    )
    return (words.filter(is_word) if len(empty_word_rows) else words), counts


class WordCache:
    """Bounded cache for the results of an expensive per-word function.

    Eviction keeps the oldest entries, since frequent words tend to appear early.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity: int = 1_500_000
    ):
        self._compute, self._capacity = compute, capacity
        self._table = pa.table(
            {"word": pa.array([], pa.string()), "value": compute([])}
        )

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.string())
        dictionary_indices = pc.index_in(self._table["word"], value_set=distinct_words)
        cached = self._table["value"].filter(dictionary_indices.is_valid())
        value_indices = np.full(len(distinct_words), -1)
        value_indices[dictionary_indices.drop_null().to_numpy()] = np.arange(
            len(cached)
        )
        cache_misses = distinct_words.filter(value_indices < 0)
        value_indices[value_indices < 0] = len(cached) + np.arange(len(cache_misses))
        computed = self._compute(cache_misses.to_numpy(zero_copy_only=False).tolist())
        self._remember(pa.table([cache_misses, computed], self._table.schema))
        return pa.concat_arrays([*cached.chunks, computed]).take(
            value_indices[encoded.indices.to_numpy()]
        )

    def _remember(self, entries: pa.Table) -> None:
        """Append entries as a chunk. Reallocating the array each time would fragment the heap."""
        table = pa.concat_tables([self._table, entries])
        if len(table) > self._capacity:
            table = table.slice(0, self._capacity * 3 // 4)
        self._table = (
            table.combine_chunks()
            if table["word"].num_chunks > _MAX_CACHE_CHUNKS
            else table
        )


def cache_per_worker(
    spark: SparkSession, data: Any, factory: Callable
) -> Callable[[], Any]:
    """Return a getter for use in tasks that lazily computes `factory(data)` once per worker process.

    Workers retain broadcast values between tasks, so the result is cached in the broadcast value.
    """
    broadcast_state = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Any:
        state = broadcast_state.value
        if "built" not in state:
            # Reference cycles may still hold objects built by an earlier job in this process.
            gc.collect()
            state["built"] = factory(state["data"])
        return state["built"]

    return get_or_build
