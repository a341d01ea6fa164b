"""Word shingle sets, hashed for candidate generation and dictionary-encoded for exact comparison.

Words are split on ASCII whitespace and compared ignoring ASCII case. A text with fewer words than
the shingle width yields one shingle containing all its words, and a text without words yields none.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlens.llm.batches import (
    sliding_8byte_values,
    lengths_to_offsets,
    concat_ranges,
    get_string_buffers,
    splitmix64_mix,
    split_words,
)

_MATRIX_CELLS = 4_000_000


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in a flat array, plus set sizes."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    hashes, sizes = _build_shingles(
        hash_words(words), word_counts, width, lambda acc, x: splitmix64_mix(acc) ^ x
    )
    return _to_sorted_sets(hashes, sizes)


def compute_intersection_sizes(
    texts: pa.Array, width: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return exact pairwise intersection sizes of the `left` and `right` texts, and all set sizes."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    shingles, sizes = _to_sorted_sets(
        *_build_shingles(
            _dictionary_encode(words), word_counts, width, _dictionary_encode_pairs
        )
    )
    rows = np.repeat(np.arange(len(sizes)), sizes)
    is_shared = np.bincount(shingles, minlength=1) > 1
    rows = rows[is_shared[shingles]]
    columns = is_shared.cumsum()[shingles[is_shared[shingles]]] - 1
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    block_size = _MATRIX_CELLS // len(sizes) + 1
    for start in range(0, num_shared := int(is_shared.sum()), block_size):
        in_block = (columns >= start) & (columns < start + block_size)
        incidence = np.zeros(
            (len(sizes), min(block_size, num_shared - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection_sizes, sizes


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64) + 1


def _dictionary_encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _dictionary_encode(pa.array(first << 32 | second))


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word by summing the position-dependent hashes of its 8-byte chunks."""
    data, offsets = get_string_buffers(words)
    chunk_counts = (np.diff(offsets) + 7) // 8
    starts = np.repeat(offsets[:-1], chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    remaining = np.repeat(offsets[1:], chunk_counts) - starts
    chunk_values = sliding_8byte_values(data)[starts] << (
        64 - 8 * np.minimum(remaining, 8)
    ).view(np.uint64)
    hashes = splitmix64_mix(splitmix64_mix(chunk_values) + remaining.view(np.uint64))
    return np.add.reduceat(hashes, lengths_to_offsets(chunk_counts)[:-1])


def _build_shingles(
    words: np.ndarray,
    word_counts: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each sliding window of word values with `combine`, zero-padding short texts."""
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    words = np.insert(words, np.repeat(lengths_to_offsets(word_counts)[1:], padding), 0)
    word_counts = word_counts + padding
    shingles = words
    for step in range(1, width):
        shingles = combine(shingles[:-1], words[step:])
    sizes = np.maximum(word_counts - width + 1, 0)
    return shingles[concat_ranges(lengths_to_offsets(word_counts)[:-1], sizes)], sizes


def _to_sorted_sets(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(sizes)
    for group in np.split(values, offsets[1:-1]):
        group.sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], np.diff(lengths_to_offsets(is_first[:-1])[offsets])
