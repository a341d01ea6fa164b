"""Suffix sorting and longest previous factor computation within a single task."""

import numpy as np

from fleetlens.llm.batches import sliding_8byte_values

# Thresholds for counting leading zero bytes: a 64-bit value below entry n has at least 8 - n.
_BYTE_STEPS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array for the suffixes at `starts`.

    Each suffix must be at least `depth` bytes long. Only the first `depth` bytes are compared,
    eight at a time until ties are resolved. The suffix array holds indices into `starts`, and
    `lcp[rank]` is the common prefix length of a suffix and its predecessor in sorted order.
    """
    words = sliding_8byte_values(data, ">u8")
    order = np.arange(len(starts))
    lcp = np.full(len(starts), depth, np.int32)
    lcp[:1] = 0
    for offset in range(0, depth, 8):
        matches_prev = lcp == depth
        tied = np.flatnonzero(matches_prev | np.roll(matches_prev, -1))
        unused_bits = np.uint64(8 * max(offset + 8 - depth, 0))
        keys = (
            words[starts[order[tied]] + offset].astype(np.uint64)
            >> unused_bits
            << unused_bits
        )
        # Only sort the groups of tied suffixes whose keys differ at this offset.
        groups = np.cumsum(~matches_prev[tied])
        needs_sort = np.zeros(len(tied) + 1, bool)
        needs_sort[groups[matches_prev[tied] & (keys != np.roll(keys, 1))]] = True
        tied, keys, groups = (
            column[needs_sort[groups]] for column in (tied, keys, groups)
        )
        key_order = np.argsort(keys)
        sorted_idx = key_order[
            np.sort(groups[key_order] << 32 | np.arange(len(keys))) & 0xFFFFFFFF
        ]
        order[tied], keys = order[tied[sorted_idx]], keys[sorted_idx]
        mismatch_idx = np.flatnonzero(matches_prev[tied] & (keys != np.roll(keys, 1)))
        diff_bits = keys[mismatch_idx] ^ keys[mismatch_idx - 1]
        lcp[tied[mismatch_idx]] = (
            offset + 8 - np.searchsorted(_BYTE_STEPS, diff_bits, "right")
        )
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest match at an earlier position, in suffix order.

    The best match is the nearest suffix with a smaller position on either side in suffix order, and
    its length is the minimum LCP between the two. Lengths below `min_length` are reported as 0.
    """
    left_lengths = _match_with_previous_smaller(positions, lcp, min_length)
    right_lengths = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), min_length
    )
    return np.maximum(left_lengths, right_lengths[::-1])


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the minimum LCP back to each previous smaller position, using pointer jumping."""
    previous = np.arange(-1, len(lcp) - 1)
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[previous[active]] >= positions[active]]):
        skipped = previous[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        previous[active] = previous[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)
