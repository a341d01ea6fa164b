"""A sharded count-min sketch for data that is too large to count on one machine.

The sketch is blocked: a hash selects a shard, a block within it, and one counter in each row of the
block. The block and counter positions are packed into a 32-bit probe. A partition's sketch is very
sparse in every shard, so it is shuffled as (probe, count) pairs and then merged per shard.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

_ROWS = 3
_COLUMN_BITS = 4
_POSITION_BITS = _ROWS * _COLUMN_BITS

# With this many distinct items per block, about 2% are falsely reported as duplicates.
_ITEMS_PER_BLOCK = 4


@dataclass(frozen=True)
class CountMin:
    """The dimensions of a sketch. Counts are never underestimated, regardless of dimensions."""

    shards: int
    blocks: int

    @classmethod
    def sized_for(cls, num_items: int, num_shards: int) -> Self:
        num_blocks = math.ceil(num_items / num_shards / _ITEMS_PER_BLOCK)
        return cls(num_shards, min(max(num_blocks, 1), 1 << 32 - _POSITION_BITS))

    def addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to an address: shard in the high 32 bits, probe in the low 32."""
        shard_ids = (hashes >> 32) * self.shards >> 32
        probes = (hashes & 0xFFFFFFFF) * (self.blocks << _POSITION_BITS) >> 32
        return shard_ids << 32 | probes

    def merged_estimates(self, probes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Merge the per-partition sketches of one shard and estimate the count of each probe."""
        block_starts = probes >> _POSITION_BITS << _COLUMN_BITS
        counts = counts.astype(np.uint32)
        estimates = np.full(len(probes), np.iinfo(np.uint32).max, np.uint32)
        for row in range(_ROWS):
            cells = block_starts + (probes >> row * _COLUMN_BITS) % (1 << _COLUMN_BITS)
            counters = np.zeros(self.blocks << _COLUMN_BITS, np.uint32)
            np.add.at(counters, cells, counts)
            np.minimum(estimates, counters[cells], out=estimates)
        return estimates
