"""Partition-based candidate generation for an exact Jaccard similarity join (Deng et al., 2015).

Shingles are hashed into segments, and a set's size band determines the number of segments. Each set
is indexed by its subset in every segment, and by each single-shingle deletion of that subset.
A level 1 probe finds sets that match the probing set exactly in a segment. A level 2 probe also
finds those that differ by one shingle. By the pigeonhole principle, every similar set is found if
the probe levels sum to more than the number of shingles by which similar sets can differ. The
segments to probe are chosen by cost.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    find_run_bounds,
    splitmix64_mix,
)
from fleetlens.llm.postings import KeyLayout, Postings
from fleetlens.llm.shingles import hash_shingle_sets

# A posting's tag stores its segment in the high bits and these two flags in the low bits.
_DELETION, _VISITING, _FLAG_BITS = 1, 2, 2

_HOT_KEY_COST = 1 << 20


@dataclass(frozen=True)
class Similarity:
    """Similarity criterion: a Jaccard index of at least `percent`% over `width`-word shingles."""

    width: int
    percent: int

    def __post_init__(self):
        if self.width < 1 or not 50 <= self.percent <= 100:
            raise ValueError("width must be positive, and percent between 50 and 100")

    def holds(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def segments(self, band: np.ndarray) -> np.ndarray:
        """Return a segment count that provides 1.5x the levels needed by any set probing `band`."""
        required_levels = band * (100 - self.percent) // self.percent + 1
        return 3 * required_levels // 4 + 1

    def spare_levels(self, sizes: np.ndarray, band: np.ndarray) -> np.ndarray:
        """Return how many levels a set can skip when probing `band` for equal or smaller sets."""
        combined_sizes = sizes + np.minimum(sizes, band)
        required_levels = (
            combined_sizes * (100 - self.percent) // (100 + self.percent) + 1
        )
        return 2 * self.segments(band) - required_levels


def size_band(sizes: np.ndarray) -> np.ndarray:
    """Round each set size up to a power of two to get its band.

    A set probes its own band, and also the band below ("visiting") if that can hold a similar set.
    """
    return np.int64(1) << np.frexp(np.maximum(sizes, 1) - 1)[1].astype(np.int64)


def build_candidate_lists(
    texts_df: DataFrame, sets_df: DataFrame, n_shingles: int, similarity: Similarity
) -> DataFrame:
    """Build the inverted lists shared by multiple documents, along with their probes.

    `sets_df` holds each document's `spare_levels` for its own band and the band below, and
    `n_shingles` is the total size of all sets. Returns `list_id`, `doc_id`, `is_probe` and the
    document's `popularity`, which grows with how widely its subsets are shared. For every similar
    pair, one document probes a list that contains the other.
    """
    extract = partial(_compute_signatures, similarity)
    layout = KeyLayout.plan(texts_df, extract, 1.5 * n_shingles)
    entries_df = layout.index(texts_df, extract).reduce(
        lambda bucket: _build_list_entries(layout, layout.shared(bucket)),
        "doc_id long, list_id long, visiting long, segment long, level long, cost long",
    )
    return _prune_costly_probes(
        entries_df.repartition("doc_id"), sets_df.select("doc_id", "spare_levels")
    )


def _compute_signatures(similarity: Similarity, batch: pa.RecordBatch) -> Postings:
    hashes, sizes = hash_shingle_sets(batch["text"], similarity.width)
    doc_ids = batch["doc_id"].to_numpy()
    bands = size_band(sizes)

    def build_postings(mask: np.ndarray, band: np.ndarray, flag: int) -> list[Postings]:
        shingles = hashes[np.repeat(mask, sizes)]
        size = sizes[mask]
        band = band[mask]
        n_segments = similarity.segments(band)
        # Segment ids are monotonic in the hash, so each subset is contiguous in the sorted set.
        shingle_segments = (shingles >> np.uint64(32)).view(np.int64) * np.repeat(
            n_segments, size
        ) >> 32
        subset_idx = (
            np.repeat(lengths_to_offsets(n_segments)[:-1], size) + shingle_segments
        )
        segment_ids = concat_ranges(0, n_segments)
        subset_doc_ids = np.repeat(doc_ids[mask], n_segments)
        # Subset hashes are additive, so deleting a shingle only requires subtracting its hash.
        subset_hashes = splitmix64_mix(np.repeat(band, n_segments) << 32 | segment_ids)
        np.add.at(subset_hashes, subset_idx, shingles)
        tags = segment_ids << _FLAG_BITS | flag
        deletions = Postings(
            subset_hashes[subset_idx] - shingles,
            subset_doc_ids[subset_idx],
            tags[subset_idx] | _DELETION,
        )
        return [Postings(subset_hashes, subset_doc_ids, tags), deletions]

    probes_lower_band = (sizes > 1) & (sizes * similarity.percent <= 100 * (bands // 2))
    parts = build_postings(sizes > 0, bands, 0) + build_postings(
        probes_lower_band, bands // 2, _VISITING
    )
    return Postings(*map(np.concatenate, zip(*parts)))


def _build_list_entries(layout: KeyLayout, postings: Postings) -> pa.Table:
    """Build the member entries (level 0) and possible probes for each key, with their costs.

    Each key has two inverted lists: one for sets with a matching subset, and one for sets that
    match after a deletion. A subset probes the first at level 1 and the second at level 2. A
    deletion probes the first at level 2. A probe's cost is the number of other members in the list.
    """
    starts, stops = find_run_bounds(postings.key)
    is_deletion, is_visiting = (
        postings.tag & flag > 0 for flag in (_DELETION, _VISITING)
    )
    is_hot_key = layout.is_heavy(postings.key)

    def count_others(mask: np.ndarray, hot_key_cost: int = 1) -> np.ndarray:
        totals = np.repeat(
            np.add.reduceat(mask, starts, dtype=np.int64), stops - starts
        )
        return np.where(
            is_hot_key, (totals - mask) * layout.buckets + hot_key_cost, totals - mask
        )

    def build_entries(
        mask: np.ndarray, is_deletion_list: bool, level: int, cost: np.ndarray
    ) -> pa.Table:
        indices = np.flatnonzero(mask & (cost > 0))
        return pa.table(
            {
                "doc_id": postings.doc_id[indices],
                "list_id": postings.key[indices] * 2 + is_deletion_list,
                "visiting": is_visiting[indices].astype(np.int64),
                "segment": postings.tag[indices] >> _FLAG_BITS,
                "level": np.full(len(indices), level),
                "cost": cost[indices],
            }
        )

    is_subset_member = ~is_deletion & ~is_visiting
    is_deletion_member = is_deletion & ~is_visiting
    return pa.concat_tables(
        [
            build_entries(
                is_subset_member, False, 0, count_others(np.ones_like(is_subset_member))
            ),
            build_entries(is_deletion_member, True, 0, count_others(~is_deletion)),
            build_entries(
                ~is_deletion, False, 1, count_others(is_subset_member, _HOT_KEY_COST)
            ),
            build_entries(~is_deletion, True, 2, count_others(is_deletion_member)),
            build_entries(is_deletion, False, 2, count_others(is_subset_member)),
        ]
    )


def _prune_costly_probes(entries_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Drop each set's `spare_levels` most expensive probe levels, keeping all member entries.

    A level's cost includes the candidates of the level below, so a segment's level 2 is pruned
    before its level 1. Levels with no entry have no candidates and are probed at no cost.
    """
    level, cost = F.col("level"), F.col("cost")
    lists_by_level = [
        F.collect_list(F.when(level == i, F.col("list_id"))) for i in range(3)
    ]
    segments_df = entries_df.groupBy("doc_id", "visiting", "segment").agg(
        F.sum(F.when(level == 1, cost).otherwise(0)).alias("first_cost"),
        F.sum(F.when(level > 0, cost).otherwise(0)).alias("full_cost"),
        F.array(*lists_by_level).alias("lists"),
    )
    level_cost = F.array(F.lit(-1), "first_cost", "full_cost")[level]
    probe_window = Window.partitionBy("doc_id", "visiting")
    rank = F.row_number().over(
        probe_window.orderBy(level_cost.desc(), level.desc(), "segment")
    )
    return (
        segments_df.join(sets_df.hint("merge"), "doc_id")
        .withColumn(
            "popularity", F.sum("first_cost").over(Window.partitionBy("doc_id"))
        )
        .select("*", F.posexplode("lists").alias("level", "list_ids"))
        .withColumn("rank", rank)
        .filter(
            (level == 0) | (F.col("rank") > F.col("spare_levels")[F.col("visiting")])
        )
        .selectExpr(
            "explode(list_ids) AS list_id",
            "doc_id",
            "level > 0 AS is_probe",
            "popularity",
        )
    )
