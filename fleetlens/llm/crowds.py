"""Split skewed tiles of the Jaccard join using prefix filtering.

Pages built from one template match in most segments, so they all become candidate pairs even if
none are similar. With every set's shingles sorted in the same order, rarest first, two sets can
overlap only from their first common shingle onwards. A pair can therefore be similar only if that
shingle is in the prefix of both (the positional filter of Xiao et al., 2008). This holds for any
ordering, so estimating shingle frequencies from a sample of the tile never loses a similar pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import build_list_array, concat_ranges
from fleetlens.llm.pigeonhole import Similarity
from fleetlens.llm.shingles import hash_shingle_sets
from fleetlens.operators.joins import Lookup
from fleetlens.sources.workspace import materialize

# A tile's sample is replicated to each of its partitions, which are about this many times larger.
_PARTITION_TO_SAMPLE_RATIO = 8

_PREFIX_SCHEMA = "tile long, doc_id long, sides array<boolean>, size long, rarity double, early array<long>"


def split_skewed_tiles(skewed_docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Reassign documents to smaller tiles, keeping every similar probe/index pair together.

    `skewed_docs` has one row per `tile` and `doc_id`, with the `text`, the join `sides` it appears
    on, and the tile's partition count (`parts`) and `first_id`.
    """
    prefixes = materialize(_compute_prefixes(skewed_docs, similarity))
    percent = similarity.percent
    is_probe = F.col("is_probe")
    # The size of the largest set that can be similar if this is the first common shingle.
    max_match_size = F.expr(f"(size - place) * {100 + percent} DIV {percent} - size")
    entries = prefixes.select(
        "*", F.posexplode("early").alias("place", "shingle")
    ).withColumns({"key": F.xxhash64("tile", "shingle"), "reach": max_match_size})
    shared_keys = Lookup.computed(
        entries.groupBy("key").count().filter("count > 1").select("key")
    )

    # The smaller set of a similar pair has `reach >= size`. Probe entries that satisfy this are
    # compared with all index entries (list 0), the rest only with those that satisfy it (list 1).
    can_be_smaller = F.col("reach") >= F.col("size")
    probe_lists = F.array(F.when(can_be_smaller, 0).otherwise(1))
    index_lists = F.when(can_be_smaller, F.lit([0, 1])).otherwise(F.lit([0]))
    postings = materialize(
        shared_keys.join(entries.drop("early"), ["key"], "left_semi")
        .withColumn("is_probe", F.explode("sides"))
        .withColumn(
            "list", F.explode(F.when(is_probe, probe_lists).otherwise(index_lists))
        )
        .select("tile", "key", "list", "doc_id", "is_probe", "size", "reach", "rarity")
    )

    def size_bounds(side_filter: Column) -> Column:
        size, match_size = (
            F.when(side_filter, F.col(name)) for name in ("size", "reach")
        )
        return F.struct(F.min(size).alias("size"), F.max(match_size).alias("reach"))

    # Lists with the same pivot (lowest-rarity document) overlap heavily, so they share a tile.
    list_stats = postings.groupBy("key", "list").agg(
        size_bounds(is_probe).alias("probers"),
        size_bounds(~is_probe).alias("members"),
        F.min_by("doc_id", F.struct("rarity", "doc_id")).alias("pivot"),
    )
    list_stats = list_stats.filter(
        "probers.size <= members.reach AND members.size <= probers.reach"
    )
    other_side = F.when(is_probe, F.col("members")).otherwise(F.col("probers"))
    return (
        Lookup.computed(list_stats)
        .join(postings, ["key", "list"])
        .filter(
            (other_side["size"] <= F.col("reach"))
            & (F.col("size") <= other_side["reach"])
        )
        .select(F.xxhash64("tile", "list", "pivot").alias("tile"), "doc_id", "is_probe")
    )


def _compute_prefixes(skewed_docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each shingle set's `size` and prefix (`early`), which any similar set overlaps."""
    num_parts = F.col("parts")
    bucket = F.pmod(F.xxhash64("doc_id"), num_parts * _PARTITION_TO_SAMPLE_RATIO)
    partitioned = skewed_docs.withColumns(
        {"part": bucket % num_parts, "is_ruler": F.lit(False)}
    )
    sample = skewed_docs.filter((bucket == 0) | (F.col("doc_id") == F.col("first_id")))
    sample = sample.withColumn("part", F.explode(F.sequence(F.lit(0), num_parts - 1)))
    return (
        partitioned.union(sample.withColumn("is_ruler", F.lit(True)))
        .select("tile", "part", "doc_id", "sides", "is_ruler", "text")
        .groupBy("tile", "part")
        .applyInArrow(
            lambda part: _order_shingles_by_rarity(part, similarity), _PREFIX_SCHEMA
        )
    )


def _order_shingles_by_rarity(partition: pa.Table, similarity: Similarity) -> pa.Table:
    is_sample = partition["is_ruler"].to_numpy()
    sample = partition.filter(is_sample)
    docs = partition.filter(~is_sample)
    sample_hashes = np.sort(
        hash_shingle_sets(sample["text"].combine_chunks(), similarity.width)[0]
    )
    hashes, sizes = hash_shingle_sets(docs["text"].combine_chunks(), similarity.width)
    freqs = np.searchsorted(sample_hashes, hashes, "right") - np.searchsorted(
        sample_hashes, hashes
    )
    doc_idx = np.repeat(np.arange(len(sizes)), sizes)
    # Each set is already sorted by hash, so the stable sort breaks frequency ties by hash.
    hashes = hashes[np.lexsort([freqs, doc_idx])].view(np.int64)
    n_prefix = sizes * (100 - similarity.percent) // 100 + 1
    columns = {
        "sides": docs["sides"].cast(pa.list_(pa.bool_())),
        "size": sizes,
        "rarity": np.bincount(doc_idx, len(sample) - freqs, len(sizes)) / sizes,
        "early": build_list_array(
            hashes[concat_ranges(0, sizes) < n_prefix[doc_idx]], n_prefix
        ),
    }
    return pa.table({name: docs[name] for name in ("tile", "doc_id")} | columns)
