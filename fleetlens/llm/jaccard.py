"""Exact Jaccard similarity self-join of documents on their word shingles.

Exact duplicates are excluded first, and `pigeonhole` builds inverted lists for the rest. A list is
never expanded into pairs. Each document is compared with a centre, the most popular document in its
lists, which alone connects most of a near-duplicate cluster. Lists that still contain documents not
known to be connected are then verified in tiles of bounded size, after `crowds` has split the
skewed tiles in which many texts overlap without reaching the similarity threshold.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import build_list_array, split_text_batches
from fleetlens.llm.components import connected_components, label_local_components
from fleetlens.llm.corpus import wrap_documents, select_texts, unwrap_documents
from fleetlens.llm.crowds import split_skewed_tiles
from fleetlens.llm.pigeonhole import Similarity, build_candidate_lists, size_band
from fleetlens.llm.shingles import hash_shingle_sets, compute_intersection_sizes
from fleetlens.operators.joins import Lookup
from fleetlens.settings import Setting
from fleetlens.sources.workspace import materialize

# Approximate bytes of text on each side of a tile. Each text adds a fixed overhead of 2,000 bytes,
# which also bounds the number of texts.
TILE_BYTES = Setting("spark.fleetlens.llm.tileBytes", 1_000_000)
_BYTES_PER_TEXT = 2_000

# A tile is repartitioned if each of its texts would be replicated more than this many times.
_MAX_COPIES = 2

_PAIR_SCHEMA = "doc_id long, other_id long, jaccard double"


def cluster_near_duplicates(
    docs: DataFrame, *, width: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Two documents are similar if their sets of `width`-word shingles share at least `percent` of
    their union. Returns one row per distinct document: `doc_id`, `n_shingles` and `component_id`,
    the smallest id in its cluster. Texts that are null or have no words match nothing, not even
    each other, and long texts are not truncated. Rows without an id are dropped, other columns are
    ignored, and empty input yields an empty result.
    """
    join = _SimilarityJoin.prepare(docs, Similarity(width, percent))
    assignments = join.centres.filter("doc_id != centre").selectExpr(
        "centre AS tile", "stack(2, doc_id, true, centre, false) AS (doc_id, is_probe)"
    )
    centre_edges = Lookup.computed(
        join.verify(assignments, _all_pairs).select("doc_id", "other_id")
    )
    is_connected = F.col("other_id").isNotNull() | (F.col("doc_id") == F.col("centre"))
    groups = centre_edges.join_balanced(join.centres, ["doc_id"], "left")
    other_edges = join.verify(join.open_meetings(groups, is_connected), _spanning_pairs)
    components = connected_components(
        centre_edges.rows.union(other_edges.select("doc_id", "other_id"))
    )
    members = join.members.withColumnRenamed("representative_id", "node")
    return components.join(members, ["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame, *, width: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and each document's representative.

    Pairs link representatives and have `doc_id`, the smaller `other_id` and their `jaccard`. The
    second DataFrame maps each `doc_id` to `representative_id`, the smallest id with the same text.
    The number of pairs is quadratic in cluster size, which `cluster_near_duplicates` avoids.
    """
    join = _SimilarityJoin.prepare(docs, Similarity(width, percent))
    pairs = join.verify(join.open_meetings(join.centres, F.lit(False)), _all_pairs)
    id_cols = ("doc_id", "other_id")
    ordered = pairs.select(F.greatest(*id_cols), F.least(*id_cols), "jaccard").toDF(
        *pairs.columns
    )
    return ordered.distinct(), join.members.select("doc_id", "representative_id")


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_near_duplicates` cluster, unchanged."""
    clusters = cluster_near_duplicates(docs, **options)
    duplicate_ids = Lookup.computed(
        clusters.filter("doc_id != component_id").select("doc_id")
    )
    deduped = duplicate_ids.join_balanced(wrap_documents(docs), ["doc_id"], "left_anti")
    # Shuffle the texts only if some id actually occurs more than once.
    has_unique_ids = (
        select_texts(docs).groupBy("doc_id").count().filter("count > 1").isEmpty()
    )
    return unwrap_documents(
        deduped if has_unique_ids else deduped.dropDuplicates(["doc_id"])
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """Join state: all documents (`members`), probed list `entries`, and their centres and texts."""

    similarity: Similarity
    members: DataFrame
    entries: DataFrame
    centres: DataFrame
    texts: DataFrame

    @classmethod
    def prepare(cls, docs: DataFrame, similarity: Similarity) -> Self:
        texts = select_texts(docs)
        set_stats = materialize(_compute_set_stats(texts, similarity))
        duplicate_digests = Lookup.computed(
            set_stats.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        members = duplicate_digests.join(set_stats, ["digest"], "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("first_id", "doc_id").alias("representative_id"),
        )
        duplicates = Lookup.computed(
            members.filter("doc_id != representative_id").select("doc_id")
        )
        unique_texts = duplicates.join_balanced(texts, ["doc_id"], "left_anti")
        n_shingles = set_stats.agg(F.sum("n_shingles")).first()[0] or 0
        lists = materialize(
            build_candidate_lists(unique_texts, set_stats, n_shingles, similarity)
        )

        probed_lists = Lookup.computed(_deduplicate_probed_lists(lists))
        entries = materialize(probed_lists.join(lists, ["list_id"]).drop("popularity"))
        best_pivot = F.max_by("pivot", F.struct("rank", -F.col("pivot"))).alias(
            "centre"
        )
        centres = Lookup.computed(entries.groupBy("doc_id").agg(best_pivot))
        candidates = centres.join_balanced(texts, ["doc_id"], "left_semi")
        candidates = candidates.withColumn(
            "weight", F.octet_length("text") + _BYTES_PER_TEXT
        )
        return cls(similarity, members, entries, centres.rows, materialize(candidates))

    def open_meetings(self, groups: DataFrame, is_connected: Column) -> DataFrame:
        """Assign each list's probe and index entries to tiles, keyed by pair of groups.

        Documents are grouped by centre and by whether they are already connected to it.
        A connected group does not need to be compared with itself.
        """
        group = F.struct("centre", is_connected.alias("is_settled")).alias("group")
        entries = Lookup.computed(groups.select("doc_id", group)).join(
            self.entries, ["doc_id"]
        )
        other_side = entries.select("list_id", ~F.col("is_probe"), "group").distinct()
        other_side = Lookup.computed(other_side.toDF("list_id", "is_probe", "other"))
        pairs = other_side.join(entries, ["list_id", "is_probe"], like=self.entries)
        tile = F.expr("if(is_probe, array(group, other), array(other, group))")
        needs_check = (F.col("group") != F.col("other")) | ~F.col("group.is_settled")
        assignments = pairs.filter(needs_check).select(
            F.xxhash64(tile).alias("tile"), "doc_id", "is_probe"
        )
        return self._without_crowds(assignments)

    def _without_crowds(self, assignments: DataFrame) -> DataFrame:
        """Split skewed tiles, which are large on both sides and would need quadratic work."""
        weighted, tiles = self._measured(assignments)
        skewed_tiles = tiles.view(
            lambda df: df.filter(F.least("rows", "columns") > _MAX_COPIES)
        )
        if skewed_tiles.rows.isEmpty():
            return weighted.select(*assignments.columns)
        skewed_docs = (
            skewed_tiles.join(weighted, ["tile"])
            .groupBy(
                "tile",
                "doc_id",
                "first_id",
                F.greatest("rows", "columns").alias("parts"),
            )
            .agg(F.collect_set("is_probe").alias("sides"))
            .join(self.texts.select("doc_id", "text").hint("merge"), "doc_id")
        )
        non_skewed = skewed_tiles.join(weighted, ["tile"], "left_anti").select(
            *assignments.columns
        )
        return non_skewed.union(split_skewed_tiles(skewed_docs, self.similarity))

    def _measured(self, assignments: DataFrame) -> tuple[DataFrame, Lookup]:
        """Return distinct assignments, and per-side partition counts for tiles that have a pair."""
        max_bytes = TILE_BYTES.of(assignments.sparkSession)
        weighted = assignments.distinct().join(
            self.texts.select("doc_id", "weight"), "doc_id"
        )
        weighted = materialize(weighted)
        partition_counts = {
            name: F.ceil(F.sum(F.when(side, F.col("weight"))) / max_bytes).alias(name)
            for name, side in (
                ("rows", F.col("is_probe")),
                ("columns", ~F.col("is_probe")),
            )
        }
        id_bounds = F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
        tiles = weighted.groupBy("tile").agg(*partition_counts.values(), *id_bounds)
        return weighted, Lookup.computed(
            tiles.filter("first_id < last_id AND rows * columns > 0")
        )

    def verify(
        self, assignments: DataFrame, select_pairs: Callable[..., pa.Table]
    ) -> DataFrame:
        """Compare each tile's probe side with its index side, partitioning any oversized side."""
        weighted, tiles = self._measured(assignments)

        def explode_partition_ids(is_own_side: Column, count_col: str) -> Column:
            own_partition = F.array(F.pmod(F.xxhash64("doc_id"), count_col))
            all_partitions = F.sequence(F.lit(0), F.col(count_col) - 1)
            return F.explode(
                F.when(is_own_side, own_partition).otherwise(all_partitions)
            )

        return (
            tiles.join(weighted, ["tile"])
            .join(self.texts.select("doc_id", "text").hint("merge"), "doc_id")
            .withColumn("row", explode_partition_ids(F.col("is_probe"), "rows"))
            .withColumn("column", explode_partition_ids(~F.col("is_probe"), "columns"))
            .select(
                F.xxhash64("tile", "row", "column").alias("cell"),
                "doc_id",
                "is_probe",
                "text",
            )
            .groupBy("cell")
            .applyInArrow(_make_comparator(self.similarity, select_pairs), _PAIR_SCHEMA)
        )


def _compute_set_stats(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            _, sizes = hash_shingle_sets(batch["text"], similarity.width)
            levels = [
                similarity.spare_levels(sizes, size_band(sizes) >> shift)
                for shift in (0, 1)
            ]
            levels = build_list_array(
                np.stack(levels, axis=1).ravel(), np.full(len(sizes), 2)
            )
            columns = [batch["doc_id"], batch["digest"], sizes, levels]
            yield pa.record_batch(
                columns, ["doc_id", "digest", "n_shingles", "spare_levels"]
            )

    schema = "doc_id long, digest binary, n_shingles long, spare_levels array<long>"
    hashed_texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    return hashed_texts.mapInArrow(compute_batch_stats, schema).dropDuplicates(
        ["doc_id"]
    )


def _deduplicate_probed_lists(lists: DataFrame) -> DataFrame:
    """Return the probed lists, each with its most popular document as `pivot` and its `rank`.

    Near duplicates share one list per segment, so lists with identical entries are deduplicated.
    """
    list_stats = lists.groupBy("list_id").agg(
        F.max_by("doc_id", F.struct("popularity", -F.col("doc_id"))).alias("pivot"),
        F.max("popularity").alias("rank"),
        F.max("is_probe").alias("is_probed"),
        F.sum(F.xxhash64("doc_id", "is_probe").cast("decimal(28)")).alias(
            "fingerprint"
        ),
    )
    by_fingerprint = list_stats.filter("is_probed").groupBy(
        "pivot", "rank", "fingerprint"
    )
    return by_fingerprint.agg(F.min("list_id").alias("list_id"))


def _make_comparator(
    similarity: Similarity, select_pairs: Callable[..., pa.Table]
) -> Callable[[pa.Table], pa.Table]:
    def compare(cell: pa.Table) -> pa.Table:
        doc_ids, first_rows, doc_idx = np.unique(cell["doc_id"].to_numpy(), True, True)
        is_probe = cell["is_probe"].to_numpy()
        left = np.unique(doc_idx[is_probe])
        right = np.unique(doc_idx[~is_probe])
        texts = cell["text"].take(first_rows).combine_chunks()
        overlap, sizes = compute_intersection_sizes(
            texts, similarity.width, left, right
        )
        is_similar = similarity.holds(overlap, sizes[left, None], sizes[right])
        rows, columns = np.nonzero(is_similar & (left[:, None] != right))
        src = left[rows]
        dst = right[columns]
        overlap = overlap[rows, columns]
        return select_pairs(
            doc_ids, src, dst, overlap / (sizes[src] + sizes[dst] - overlap)
        )

    return compare


def _all_pairs(
    doc_ids: np.ndarray, one: np.ndarray, other: np.ndarray, jaccard: np.ndarray
) -> pa.Table:
    return pa.table(
        {"doc_id": doc_ids[one], "other_id": doc_ids[other], "jaccard": jaccard}
    )


def _spanning_pairs(
    doc_ids: np.ndarray, one: np.ndarray, other: np.ndarray, _
) -> pa.Table:
    """Reduce the similar pairs to at most one per document, preserving connected components."""
    labels = label_local_components(one, other, len(doc_ids))
    non_roots = np.flatnonzero(labels != np.arange(len(doc_ids)))
    return _all_pairs(
        doc_ids, non_roots, labels[non_roots], pa.nulls(len(non_roots), pa.float64())
    )
