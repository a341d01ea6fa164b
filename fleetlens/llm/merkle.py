"""Merkle manifests: a root digest that identifies a dataset, and an inclusion proof for each row.

The rows of each source form a tree, and the roots of those trees form a top-level tree. Each level
is built by a self-join on computed sibling indices, so no task holds more than one sibling group,
however large a source is. Texts are hashed where they are read and are never shuffled.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.ordering import add_row_number
from fleetlens.operators.joins import Lookup
from fleetlens.sources import files
from fleetlens.sources.workspace import materialize, create_scratch_folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_EMPTY_PROOF = "CAST(array() AS array<struct<left: string, right: string>>)"


@dataclass(frozen=True)
class Manifest:
    """The persisted Merkle trees of a dataset. Digests are lower-case hex SHA-256, hashed as text.

    A leaf is the digest of a row's `fields`, each encoded as `-` if null and otherwise as its UTF-8
    byte length, a colon and its value. Null and empty texts therefore differ, and texts are never
    truncated. Leaves are sorted by `doc_id`, nulls first, and then by digest. Every row is a leaf,
    including duplicates. Until one node remains, each group of `arity` nodes is replaced by the
    digest of their concatenation, even a final group of one. That node is the source's subroot.
    Subroots are combined into the root in the same way: null source first, then bytewise by name.

    Other columns are ignored, whatever their names. An empty table has no leaves and no root.
    """

    by_source: "_Forest"
    of_sources: "_Forest"
    fields: Sequence[str]
    source: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        *,
        fields: Sequence[str] = FIELDS,
        source: str = "source",
        arity: int = 16,
    ) -> Self:
        """Build a manifest of `docs` in a new `folder`, or an application-scoped scratch folder."""
        if arity < 2:
            raise ValueError("arity must be at least 2")
        return cls._of_leaves(
            _build_leaves(docs, fields, source), folder, fields, source, arity
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the manifest that a completed `build` wrote to `folder`."""
        layout = json.loads(files.read_text(spark, f"{folder}/layout.json"))
        forests = [
            _Forest.load(
                spark, layout["arity"], f"{folder}/{name}", layout["heights"][name]
            )
            for name in ("rows", "sources")
        ]
        return cls(*forests, layout["fields"], layout["source"])

    @cached_property
    def root(self) -> str | None:
        root_row = self.of_sources.tops().first()
        return root_row and root_row.digest

    def proofs(self) -> DataFrame:
        """Return each row's `doc_id`, `leaf`, `subroot`, `root` and inclusion `proof`.

        The proof lists the concatenated `left` and `right` siblings per level, from the leaf up.
        """
        return self._proved(self.by_source.leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify `docs` against the manifest, returning `proofs` with a result for each row.

        `delivered_leaf` is the row's own leaf if `docs` has an identical row, and otherwise the
        smallest digest among the `unlisted` rows with its id. `folded_root` is computed from that
        leaf and the proof, and `verified` is true if it equals the root. Missing rows have nulls
        and fail verification.
        """
        leaves = self.by_source.leaves
        differences = materialize(
            self._differences(docs).withColumn("id", _encode_field("doc_id"))
        )
        altered = differences.filter("NOT is_listed").groupBy("id")
        altered = Lookup.computed(altered.agg(F.min("digest").alias("altered")))
        missing = altered.join(differences.filter("is_listed"), ["id"], "left")
        missing = Lookup.computed(
            missing.selectExpr("digest", "struct(altered) AS instead")
        )
        compared = missing.join(leaves, ["digest"], "left", sparse=True)
        delivered_leaf = F.expr(
            "nvl2(instead, instead.altered, digest) AS delivered_leaf"
        )
        return (
            self._proved(compared.select(*leaves.columns, delivered_leaf))
            .withColumn(
                "folded_root",
                compute_root_from_proof(F.col("delivered_leaf"), F.col("proof")),
            )
            .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `leaf` for the distinct rows of `docs` that were altered or added."""
        unmatched = self._differences(docs).filter("NOT is_listed")
        return unmatched.select("doc_id", F.col("digest").alias("leaf"))

    def revised(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        folder: str | None = None,
    ) -> Self:
        """Build the manifest of the dataset's next version, reading and hashing only `upserts`.

        Upserts replace all existing rows with the same `doc_id`, or are inserted. Existing rows
        whose `doc_id` is in `deletes` are removed. Id matching is null-safe. The result equals a
        full `build` of the new version, so empty inputs leave the root unchanged.
        """
        new_leaves = materialize(_build_leaves(upserts, self.fields, self.source))
        ids = new_leaves.select("doc_id")
        key = _encode_field("doc_id").alias("id")
        if deletes is not None:
            ids = ids.union(deletes.selectExpr("bigint(doc_id)"))
        existing = self.by_source.leaves.select(*new_leaves.columns, key)
        unchanged = Lookup.computed(ids.select(key).distinct()).join(
            existing, ["id"], "left_anti"
        )
        leaves = new_leaves.unionByName(unchanged.drop("id"))
        return self._of_leaves(
            leaves, folder, self.fields, self.source, self.by_source.arity
        )

    def changes_since(self, earlier: Self) -> DataFrame:
        """Return each `doc_id` that changed since an `earlier` manifest, without reading any texts.

        `change` is `added` if the id only gained rows (including duplicates), `removed` if it only
        lost rows, and `altered` otherwise. Sources with equal subroots are skipped.
        """
        if (*self.fields, self.source) != (*earlier.fields, earlier.source):
            raise ValueError(
                "both manifests must cover the same fields, by the same source column"
            )
        subroots = (
            self.by_source.tops()
            .union(earlier.by_source.tops())
            .groupBy("tree", "digest")
        )
        changed = Lookup.computed(
            subroots.count().filter("count = 1").select("tree").distinct()
        )
        signed_leaves = self.by_source.leaves.withColumn("sign", F.lit(1)).unionByName(
            earlier.by_source.leaves.withColumn("sign", F.lit(-1))
        )
        change_type = F.when(F.min("gain") > 0, "added").when(
            F.max("gain") < 0, "removed"
        )
        return (
            changed.join(signed_leaves, ["tree"], "left_semi")
            .groupBy("doc_id", "tree", "digest")
            .agg(F.sum("sign").alias("gain"))
            .filter("gain != 0")
            .groupBy("doc_id")
            .agg(change_type.otherwise("altered").alias("change"))
        )

    @classmethod
    def _of_leaves(
        cls,
        leaves: DataFrame,
        folder: str | None,
        fields: Sequence[str],
        source: str,
        arity: int,
    ) -> Self:
        spark = leaves.sparkSession
        folder = folder or create_scratch_folder(spark)
        with_ids = materialize(
            leaves.withColumn("copy", F.monotonically_increasing_id())
        )
        leaves = _add_node_index(with_ids, "doc_id", "digest", "copy").drop("copy")
        by_source = _Forest.grow(leaves, arity, f"{folder}/rows")
        subroots = by_source.tops().select(F.col("tree").alias("source"), "digest")
        subroots = _add_node_index(subroots.withColumn("tree", F.lit("")), "source")
        top_tree = _Forest.grow(subroots, arity, f"{folder}/sources")
        heights = {"rows": len(by_source.levels), "sources": len(top_tree.levels)}
        layout = {
            "fields": fields,
            "source": source,
            "arity": arity,
            "heights": heights,
        }
        files.write_text(spark, f"{folder}/layout.json", json.dumps(layout))
        return cls(by_source, top_tree, fields, source)

    def _differences(self, docs: DataFrame) -> DataFrame:
        """Return digests found only in the manifest or only in `docs`. Intact data has none."""
        expected = self.by_source.leaves.select(
            "doc_id", "digest", F.lit(True).alias("side")
        )
        actual = docs.select(
            F.expr("bigint(doc_id)"), row_digest(self.fields), F.lit(False)
        )
        side_flags = F.max("side").alias("is_listed"), F.max(~F.col("side")).alias(
            "is_delivered"
        )
        combined = expected.union(actual).groupBy("doc_id", "digest").agg(*side_flags)
        return combined.filter("is_listed != is_delivered")

    def _proved(self, leaves: DataFrame) -> DataFrame:
        """Add proofs to `leaves`, built per sibling group to avoid shuffling per-row proofs."""
        subroots = self.of_sources.below(
            self.of_sources.lowest_runs(), self.of_sources.leaves
        )
        subroots = Lookup.computed(
            subroots.selectExpr("source AS tree", "proof AS upper_proof")
        )
        groups = subroots.join(
            self.by_source.lowest_runs(), ["tree"], like=self.by_source.levels[0]
        )
        groups = groups.withColumn("proof", F.concat("proof", "upper_proof")).drop(
            "upper_proof"
        )
        return self.by_source.below(groups, leaves).select(
            "doc_id",
            F.col("digest").alias("leaf"),
            F.col("top").alias("subroot"),
            F.lit(self.root).cast("string").alias("root"),
            "proof",
            *leaves.drop(*self.by_source.leaves.columns).columns,
        )


def row_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Compute a row's leaf digest."""
    return F.sha2(F.concat(*map(_encode_field, fields)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf and its inclusion proof. No manifest is needed."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


@dataclass(frozen=True)
class _Forest:
    """A collection of Merkle trees, possibly of different heights.

    A leaf has a `tree`, a zero-based `index` and a `digest`. A level has one row per sibling group,
    with the digests in `members`. The group number, `run`, is the index of the parent node.
    """

    leaves: DataFrame
    levels: Sequence[DataFrame]
    arity: int

    @classmethod
    def grow(cls, leaves: DataFrame, arity: int, folder: str) -> Self:
        """Build the trees bottom-up, persisting each level, which also truncates the lineage."""
        nodes = leaves = _materialize_parquet(leaves, f"{folder}/leaves")
        levels = []
        while not levels or not nodes.isEmpty():
            groups = _materialize_parquet(
                _join_siblings(nodes, arity), f"{folder}/level-{len(levels)}"
            )
            levels.append(groups)
            parent = F.sha2(F.array_join("members", ""), 256).alias("digest")
            nodes = groups.filter(~_is_root()).select(
                "tree", F.col("run").alias("index"), parent
            )
        return cls(leaves, levels, arity)

    @classmethod
    def load(cls, spark: SparkSession, arity: int, folder: str, height: int) -> Self:
        levels = [
            spark.read.parquet(f"{folder}/level-{level}") for level in range(height)
        ]
        return cls(spark.read.parquet(f"{folder}/leaves"), levels, arity)

    def tops(self) -> DataFrame:
        """Return the root `digest` of each `tree`."""
        groups = reduce(DataFrame.union, self.levels)
        return groups.filter(_is_root()).select(
            "tree", F.col("members")[0].alias("digest")
        )

    def lowest_runs(self) -> DataFrame:
        """Return leaf-level sibling groups with their tree's root (`top`) and parent's `proof`."""
        root_cols = {"top": F.col("members")[0], "proof": F.expr(_EMPTY_PROOF)}
        *lower_levels, top_level = self.levels
        proofs = top_level.withColumns(root_cols)
        for level in reversed(lower_levels):
            parents = level.filter(~_is_root()).selectExpr(
                "tree", "run AS index", "members AS own"
            )
            proofs = (
                level.filter(_is_root())
                .withColumns(root_cols)
                .union(self.below(proofs, parents))
            )
        return proofs

    def below(self, groups: DataFrame, nodes: DataFrame) -> DataFrame:
        """Join `nodes` to their group's `top` and `proof`, prepending their own siblings."""
        position = (F.col("index") % self.arity).cast("int")
        step = F.struct(
            F.array_join(F.slice("members", 1, position), "").alias("left"),
            F.array_join(F.slice("members", position + 2, self.arity), "").alias(
                "right"
            ),
        )
        proof = F.when(_is_root(), F.col("proof")).otherwise(
            F.array_prepend("proof", step)
        )
        keyed_nodes = nodes.withColumn("run", F.expr(f"index DIV {self.arity}"))
        joined = keyed_nodes.join(groups.hint("merge"), ["tree", "run"])
        return joined.select(*nodes.columns, "top", proof.alias("proof"))


def _build_leaves(docs: DataFrame, fields: Sequence[str], source: str) -> DataFrame:
    tree = F.coalesce(F.concat(F.lit(":"), F.col(source).cast("string")), F.lit(""))
    digest = row_digest(fields).alias("digest")
    return docs.select(tree.alias("tree"), F.col("doc_id").cast("long"), digest)


def _join_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Join the nodes of a level to their siblings, keeping the first node's row for each group.

    Spark pushes the position filter below the join, so each node is shuffled only once.
    """
    index = F.col("index")
    pos = F.col("index") % arity
    if arity == 2:
        siblings = [index.bitwiseXOR(1)]
    else:
        siblings = [index - pos + (pos + offset) % arity for offset in range(1, arity)]
    left = nodes.select(
        "tree", "index", "digest", F.explode(F.array(*siblings)).alias("sibling")
    )
    right = nodes.selectExpr(
        "tree", "index AS sibling", "struct(index, digest) AS found"
    )
    return (
        left.join(right.hint("merge"), ["tree", "sibling"], "left")
        .groupBy("tree", "index", "digest")
        .agg(F.sort_array(F.collect_list("found")).alias("siblings"))
        .filter(pos == 0)
        .selectExpr(
            "tree",
            f"index DIV {arity} AS run",
            "array_prepend(siblings.digest, digest) AS members",
        )
    )


def _is_root() -> Column:
    """Check for a tree's root: the first node of a level, with no siblings."""
    return (F.col("run") == 0) & (F.size("members") == 1)


def _add_node_index(nodes: DataFrame, *order_by: str) -> DataFrame:
    """Add a zero-based `index` per tree, numbering globally so large trees do not cause skew."""
    numbered = add_row_number(nodes, "index", "tree", *order_by)
    offsets = Lookup.computed(
        numbered.groupBy("tree").agg(F.min("index").alias("first"))
    )
    return offsets.join(numbered, ["tree"]).selectExpr(
        *nodes.columns, "index - first AS index"
    )


def _encode_field(name: str) -> Column:
    value = F.col(name).cast("string")
    return F.coalesce(
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")
    )


def _materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
