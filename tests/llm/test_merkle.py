from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fleetlens.llm.merkle import FIELDS, Manifest, compute_root_from_proof, row_digest
from fleetlens.llm.queries import manifest_audit
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    has_efficient_native_plan,
    sha256,
    make_dirty_df,
)
from tests.support import assert_same_rows, make_df


def hash_leaf(row: dict) -> str:
    values = [None if row[name] is None else str(row[name]) for name in FIELDS]
    return sha256(
        "".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values)
    )


def build_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for proof, (group_index, offset) in zip(
            proofs, (divmod(pos, arity) for pos in positions)
        ):
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, positions = [sha256("".join(group)) for group in groups], [
            pos // arity for pos in positions
        ]
    return nodes[0], proofs


def compute_expected_proofs(rows: list[dict], arity: int = 16) -> list[tuple]:
    def source_key(row):
        return row["source"] is not None, (row["source"] or "").encode()

    def sort_key(row):
        return (
            source_key(row),
            row["doc_id"] is not None,
            row["doc_id"] or 0,
            hash_leaf(row),
        )

    source_groups = [
        list(group) for _, group in groupby(sorted(rows, key=sort_key), source_key)
    ]
    subtrees = [
        build_merkle_tree([hash_leaf(row) for row in group], arity)
        for group in source_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row["doc_id"], hash_leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def compute_expected_audit(rows: list[dict], delivered_rows: list[dict]) -> list[tuple]:
    delivered_hashes = {row["doc_id"]: hash_leaf(row) for row in delivered_rows}
    audit_rows = []
    for doc_id, leaf_hash, subroot, root, proof in compute_expected_proofs(rows):
        node = delivered_hashes[doc_id]
        for left, right in proof:
            node = sha256(left + node + right)
        proof_digest = sha256("".join(left + right for left, right in proof))
        audit_rows.append(
            (doc_id, leaf_hash, subroot, root, proof_digest, node, node == root)
        )
    return audit_rows


def collect_as_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_proofs_match(manifest, docs_df, arity=16):
    actual = [
        (*row[:4], [tuple(step) for step in row.proof])
        for row in manifest.proofs().collect()
    ]
    assert_same_rows(actual, compute_expected_proofs(collect_as_dicts(docs_df), arity))


def test_sample_audit_matches_reference_implementation(spark, sample_source):
    docs_df = spark.read.parquet(f"{sample_source}/documents.parquet")
    delivered_df = docs_df.withColumn(
        "text", F.expr("IF(doc_id % 7 = 0, concat(text, ' '), text)")
    )
    audit_df = manifest_audit(docs_df, delivered_df)
    assert_same_rows(
        audit_df,
        compute_expected_audit(
            collect_as_dicts(docs_df), collect_as_dicts(delivered_df)
        ),
    )
    assert has_efficient_native_plan(audit_df)


@pytest.mark.parametrize("arity", [2, 3])
def test_low_arity_trees_with_single_child_nodes_and_edge_case_sources(spark, arity):
    sources = [
        None,
        "",
        "é",
        "\U0001f600",
        "\uffff",
        "Z",
        "a",
        "a",
        "a",
        "a",
        "",
        "a",
        "Z",
        "Z",
    ]
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:5], "long " * 400_000], sources
    )
    assert_proofs_match(Manifest.build(docs_df, arity=arity), docs_df, arity)


def test_skewed_source_is_indexed_in_slices(spark, as_if_huge):
    source_sizes = {"hot": 257, "full": 16, "over": 17, "lone": 1}
    sources = [name for name, size in source_sizes.items() for _ in range(size)]
    docs_df = make_documents_df(spark, map(str, range(len(sources))), sources)
    docs_df = docs_df.withColumn("doc_id", F.expr("doc_id * 7919 % 1009 - 500"))
    assert_same_rows(
        manifest_audit(docs_df, docs_df),
        compute_expected_audit(collect_as_dicts(docs_df), collect_as_dicts(docs_df)),
    )


def test_saved_manifest_detects_altered_missing_and_added_rows(spark, tmp_path):
    rows = [(n, generate_text(n, 5), "en", "ab"[n % 2], 1) for n in range(6)] + [
        (6, "", None, None, 0)
    ]
    root = Manifest.build(make_df(spark, DOCUMENTS_SCHEMA, rows), str(tmp_path)).root
    manifest = Manifest.load(spark, str(tmp_path))
    changed_rows = [
        (1, rows[1][1], "en", "a", 1),
        (6, None, None, None, 0),
        (9, "new", "en", "a", 3),
    ]
    delivered_df = make_df(spark, DOCUMENTS_SCHEMA, rows[2:6] * 2 + changed_rows)
    verification_df = manifest.verify(delivered_df).selectExpr(
        "doc_id", "verified", "folded_root IS NULL"
    )
    expected_verified = [(n, True, False) for n in range(2, 6)]
    assert_same_rows(
        verification_df,
        [(0, False, True), (1, False, False), (6, False, False), *expected_verified],
    )
    assert_same_rows(
        manifest.unlisted(delivered_df).select("doc_id"), [(1,), (6,), (9,)]
    )

    doc_with_proof_df = delivered_df.filter("doc_id = 2").join(
        manifest.proofs(), "doc_id"
    )
    assert doc_with_proof_df.select(
        compute_root_from_proof(row_digest(), F.col("proof"))
    ).first() == (root,)


def test_incremental_manifest_update_matches_full_rebuild(spark, tmp_path):
    def make_row(doc_id, text, source):
        return doc_id, text, "en", source, 1

    unchanged_rows = [
        make_row(0, "a", "still"),
        make_row(1, None, "still"),
        make_row(2, "", None),
        make_row(3, "b", "busy"),
    ]
    stale_rows = [
        make_row(4, "c", "busy"),
        make_row(5, "d", "busy"),
        make_row(6, "e", "closed"),
        make_row(None, "f", "busy"),
    ]
    duplicated_row = make_row(7, "g", "busy")
    resent_row = make_row(8, "h", "busy")
    upserts = [
        make_row(4, "C", "busy"),
        make_row(5, "d", None),
        duplicated_row,
        duplicated_row,
        resent_row,
        make_row(9, None, "new"),
    ]
    Manifest.build(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [*unchanged_rows, *stale_rows, duplicated_row, resent_row],
        ),
        str(tmp_path),
    )
    old_manifest = Manifest.load(spark, str(tmp_path))
    deleted_ids = zip([4, 6, 6, None, 99])
    new_manifest = old_manifest.revised(
        make_df(spark, DOCUMENTS_SCHEMA, upserts),
        make_df(spark, "doc_id int", deleted_ids),
    )
    assert_proofs_match(
        new_manifest, make_df(spark, DOCUMENTS_SCHEMA, unchanged_rows + upserts)
    )
    ids_by_change = {"altered": [4, 5], "removed": [6, None], "added": [7, 9]}
    expected_changes = [
        (doc_id, change) for change, ids in ids_by_change.items() for doc_id in ids
    ]
    assert_same_rows(new_manifest.changes_since(old_manifest), expected_changes)

    unchanged_manifest = old_manifest.revised(make_documents_df(spark, []))
    assert (
        unchanged_manifest.root == old_manifest.root
        and unchanged_manifest.changes_since(old_manifest).isEmpty()
    )
    with pytest.raises(ValueError, match="same fields"):
        new_manifest.changes_since(replace(old_manifest, fields=["text"]))


def test_handles_dirty_single_row_and_empty_input(spark):
    docs_df = make_dirty_df(
        make_documents_df(spark, [None, "a", "a"], ["s", None])
    ).cache()
    manifest = Manifest.build(docs_df)
    assert_proofs_match(manifest, docs_df)
    assert manifest.verify(docs_df).filter("verified").count() == 7

    single_row_df = make_documents_df(spark, ["only"])
    digest = hash_leaf(collect_as_dicts(single_row_df)[0])
    assert Manifest.build(single_row_df).proofs().collect() == [
        (0, digest, digest, digest, [])
    ]
    empty_manifest = Manifest.build(make_documents_df(spark, []))
    assert (
        empty_manifest.root is None
        and empty_manifest.verify(single_row_df).count() == 0
    )
