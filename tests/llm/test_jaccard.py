import random
import re
from itertools import combinations

import numpy as np
import pytest

from fleetlens.llm.buckets import BUCKET_RECORDS, FAN_OUT
from fleetlens.llm.components import connected_components, label_local_components
from fleetlens.llm.jaccard import (
    TILE_BYTES,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from fleetlens.llm.pigeonhole import Similarity, size_band
from fleetlens.llm.queries import shingle_classes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    generate_text,
    read_sample_rows,
    make_dirty_df,
)
from tests.support import (
    assert_same_rows,
    temporary_conf,
    make_df,
    capture_task_metrics,
)

SMALL_LIMITS = {BUCKET_RECORDS: 300, FAN_OUT: 16, TILE_BYTES: 20_000}


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def all_links(shingle_sets: list[set], percent: int) -> list[tuple[int, int, float]]:
    return [
        (id_b, id_a, len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b))
        if 100 * len(a & b) >= percent * len(a | b)
    ]


def label_connected_components(n_nodes: int, edges: list[tuple]) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst, *_ in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def compute_expected_clusters(
    texts: list[str | None], width: int, percent: int
) -> list[tuple]:
    shingle_sets = [get_shingles(text, width) for text in texts]
    labels = label_connected_components(
        len(shingle_sets), all_links(shingle_sets, percent)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def generate_near_duplicates() -> list[str | None]:
    """Generate near-duplicates around every similarity threshold and size band boundary.

    The texts form stars, chains and one large cluster.
    """
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS * 2 + ["ONE\ttwo", "one two one two"]

    def apply_random_edits(words: list[str], n_edits: int) -> list[str]:
        words = list(words)
        for _ in range(n_edits):
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(2)] = [str(rng.random())][
                : rng.randrange(2)
            ]
        return words

    for size in (4, 9, 11, 18, 20, 34, 36, 66, 70, 131, 260):
        words = original = generate_text(size, size, vocabulary=40).split()
        for _ in range(8):
            words = apply_random_edits(words, size // 40 + 1)
            texts += [
                " ".join(words),
                " ".join(apply_random_edits(original, rng.randrange(size // 15 + 3))),
            ]
    base_words = generate_text(0, 100).split()
    texts += [
        " ".join(apply_random_edits(base_words, rng.randrange(9))) for _ in range(120)
    ]
    rng.shuffle(texts)
    return texts


def test_sample_clusters_match_brute_force(spark, sample_source):
    rows = sorted(
        read_sample_rows(sample_source, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        (rows[index]["doc_id"], n_shingles, rows[label]["doc_id"])
        for index, n_shingles, label in compute_expected_clusters(
            [row["text"] for row in rows], 3, 90
        )
    ]
    assert_same_rows(shingle_classes(spark, sample_source), expected)


def test_clusters_match_brute_force_with_large_scale_settings(spark, as_if_huge):
    texts = generate_near_duplicates()
    with temporary_conf(spark, SMALL_LIMITS):
        assert_same_rows(
            cluster_near_duplicates(make_documents_df(spark, texts)),
            compute_expected_clusters(texts, 5, 80),
        )


@pytest.mark.parametrize("width, percent, limits", [(3, 90, SMALL_LIMITS), (1, 60, {})])
def test_finds_all_similar_pairs_of_distinct_texts(spark, width, percent, limits):
    texts = generate_near_duplicates()
    canonical_ids = [
        texts.index(text) if get_shingles(text, 1) else n
        for n, text in enumerate(texts)
    ]
    shingle_sets = [
        get_shingles(text, width) if canonical_ids[n] == n else set()
        for n, text in enumerate(texts)
    ]
    with temporary_conf(spark, limits):
        pairs_df, members_df = find_similar_pairs(
            make_documents_df(spark, texts), width=width, percent=percent
        )
        assert_same_rows(pairs_df, all_links(shingle_sets, percent))
        assert_same_rows(members_df, enumerate(canonical_ids))


def test_finds_all_similar_pairs_of_templated_pages(spark):
    template = generate_text(0, 270).split()
    suffixes = [
        generate_text(1 + n % 170, 4 + n % 37, vocabulary=50) for n in range(400)
    ]
    texts = [
        f"{' '.join(template[n % 4 * 3 :])} {suffix}"
        for n, suffix in enumerate(suffixes)
    ]
    shingle_sets = [get_shingles(text, 3) for text in texts]
    with temporary_conf(spark, {TILE_BYTES: 100_000}):
        docs_df = make_documents_df(spark, texts)
        expected_pairs = all_links(shingle_sets, 90)
        clusters_df = cluster_near_duplicates(docs_df, width=3, percent=90).drop(
            "n_shingles"
        )
        assert_same_rows(
            clusters_df,
            enumerate(label_connected_components(len(texts), expected_pairs)),
        )
        assert_same_rows(
            find_similar_pairs(docs_df, width=3, percent=90)[0], expected_pairs
        )


def test_pages_just_below_threshold_avoid_all_pairs_comparison(spark):
    def measure_shuffle_bytes_per_page(n_pages):
        texts = [
            f"{generate_text(0, 270)} {generate_text(1 + page, 18)}"
            for page in range(n_pages)
        ]
        with temporary_conf(spark, {TILE_BYTES: 50_000}), capture_task_metrics(
            spark
        ) as metrics:
            clusters_df = cluster_near_duplicates(
                make_documents_df(spark, texts), width=3, percent=90
            )
            assert clusters_df.filter("doc_id != component_id").isEmpty()
        return metrics["shuffled bytes"] / n_pages

    assert measure_shuffle_bytes_per_page(2_400) < 1.2 * measure_shuffle_bytes_per_page(
        400
    )


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 90, 99, 100])
def test_spare_levels_are_positive_in_every_probed_band(percent):
    sizes = np.arange(1, 5000)
    cross_band_sizes = sizes[
        (sizes > 1) & (sizes * percent <= 100 * (size_band(sizes) // 2))
    ]
    similarity = Similarity(3, percent)
    assert (similarity.spare_levels(sizes, size_band(sizes)) > 0).all()
    assert (
        similarity.spare_levels(cross_band_sizes, size_band(cross_band_sizes) // 2) > 0
    ).all()


def test_connected_components_of_randomly_ordered_chains(spark):
    nodes = random.Random(0).sample(range(80), 80)
    edges = [(a, b) for n, (a, b) in enumerate(zip(nodes, nodes[1:])) if n % 30] + [
        (3, 3)
    ]
    expected = label_connected_components(80, edges)
    components = connected_components(make_df(spark, "a bigint, b bigint", edges * 2))
    assert_same_rows(
        components.rows, [row for row in enumerate(expected) if row[0] != row[1]]
    )
    assert label_local_components(*np.array(edges).T, 80).tolist() == expected


def test_deduplicates_dirty_input_to_one_row_per_cluster(spark):
    text = generate_text(0, 100)
    docs_df = make_dirty_df(
        make_documents_df(
            spark, [None, text, f"{text} more", text, "", generate_text(1, 100)]
        )
    )
    assert_same_rows(
        drop_near_duplicates(docs_df),
        docs_df.filter("doc_id IN (0, 1, 4, 5)").distinct(),
    )
