import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import sql
from fleetlens.llm.batches import splitmix64_mix
from fleetlens.llm.count_min import CountMin
from fleetlens.llm.queries import removed_windows
from fleetlens.llm.substrings import CHUNK_BYTES, SHARD_WINDOWS, remove_repeated_windows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    run_duckdb_query,
    generate_text,
    read_sample_rows,
    sha256,
    make_dirty_df,
)
from tests.support import assert_same_rows, temporary_conf

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"


def remove_duplicate_windows(texts: list[str | None], width: int = 35) -> list[tuple]:
    def extract_windows(text):
        words = re.findall(WORD_PATTERN, text)
        return [
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    texts, rows = [text or "" for text in texts], []
    window_counts = Counter(
        window for text in texts for window in extract_windows(text)
    )
    for doc_id, text in enumerate(texts):
        tokens = re.findall(WORD_PATTERN + WHITESPACE_PATTERN, text)
        duplicate_mask = bytearray(len(tokens))
        for start, window in enumerate(extract_windows(text)):
            if window_counts[window] > 1:
                duplicate_mask[start : start + width] = b"x" * width
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        deduplicated = re.match(WHITESPACE_PATTERN, text)[0] + "".join(
            t for t, is_duplicate in zip(tokens, duplicate_mask) if not is_duplicate
        )
        rows.append(
            (doc_id, len(tokens), duplicate_mask.count(b"x"), spans, deduplicated)
        )
    return rows


def test_sample_data_matches_python_and_sql_references(spark, sample_source):
    rows = read_sample_rows(sample_source, "documents")
    cleaned_rows = remove_duplicate_windows([row["text"] for row in rows])
    expected = [
        (
            row["doc_id"],
            n_words,
            n_removed,
            sha256(" ".join(re.findall(WORD_PATTERN, deduplicated))),
        )
        for row, (_, n_words, n_removed, _, deduplicated) in zip(rows, cleaned_rows)
    ]
    actual = removed_windows(spark, sample_source).toArrow()
    assert_same_rows(actual, expected)
    table = pq.read_table(f"{sample_source}/documents.parquet")
    assert_same_rows(actual, run_duckdb_query(sql.REMOVED_WINDOWS, documents=table))


@pytest.mark.parametrize("width", [1, 4, 35])
def test_handles_edge_cases_and_skew_across_chunks_and_shards(spark, width):
    rng = random.Random(0)
    source_words = generate_text(0, 3_000).replace("g", "é").split()

    def sample_passage() -> str:
        start = rng.randrange(len(source_words))
        return rng.choice([" ", "\n", " \t"]).join(
            source_words[start : start + rng.randrange(50)]
        )

    texts = [
        f"{sample_passage()} {n} {generate_text(1, 40) * (n % 3 == 0)} {sample_passage()}"
        for n in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    with temporary_conf(spark, {CHUNK_BYTES: 5_000, SHARD_WINDOWS: 1_000}):
        cleaned_df = remove_repeated_windows(
            make_documents_df(spark, texts), width=width
        )
        assert_same_rows(cleaned_df, remove_duplicate_windows(texts, width))


def test_saturated_sketch_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(CountMin, "sized_for", lambda items, shards: CountMin(2, 1))
    texts = [generate_text(seed % 40, 60 + seed) for seed in range(50)]
    assert_same_rows(
        remove_repeated_windows(make_documents_df(spark, texts)),
        remove_duplicate_windows(texts),
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 300)), min_size=1), st.integers(1, 8))
def test_merged_sketches_never_underestimate(partitions, blocks):
    sketch = CountMin(1, blocks)
    partition_counts = [
        np.unique(np.array(items, np.int64), return_counts=True) for items in partitions
    ]
    items, counts = map(np.concatenate, zip(*partition_counts))
    probes = sketch.addresses(splitmix64_mix(items)).astype(np.uint32)
    assert (
        sketch.merged_estimates(probes, counts) >= np.bincount(items, counts)[items]
    ).all()


def test_sketch_has_low_false_positive_rate():
    sketch = CountMin.sized_for(200_000, 1)
    probes = sketch.addresses(splitmix64_mix(np.arange(200_000))).astype(np.uint32)
    assert (sketch.merged_estimates(probes, np.ones(200_000)) > 1).mean() < 0.025


def test_span_boundaries_match_hand_computed_values(spark):
    texts = [
        "a b c x\na  b c",
        "A b c",
        "p q",
        "r p q r",
        "z z z z",
        " k l m\n",
        "k l\tm n",
    ]
    cleaned_rows = (
        remove_repeated_windows(make_documents_df(spark, texts), width=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in cleaned_rows] == [
        "x\n",
        "A b c",
        "p q",
        "r p q r",
        "",
        " ",
        "n",
    ]
    assert cleaned_rows[0].spans == [(0, 3), (4, 7)]


def test_handles_very_long_texts(spark):
    long_text = generate_text(7, 200_000)
    texts = [long_text, f"{long_text[500_000:]} end", "= " * 500_000, "x" * 3_000_000]
    assert_same_rows(
        remove_repeated_windows(make_documents_df(spark, texts)),
        remove_duplicate_windows(texts),
    )


@pytest.mark.parametrize("width", [1, 7, 35])
def test_windows_spanning_chunk_boundaries_are_counted_once(spark, width):
    words = [f"w{index}é" for index in range(200)]
    duplicate_windows = [
        " ".join(words[start : start + width]) for start in (0, 19, 60 - width, 165)
    ]
    texts = [
        "\n ".join(words),
        " ",
        *duplicate_windows,
        "a b " * 50,
        None,
        generate_text(3, 90, 10**9),
    ]
    with temporary_conf(spark, {CHUNK_BYTES: 100}):
        cleaned_df = remove_repeated_windows(
            make_documents_df(spark, texts), width=width
        )
        assert_same_rows(cleaned_df, remove_duplicate_windows(texts, width))


def test_handles_dirty_and_empty_input(spark):
    texts = [generate_text(0, 40), None, generate_text(0, 50), generate_text(1, 50)]
    cleaned_df = remove_repeated_windows(make_dirty_df(make_documents_df(spark, texts)))
    assert_same_rows(cleaned_df, remove_duplicate_windows(texts))
    assert remove_repeated_windows(make_documents_df(spark, [])).count() == 0
