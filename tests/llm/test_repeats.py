import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm.buckets import BUCKET_RECORDS, FAN_OUT
from fleetlens.llm.queries import removed_repeats
from fleetlens.llm.repeats import remove_repeats
from fleetlens.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    make_dirty_df,
)
from tests.support import assert_same_rows, temporary_conf, capture_task_metrics


def without_repeats(texts: list[str | None], width: int = 50) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        windows = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + width] = b"x" * width
        seen.update(windows)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        rows.append((doc_id, len(data), spans, deduplicated))
    return rows


def generate_overlapping_texts(count: int) -> list[str]:
    """Generate texts from random substrings of one source; a third also share a common passage."""
    rng = random.Random(0)
    source = generate_text(0, 600).replace("g", "é")

    def sample_substring() -> str:
        return source[
            (start := rng.randrange(len(source))) : start + rng.randrange(30, 70)
        ]

    passages = [generate_text(1, 30), "", ""]
    return [
        f"{sample_substring()}{n}{passages[n % 3]}{generate_text(n, 3)}{sample_substring()}"
        for n in range(count)
    ]


@settings(deadline=None)
@given(st.text("ab\0", max_size=120), st.integers(1, 20), st.integers(1, 9))
def test_longest_previous_factors_match_brute_force(text, depth, document_length):
    data = text.encode()
    starts = np.arange(max(len(text) - depth + 1, 0))
    suffix_array, lcp = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    suffixes = [data[start : start + depth] for start in suffix_array]
    doc_ids = suffix_array // document_length
    assert suffixes == sorted(suffixes)
    earlier_suffixes = [
        [s for s, other_id in zip(suffixes, doc_ids) if other_id < doc_id]
        for doc_id in doc_ids
    ]
    assert longest_previous_factors(doc_ids, lcp).tolist() == [
        max(
            (
                len(os.path.commonprefix([suffix, candidate]))
                for candidate in candidates
            ),
            default=0,
        )
        for suffix, candidates in zip(suffixes, earlier_suffixes)
    ]


def test_sample_data_matches_sliding_window_reference(spark, sample_source):
    rows = sorted(
        read_sample_rows(sample_source, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        (
            row["doc_id"],
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for row, (_, size, spans, deduplicated) in zip(
            rows, without_repeats([r["text"] for r in rows])
        )
    ]
    assert_same_rows(removed_repeats(spark, sample_source), expected)


@pytest.mark.parametrize("width", [8, 23, 50])
def test_handles_edge_cases_and_skew_across_buckets(spark, width):
    long_text = generate_text(7, 9_000)
    texts = [
        *generate_overlapping_texts(600),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"!{long_text[100:]}",
    ]
    with temporary_conf(spark, {BUCKET_RECORDS: 10_000 // width, FAN_OUT: 6}):
        cleaned_df = remove_repeats(make_documents_df(spark, texts), min_bytes=width)
        assert_same_rows(cleaned_df, without_repeats(texts, width))


def test_deduplicates_highly_repetitive_texts_with_bounded_shuffle(spark):
    passage = generate_text(3, 40)
    texts = ["=" * 60, "ab-" * 15, passage, f"x{'=' * 600_000}y", f"{'ab-' * 200_000}z"]
    texts += [f"<{'ab-' * 100_000}>"]
    texts += ["".join(f"{passage}{n}{'=' * (n % 70)}" for n in range(2_000))]
    with capture_task_metrics(spark) as metrics:
        cleaned_table = remove_repeats(make_documents_df(spark, texts)).toArrow()
    assert_same_rows(cleaned_table, without_repeats(texts))
    assert metrics["shuffled bytes"] < sum(map(len, texts)) / 2


def test_span_boundaries_match_hand_computed_values(spark):
    first = generate_text(1, 30)[:100]
    second = generate_text(2, 30)[:100]
    texts = [
        first * 2,
        second,
        f"({first[:49]})",
        f"<{first[:50]}>",
        first[-25:] + second[:25],
    ]
    texts += [first[:50] + second[50:]]
    cleaned_rows = (
        remove_repeats(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.spans for row in cleaned_rows] == [
        [],
        [],
        [],
        [(1, 51)],
        [],
        [(0, 100)],
    ]
    assert cleaned_rows[3].kept == b"<>"


def test_handles_dirty_and_empty_input(spark):
    texts = [generate_text(0, 30), None, generate_text(0, 40)]
    assert_same_rows(
        remove_repeats(make_dirty_df(make_documents_df(spark, texts))),
        without_repeats(texts),
    )
    assert_same_rows(
        remove_repeats(make_documents_df(spark, [None])), [(0, 0, [], b"")]
    )
    assert remove_repeats(make_documents_df(spark, [])).count() == 0
