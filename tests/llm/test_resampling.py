import math
import re
from collections import Counter
from zlib import crc32

import pytest

from fleetlens.llm import resampling
from fleetlens.llm.queries import resampled_ranks
from fleetlens.llm.resampling import (
    ImportanceModel,
    top_k_condition,
    importance_ranks,
    resample,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    generate_text,
    read_sample_rows,
    sha256,
    make_dirty_df,
)
from tests.support import assert_same_rows, temporary_conf, make_df

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def compute_expected_sample(
    texts: dict, targets: list, buckets=10_000, max_words=2, percent=25, min_words=20
):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    def hash_ngrams(text):
        words = tokenize(text)
        lengths = range(1, max_words + 1)
        ngrams = [
            words[start : start + n]
            for n in lengths
            for start in range(len(words) - n + 1)
        ]
        return [crc32(" ".join(ngram).encode()) % buckets for ngram in ngrams]

    features_by_doc = {doc_id: hash_ngrams(text) for doc_id, text in texts.items()}
    source_counts = Counter(
        bucket for features in features_by_doc.values() for bucket in features
    )
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    source_total = source_counts.total() + buckets
    target_total = target_counts.total() + buckets
    ratios = [
        (target_counts[b] + 1) * source_total / ((source_counts[b] + 1) * target_total)
        for b in range(buckets)
    ]
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    rows = []
    for doc_id, features in features_by_doc.items():
        weight = sum(log_ratios[bucket] for bucket in features) // max(len(features), 1)
        uniform = (int(sha256(f"7:{doc_id}")[:8], 16) + 0.5) / 2**32
        gumbel_noise = math.floor(-1000 * math.log(-math.log(uniform)))
        rows.append((doc_id, len(features), weight, weight + gumbel_noise))
    eligible = sorted(
        (-row[3], row[0]) for row in rows if len(tokenize(texts[row[0]])) >= min_words
    )
    top_k = eligible[: percent * len(eligible) // 100]
    ranks = {doc_id: rank for rank, (_, doc_id) in enumerate(top_k, 1)}
    return [(*row, ranks.get(row[0])) for row in rows]


def test_sample_data_matches_full_sort_reference(spark, sample_source):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(sample_source, "documents")
    }
    targets = [row["text"] for row in read_sample_rows(sample_source, "benchmark")]
    with temporary_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranks_df = resampled_ranks(spark, sample_source)
    assert ranks_df.dtypes == [(name, "bigint") for name in COLUMNS]
    assert_same_rows(ranks_df, compute_expected_sample(texts, targets))


@pytest.mark.parametrize(("max_words", "percent"), [(1, 100), (3, 50)])
def test_handles_edge_cases_and_very_long_texts(spark, max_words, percent):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a_b[c]d`e{f@G9",
        generate_text(0, 100_000),
    ]
    docs_df = make_documents_df(spark, texts)
    target_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    model = ImportanceModel.fit(docs_df, target_df, buckets=97, max_words=max_words)
    ranks_df = importance_ranks(docs_df, model, percent=percent, min_words=2).select(
        *COLUMNS
    )
    assert_same_rows(
        ranks_df,
        compute_expected_sample(
            dict(enumerate(texts)), EDGE_CASE_TEXTS, 97, max_words, percent, 2
        ),
    )


@pytest.mark.parametrize("max_words", [1, 2, 4])
def test_ngrams_spanning_chunk_boundaries_are_counted_once(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(resampling, "_STRETCH_BYTES", 5)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e f g",
        f"one{'.' * 40}two, three",
        generate_text(0, 300),
    ]
    docs_df = make_documents_df(spark, texts)
    target_df = make_documents_df(spark, texts[-2:])
    weights_df = ImportanceModel.fit(
        docs_df, target_df, buckets=97, max_words=max_words
    ).weigh(docs_df)
    expected = compute_expected_sample(
        dict(enumerate(texts)), texts[-2:], 97, max_words
    )
    assert_same_rows(weights_df.drop("n_words"), [row[:3] for row in expected])


@pytest.mark.parametrize("count", [0, 1, 2, 17, 31, 32])
def test_top_k_breaks_ties_by_doc_id(spark, count):
    ids = [-(2**63), 2**63 - 1, *range(-14, 14)]
    rows = [(99, 2**62), *[(doc_id, -5) for doc_id in ids], (-99, -(2**63))]
    scored_df = make_df(spark, "doc_id bigint, score bigint", rows).coalesce(1)
    expected = sorted(rows, key=lambda row: (-row[1], row[0]))[:count]
    assert_same_rows(scored_df.filter(top_k_condition(scored_df, count)), expected)


def test_resampling_favors_target_distribution(spark):
    texts = [
        generate_text(n, 50, vocabulary=20 if n % 5 == 0 else 5_000) for n in range(400)
    ]
    target_df = make_documents_df(
        spark, [generate_text(n, 500, vocabulary=20) for n in range(1000, 1100)]
    )
    ids = [
        row.doc_id
        for row in resample(
            make_documents_df(spark, texts), target_df, percent=10
        ).collect()
    ]
    assert len(ids) == 40 and sum(doc_id % 5 == 0 for doc_id in ids) > 30


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    path = str(tmp_path / "model.json")
    target_df = make_documents_df(spark, EDGE_CASE_TEXTS[3:6])
    ImportanceModel.fit(docs_df, target_df, buckets=97, max_words=3).save(spark, path)
    model = ImportanceModel.load(spark, path)
    ranks_df = importance_ranks(docs_df, model, percent=50, min_words=1).select(
        *COLUMNS
    )
    assert_same_rows(
        ranks_df,
        compute_expected_sample(
            dict(enumerate(EDGE_CASE_TEXTS)), EDGE_CASE_TEXTS[3:6], 97, 3, 50, 1
        ),
    )
    with pytest.raises(FileExistsError):
        model.save(spark, path)


def test_handles_dirty_and_empty_input(spark):
    texts = [generate_text(0, 20), None, generate_text(1, 19), generate_text(2, 30)]
    clean_df = make_documents_df(spark, texts)
    empty_df = make_documents_df(spark, [])
    dirty_df = make_dirty_df(clean_df)
    model = ImportanceModel.fit(clean_df, empty_df)
    ranks_df = importance_ranks(dirty_df, model, percent=50).select(*COLUMNS)
    assert_same_rows(
        ranks_df, compute_expected_sample(dict(enumerate(texts)), [], percent=50)
    )
    assert_same_rows(
        resample(dirty_df, dirty_df, percent=100), dirty_df.filter("doc_id IN (0, 3)")
    )
    assert resample(empty_df, dirty_df).count() == 0
