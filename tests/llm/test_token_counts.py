import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from fleetlens.llm.batches import WordCache
from fleetlens.llm.corpus import resolve_tokenizer_path
from fleetlens.llm.queries import document_token_counts
from fleetlens.llm.token_counts import (
    UNKNOWN_PENALTY,
    WORD_START,
    PrefixTrie,
    UnigramModel,
    count_tokens,
    piece_scores,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_rows,
    make_dirty_df,
)
from tests.support import assert_same_rows

TOKEN_SCORES = {
    "▁": -2.0,
    "a": -2.0,
    "b": -3.0,
    "▁a": -4.0,
    "ab": -2.5,
    "bab": -3.0,
    "▁cc": -1.0,
}


def score_best_segmentation(text: str) -> tuple[float, int]:
    """Return the best segmentation's score and negated token count; ties favor fewer tokens."""
    if not text:
        return 0.0, 0
    prefixes = [
        (len(piece), score, 1)
        for piece, score in TOKEN_SCORES.items()
        if text.startswith(piece)
    ]
    if text[0] not in TOKEN_SCORES:
        prefixes.append(
            (1, min(TOKEN_SCORES.values()) - UNKNOWN_PENALTY, len(text[0].encode()))
        )
    suffix_scores = [
        score_best_segmentation(text[length:]) for length, _, _ in prefixes
    ]
    return max(
        (prefix[1] + suffix[0], suffix[1] - prefix[2])
        for prefix, suffix in zip(prefixes, suffix_scores)
    )


@given(st.lists(st.text("abcé", max_size=9), max_size=12))
def test_terminals_match_brute_force_segmentation(words):
    terminals = UnigramModel(TOKEN_SCORES).terminals(words).to_pylist()
    expected = [score_best_segmentation(WORD_START + word) for word in words]
    assert [
        (terminal["score"], -terminal["tokens"]) for terminal in terminals
    ] == expected


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie(UnigramModel(TOKEN_SCORES))
    for pretoken in ("abab", "abba", "ab", "abab"):
        trie.insert(pretoken)
    assert len(trie.scores) == len(["", "a", "ab", "aba", "abab", "abb", "abba"])


@given(st.lists(st.lists(st.text("abc", max_size=3))))
def test_word_cache_returns_correct_values_at_capacity(batches):
    cache = WordCache(
        lambda words: pa.array([word.upper() for word in words], pa.string()), 4
    )
    for words in batches:
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            word.upper() for word in words
        ]


def test_counts_match_reference_unigram_tokenizer(spark, sample_source):
    scores = piece_scores()
    fallback_tokens = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    model = Unigram([*fallback_tokens, *scores.items()], 0, True)
    texts = [
        row["text"] for row in read_sample_rows(sample_source, "documents")[:200]
    ] + EDGE_CASE_TEXTS
    pretokens = [text.split(" ") if text else [] for text in texts]
    expected = [
        (
            doc_id,
            len(words),
            sum(len(model.tokenize(WORD_START + word)) for word in words),
        )
        for doc_id, words in enumerate(pretokens)
    ]
    counts_df = count_tokens(make_documents_df(spark, texts), scores)
    assert_same_rows(counts_df.drop("log_probability"), expected)


def test_counts_approximate_sentencepiece_bpe(spark, sample_source):
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    texts = [row["text"] for row in read_sample_rows(sample_source, "documents")]
    [(total,)] = (
        document_token_counts(spark, sample_source).groupBy().sum("n_tokens").collect()
    )
    assert total == pytest.approx(sum(map(len, processor.encode(texts))), rel=0.05)


def test_counts_all_texts_in_multi_megabyte_batch(spark):
    docs_df = make_documents_df(
        spark, ["ab " * 1_100_000 + "cc", "ab cc", "", "cc"]
    ).coalesce(1)
    counts_df = count_tokens(docs_df, TOKEN_SCORES).select("doc_id", "n_tokens")
    assert_same_rows(counts_df, [(0, 2_200_001), (1, 3), (2, 0), (3, 1)])


def test_handles_dirty_and_empty_input(spark):
    counts_df = count_tokens(
        make_dirty_df(make_documents_df(spark, ["ab cc", None])), TOKEN_SCORES
    )
    assert_same_rows(counts_df, [(0, 2, 3, -5.5), (1, 0, 0, 0.0)] * 2)
    assert count_tokens(make_documents_df(spark, []), TOKEN_SCORES).count() == 0
