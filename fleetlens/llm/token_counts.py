"""Count tokens with a unigram model, without materializing the tokens."""

import math
from array import array
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fleetlens.llm.batches import (
    WordCache,
    lengths_to_offsets,
    cache_per_worker,
    split_text_batches,
)
from fleetlens.llm.corpus import select_texts, resolve_tokenizer_path

# SentencePiece's word boundary marker, and the penalty it subtracts from the lowest piece score
# to score an unknown character.
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0

_CODE_POINT_BITS = 21


def piece_scores(model: str = "piece_bpe_32k.model") -> dict[str, float]:
    """Return the log probability of each non-special piece in a SentencePiece model.

    Unigram models store these directly. BPE models store only integer ranks, which are converted to
    probabilities using Zipf's law, so the resulting token counts only approximate the BPE counts.
    """
    processor = SentencePieceProcessor(model_file=resolve_tokenizer_path(model))
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in range(len(processor))
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def count_tokens(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Count the tokens in each text's most probable segmentation into the pieces in `scores`.

    Text is split on every space into pre-tokens, each prefixed with `WORD_START`. Out-of-vocabulary
    characters fall back to one token per UTF-8 byte. Ties between segmentations are broken in favor
    of fewer tokens. No shuffle is required.

    Returns one row per input row, including duplicates: `doc_id`, `n_pretokens`, `n_tokens` and the
    segmentation's `log_probability`. All three metrics are 0 for null or empty text, and long text
    is not truncated. Rows with a null id are dropped, other columns are ignored, and empty input
    produces an empty result.
    """
    get_word_cache = cache_per_worker(
        docs.sparkSession,
        dict(scores),
        lambda vocab: WordCache(UnigramModel(vocab).terminals),
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_cache = get_word_cache()
        for batch in split_text_batches(batches):
            has_text = pc.binary_length(batch["text"]).to_numpy() > 0
            pretokens = pc.split_pattern(batch["text"].filter(has_text), " ")
            pretoken_counts = np.zeros(len(batch), np.int64)
            pretoken_counts[has_text] = pretokens.value_lengths().to_numpy()
            token_counts, log_probs = word_cache(pretokens.flatten()).flatten()
            row_idx = np.repeat(np.arange(len(batch)), pretoken_counts)
            doc_log_probs = np.bincount(row_idx, log_probs.to_numpy(), len(batch))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_pretokens": pretoken_counts,
                    "n_tokens": np.diff(
                        lengths_to_offsets(token_counts.to_numpy())[
                            lengths_to_offsets(pretoken_counts)
                        ]
                    ),
                    "log_probability": doc_log_probs.astype(np.float64),
                }
            )

    schema = "doc_id long, n_pretokens long, n_tokens long, log_probability double"
    return select_texts(docs).mapInArrow(count_partition_tokens, schema)


class UnigramModel:
    """A vocabulary stored as a trie of reversed pieces, to find all pieces ending at a position."""

    def __init__(self, scores: Mapping[str, float]):
        self.unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.endings: dict = {}
        for piece, score in scores.items():
            node = self.endings
            for character in reversed(piece):
                node = node.setdefault(character, {})
            node[None] = score

    def terminals(self, words: list[str]) -> pa.StructArray:
        """Return each word's token count and best score, using a shared prefix trie."""
        trie = PrefixTrie(self)
        nodes = np.array([trie.insert(WORD_START + word) for word in words], np.int64)
        columns = [np.asarray(values)[nodes] for values in (trie.tokens, trie.scores)]
        return pa.StructArray.from_arrays(columns, ["tokens", "score"])


class PrefixTrie:
    """A trie of pre-tokens. Each node stores the Viterbi score and token count of its prefix.

    Both depend only on the node's ancestors, so they are computed once, when the node is created.
    """

    def __init__(self, model: UnigramModel):
        self._model = model
        self._children: dict[int, int] = {}
        self.scores = array("d", [0.0])
        self.tokens = array("q", [0])

    def insert(self, pretoken: str) -> int:
        """Add a pre-token and return its terminal node."""
        children, node, path = self._children, 0, [0]
        for character in pretoken:
            edge = node << _CODE_POINT_BITS | ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._extend(pretoken, path)
            path.append(node)
        return node

    def _extend(self, pretoken: str, path: list[int]) -> int:
        scores = self.scores
        token_counts = self.tokens
        suffix_node = self._model.endings
        last = len(path) - 1
        best_score, best_count = -math.inf, 0
        if None not in suffix_node.get(pretoken[last], ()):
            best_score = scores[path[last]] + self._model.unknown_score
            best_count = token_counts[path[last]] + len(pretoken[last].encode())
        for start in range(last, -1, -1):
            suffix_node = suffix_node.get(pretoken[start])
            if suffix_node is None:
                break
            if None in suffix_node:
                prev = path[start]
                score = scores[prev] + suffix_node[None]
                if score > best_score or (
                    score == best_score and token_counts[prev] < best_count
                ):
                    best_score = score
                    best_count = token_counts[prev] + 1
        scores.append(best_score)
        token_counts.append(best_count)
        return len(scores) - 1
