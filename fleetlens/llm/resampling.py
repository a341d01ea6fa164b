"""Importance resampling to select documents that resemble a target corpus.

Follows Xie et al. (2023): unigrams and bigrams are hashed into buckets, each document is weighted
by the target-to-corpus likelihood ratio of its buckets, and Gumbel top-k sampling selects documents
without replacement. Weights and noise are fixed-point integers, in thousandths of a nat, so the
sample does not depend on summation order.
"""

import json
import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat
from typing import Self
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import split_text_batches
from fleetlens.llm.corpus import wrap_documents, select_texts, unwrap_documents
from fleetlens.llm.ordering import add_row_number
from fleetlens.operators.joins import Lookup
from fleetlens.sources import files
from fleetlens.sources.workspace import materialize

_SCALE = 1000

# Bounds the size of both the counts collected to the driver and the gains sent to every task.
_MAX_BUCKETS = 1 << 22

# Approximate size of the text segment whose words and features a task holds in memory at once.
_STRETCH_BYTES = 1 << 18

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALISED = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target to corpus frequency, scaled and floored to integers.

    Features are space-joined n-grams of 1 to `max_words` words, bucketed by CRC-32 modulo the
    bucket count. Words are sequences of letters, digits and non-ASCII characters, with A-Z
    lowercased. Null texts have no words, and long texts are not truncated.
    """

    gains: np.ndarray
    max_words: int

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        target: DataFrame,
        *,
        buckets: int = 10_000,
        max_words: int = 2,
    ) -> Self:
        """Fit the model on the feature counts of every row's `text`, including duplicate rows.

        Counts use add-one smoothing, so an empty table yields a uniform distribution.
        """
        if not 1 <= buckets <= _MAX_BUCKETS or max_words < 1:
            raise ValueError(
                f"buckets must be from 1 to {_MAX_BUCKETS}, and max_words at least 1"
            )
        corpus_counts, target_counts = (
            _count_features_by_bucket(rows, buckets, max_words) + 1
            for rows in (corpus, target)
        )
        ratios = (target_counts * float(corpus_counts.sum())) / (
            corpus_counts * float(target_counts.sum())
        )
        return cls(
            np.array([math.floor(_SCALE * math.log(ratio)) for ratio in ratios]),
            max_words,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save` in any session."""
        payload = json.loads(files.read_text(spark, path))
        return cls(np.array(payload["gains"], np.int64), payload["max_words"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new JSON file so later batches are weighted consistently without refitting."""
        if files.exists(spark, path):
            raise FileExistsError(f"{path} already exists")
        payload = {"max_words": self.max_words, "gains": self.gains.tolist()}
        files.write_text(spark, path, json.dumps(payload))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Compute `n_words`, `n_features` and `weight` (floored mean gain, or 0) per document."""
        gains, max_words = self.gains, self.max_words

        def compute_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                results = [
                    _compute_text_weight(text, gains, max_words)
                    for text in _texts_as_bytes(batch)
                ]
                columns = [batch["doc_id"], *map(pa.array, zip(*results))]
                yield pa.record_batch(
                    columns, ["doc_id", "n_words", "n_features", "weight"]
                )

        schema = "doc_id long, n_words long, n_features long, weight long"
        measures = F.max(F.struct("n_words", "n_features", "weight")).alias("measures")
        by_document = (
            select_texts(docs).mapInArrow(compute_weights, schema).groupBy("doc_id")
        )
        return by_document.agg(measures).select("doc_id", "measures.*")


def importance_ranks(
    docs: DataFrame,
    model: ImportanceModel,
    *,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Sample and rank `percent` of the documents with at least `min_words` words, rounding down.

    Returns the columns of `ImportanceModel.weigh` plus `score` and `rank`. The score is the weight
    plus noise that depends only on `seed` and the id. Ranks start at 1, ordered by descending score
    and then ascending id, and are null for unsampled documents. Null or empty texts have no features
    and a weight of 0. Rows are deduplicated by id, and rows with a null id are dropped. Other
    columns are ignored, and empty input produces an empty result.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    scored = materialize(
        model.weigh(docs).withColumn("score", F.col("weight") + _gumbel_noise(seed))
    )
    is_eligible = F.col("n_words") >= min_words
    eligible = scored.filter(is_eligible)
    is_sampled = is_eligible & top_k_condition(
        eligible, percent * eligible.count() // 100
    )
    ranked = add_row_number(
        scored.filter(is_sampled), "rank", F.desc("score"), F.asc("doc_id")
    )
    return ranked.unionByName(scored.filter(~is_sampled), allowMissingColumns=True)


def resample(docs: DataFrame, target: DataFrame, **sampling_options: int) -> DataFrame:
    """Return the original rows of the documents that `importance_ranks` samples for `target`."""
    ranks = importance_ranks(
        docs, ImportanceModel.fit(docs, target), **sampling_options
    )
    sampled_ids = Lookup.computed(ranks.filter("rank IS NOT NULL").select("doc_id"))
    return unwrap_documents(
        sampled_ids.join_balanced(wrap_documents(docs), ["doc_id"], "left_semi")
    )


def top_k_condition(scored: DataFrame, count: int) -> Column:
    """Build a predicate for the top `count` rows by `score`, breaking ties by smallest `doc_id`.

    `scored` must be materialized and have at least `count` rows, with distinct ids. The cutoff is
    found by counting rather than sorting.
    """
    if count == 0:
        return F.lit(False)
    score, doc_id = F.col("score"), F.col("doc_id")
    cutoff, num_higher = _find_kth_largest(scored.select(score.alias("value")), count)
    # Bitwise NOT reverses the id order and, unlike negation, cannot overflow.
    tied = scored.filter(score == cutoff).select(F.bitwise_not(doc_id).alias("value"))
    inverted_id, _ = _find_kth_largest(tied, count - num_higher)
    return (score > cutoff) | ((score == cutoff) & (doc_id <= ~inverted_id))


def _find_kth_largest(values: DataFrame, place: int) -> tuple[int, int]:
    """Return the `place`-th largest integer `value` and the number of values greater than it.

    Uses binary search, with each job counting the values above the midpoint. The same job finds
    the nearest value on either side, so gaps in the range need no extra jobs.
    """
    value, num_higher = F.col("value"), 0
    low, high = values.agg(F.min(value), F.max(value)).first()
    while low < high:
        is_above = value > (low + high) // 2
        nearest = F.min(F.when(is_above, value)), F.max(F.when(~is_above, value))
        in_range = values.filter(value.between(low, high))
        num_above, min_above, max_below = in_range.agg(
            F.count_if(is_above), *nearest
        ).first()
        if num_higher + num_above >= place:
            low = min_above
        else:
            high = max_below
            num_higher = num_higher + num_above
    return low, num_higher


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_SCALE * F.ln(-F.ln(uniform)))


def _count_features_by_bucket(
    rows: DataFrame, buckets: int, max_words: int
) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for text in chain.from_iterable(
            map(_texts_as_bytes, split_text_batches(batches))
        ):
            for _, hashes in _hash_features_by_segment(text, max_words):
                np.add.at(counts, hashes % buckets, 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "features": counts[nonempty_buckets]}
        )

    texts = rows.select("text").filter("text IS NOT NULL")
    by_bucket = texts.mapInArrow(count_features, "bucket long, features long").groupBy(
        "bucket"
    )
    bucket_counts = by_bucket.agg(F.sum("features").alias("features")).toArrow()
    totals = np.zeros(buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["features"].to_numpy()
    return totals


def _compute_text_weight(
    text: bytes, gains: np.ndarray, max_words: int
) -> tuple[int, int, int]:
    """Return the word count, feature count and floored mean gain of a text."""
    n_words = n_features = total_gain = 0
    for word_count, hashes in _hash_features_by_segment(text, max_words):
        n_words += word_count
        n_features += len(hashes)
        total_gain += int(gains[hashes % len(gains)].sum())
    return n_words, n_features, total_gain // max(n_features, 1)


def _hash_features_by_segment(
    text: bytes, max_words: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each text segment's word count and the CRC-32 hashes of the n-grams ending in it.

    Each checksum extends that of its (n-1)-gram prefix, so n-gram strings are never built.
    """
    text = text.translate(_NORMALISED)
    start = 0
    overlap = []
    while start < len(text):
        stop = text.find(b" ", start + _STRETCH_BYTES) + 1 or len(text)
        words = overlap + text[start:stop].split()
        ngram_hashes = list(map(crc32, words))
        hashes = ngram_hashes[len(overlap) :]
        for offset in range(1, max_words):
            ngram_hashes = list(
                map(crc32, words[offset:], map(crc32, repeat(b" "), ngram_hashes))
            )
            hashes += ngram_hashes[max(len(overlap) - offset, 0) :]
        yield len(words) - len(overlap), np.fromiter(hashes, np.int64, len(hashes))
        start = stop
        overlap = words[max(len(words) - max_words + 1, 0) :]


def _texts_as_bytes(batch: pa.RecordBatch) -> list[bytes]:
    return batch["text"].cast(pa.large_binary()).to_pylist()
