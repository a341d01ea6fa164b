"""An inverted index over hashed keys, used to find keys shared by multiple documents."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import find_run_bounds, splitmix64_mix, split_text_batches
from fleetlens.llm.buckets import Records, choose_bucket_count, hash_to_bucket

# A key is hot if it would fill this fraction of a bucket. The sample is sized so that such a key
# is expected to appear `_MIN_SAMPLE_COUNT` times.
_HOT_KEY_FRACTION = 0.25
_MIN_SAMPLE_COUNT = 8


class Postings(NamedTuple):
    """Occurrences of 64-bit keys. Each tag identifies the key's location within its document."""

    key: np.ndarray
    doc_id: np.ndarray
    tag: np.ndarray


Extractor = Callable[[pa.RecordBatch], Postings]


@dataclass(frozen=True)
class KeyLayout:
    """Hash bucketing of keys, plus the hot keys (`heavy`) that must be salted across buckets.

    Hot keys are detected by sampling, and there are at most a few per bucket. False positives and
    false negatives affect only load balancing, never the result.
    """

    buckets: int
    heavy: np.ndarray

    @classmethod
    def plan(
        cls, texts_df: DataFrame, extract: Extractor, estimated_postings: float
    ) -> Self:
        """Choose a bucket count for `estimated_postings` and sample `texts_df` for hot keys."""
        base_layout = cls(
            choose_bucket_count(texts_df, estimated_postings), np.empty(0, np.int64)
        )
        hot_key_threshold = _HOT_KEY_FRACTION * estimated_postings / base_layout.buckets

        def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for postings in map(extract, split_text_batches(batches)):
                yield pa.record_batch(
                    {
                        "key": base_layout.shortened(postings.key),
                        "doc_id": postings.doc_id,
                    }
                )

        hot_keys_df = (
            texts_df.sample(
                _MIN_SAMPLE_COUNT / max(hot_key_threshold, _MIN_SAMPLE_COUNT), seed=0
            )
            .mapInArrow(extract_keys, "key long, doc_id long")
            .groupBy("key")
            .agg(F.count_distinct("doc_id").alias("documents"))
            .filter(F.col("documents") >= _MIN_SAMPLE_COUNT)
        )
        return replace(
            base_layout, heavy=np.sort(hot_keys_df.toArrow()["key"].to_numpy())
        )

    def shortened(self, keys: np.ndarray) -> np.ndarray:
        """Shorten each key to its bucket id and low 32 bits. Collisions only add candidates."""
        return (hash_to_bucket(keys, self.buckets) << 32) | (
            keys.view(np.int64) & 0xFFFFFFFF
        )

    def is_heavy(self, short_keys: np.ndarray) -> np.ndarray:
        if not len(self.heavy):
            return np.zeros(len(short_keys), bool)
        return self.heavy[np.searchsorted(self.heavy[:-1], short_keys)] == short_keys

    def index(self, texts_df: DataFrame, extract: Extractor) -> Records:
        """Partition postings into buckets, salting hot keys by `doc_id` across all buckets."""

        def assign_buckets(batch: pa.RecordBatch) -> pa.Table:
            postings = extract(batch)
            keys = self.shortened(postings.key)
            buckets = keys >> 32
            hot_idx = np.flatnonzero(self.is_heavy(keys))
            buckets[hot_idx] = hash_to_bucket(
                splitmix64_mix(keys[hot_idx] + postings.doc_id[hot_idx]), self.buckets
            )
            return pa.table(
                {"bucket": buckets, **postings._replace(key=keys)._asdict()}
            )

        return Records.of(texts_df, assign_buckets, Postings._fields, self.buckets)

    def shared(self, bucket: pa.Table) -> Postings:
        """Return a bucket's postings for hot or multi-document keys, sorted by shortened key."""
        keys, doc_ids, tags = (bucket[name].to_numpy() for name in Postings._fields)
        order = np.argsort(keys)
        is_duplicate = np.diff(keys[order], prepend=-1) == 0
        order = order[
            is_duplicate | np.roll(is_duplicate, -1) | self.is_heavy(keys)[order]
        ]
        keys, doc_ids = keys[order], doc_ids[order]
        starts, stops = find_run_bounds(keys)
        is_other_doc = doc_ids != np.repeat(doc_ids[starts], stops - starts)
        is_shared = np.logical_or.reduceat(is_other_doc, starts) | self.is_heavy(
            keys[starts]
        )
        shared_mask = np.repeat(is_shared, stops - starts)
        return Postings(
            keys[shared_mask], doc_ids[shared_mask], tags[order[shared_mask]]
        )
