"""Queries that run each operator on a full source table and report counts and digests.

The digests allow two runs to be compared without comparing their full texts.
"""

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlens.llm.batches import split_text_batches
from fleetlens.llm.chat import (
    format_conversations,
    parse_conversations,
    turn_section_index,
)
from fleetlens.llm.corpus import IRREGULAR_WHITESPACE_PATTERN, read_corpus_table
from fleetlens.llm.decontamination import contamination_report
from fleetlens.llm.jaccard import cluster_near_duplicates
from fleetlens.llm.merkle import Manifest
from fleetlens.llm.packing import ID_TYPE, pack_documents
from fleetlens.llm.quality import quality_report
from fleetlens.llm.repeats import remove_repeats
from fleetlens.llm.resampling import ImportanceModel, importance_ranks
from fleetlens.llm.secret_scan import DETECTORS, secret_report
from fleetlens.llm.substrings import remove_repeated_windows
from fleetlens.llm.token_counts import count_tokens, piece_scores
from fleetlens.llm.warc_sink import write_warc
from fleetlens.llm.warc_source import read_warc
from fleetlens.operators.joins import Lookup
from fleetlens.sources.workspace import create_scratch_folder

_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def chat_digests(turns_df: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text decoded from their tokens.

    Hashing is sequential. Single-section conversations are hashed in the partition that formats
    them. Only the parts of longer conversations are shuffled, so one task can stream them in order.
    """
    section = turn_section_index()
    conversations_df = turns_df.groupBy("conv_id").agg(
        (F.min(section) < F.max(section)).alias("is_long")
    )
    long_lookup = Lookup.computed(conversations_df.where("is_long"))
    non_null_df = turns_df.where("conv_id IS NOT NULL")
    colocated_df = _round_trip_conversations(
        long_lookup.join(non_null_df, ["conv_id"], "left_anti")
    )
    long_turns_df = long_lookup.join(non_null_df, ["conv_id"], "left_semi")
    parts_df = _round_trip_conversations(
        long_turns_df.unionByName(turns_df.where("conv_id IS NULL"))
    )
    shuffled_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    schema = from_arrow_schema(_CHAT_DIGEST_SCHEMA)
    return colocated_df.union(shuffled_df).mapInArrow(_digest_conversations, schema)


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack the documents and return one row per piece, with a checksum of its packed token ids."""
    sequences_df = pack_documents(read_corpus_table(spark, source, "documents"))
    id_bytes = ID_TYPE.itemsize
    token_ids = F.substring(
        "input_ids", F.col("offset") * id_bytes + 1, F.col("length") * id_bytes
    )
    return sequences_df.select("sequence_id", "input_ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def shingle_classes(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, source, "documents"), width=3, percent=90
    )


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's tokens using the unigram model of the default vocabulary."""
    return count_tokens(read_corpus_table(spark, source, "documents"), piece_scores())


def removed_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, and hash the remaining text."""
    return remove_repeats(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filters."""
    return quality_report(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def benchmark_hits(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matching item ids."""
    tables = (
        read_corpus_table(spark, source, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination_report(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Write the pages as WARC files, then read back, verify and summarise each record."""
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    write_warc(read_corpus_table(spark, source, "pages"), archive_dir)
    records_df = read_warc(
        spark, archive_dir, "record_type IN ('response', 'revisit')", verify=True
    )
    content_length = F.col("http_headers")["content-length"].cast("long")
    is_revisit = F.col("record_type") == "revisit"
    return records_df.select(
        _extract_page_id("record_id").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        _extract_page_id("refers_to").alias("refers_to"),
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts by kind and by verdict."""
    high_confidence_kinds = [
        detector.kind for detector in DETECTORS if detector.certain
    ]

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("spans", lambda span: span[field].isin(*values))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    def count_spans(field: str, value: str) -> Column:
        return F.size(filter_spans(field, value)).cast("long").alias(f"n_{value}")

    return secret_report(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        *[count_spans("kind", kind) for kind in high_confidence_kinds],
        F.sha2(format_spans(filter_spans("kind", *high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        *[count_spans("verdict", verdict) for verdict in ("live", "example")],
    )


def manifest_audit(docs_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Build a manifest of `docs_df` and verify each row of `delivered_df` by its Merkle proof."""
    siblings = F.transform("proof", lambda step: F.concat(step["left"], step["right"]))
    return (
        Manifest.build(docs_df)
        .verify(delivered_df)
        .withColumn("proof_sha256", F.sha2(F.concat_ws("", siblings), 256))
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            "proof_sha256",
            "folded_root",
            "verified",
        )
    )


def removed_windows(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words in repeated windows, and hash the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace("text", IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return remove_repeated_windows(
        read_corpus_table(spark, source, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def resampled_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Compute importance weights against the benchmark, and rank the sampled 25% of documents."""
    docs_df, target_df = (
        read_corpus_table(spark, source, name) for name in ("documents", "benchmark")
    )
    ranks_df = importance_ranks(docs_df, ImportanceModel.fit(docs_df, target_df))
    return ranks_df.select("doc_id", "n_features", "weight", "score", "rank")


def _extract_page_id(record_id_col: str) -> Column:
    return F.regexp_extract(record_id_col, r"<urn:page:(-?\d+)>", 1).cast("long")


def _round_trip_conversations(turns_df: DataFrame) -> DataFrame:
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parse_conversations(format_conversations(turns_df)).select(
        "conv_id",
        "section",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("text"),
        "loss_text",
        F.length("formatted").alias("formatted_chars"),
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_digest_row(conv_id: int | None, parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns_hash.update(part["text"].encode())
            loss_hash.update(part["loss_text"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["loss_text"])
            formatted_chars += part["formatted_chars"]
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    parts = chain.from_iterable(
        batch.to_pylist() for batch in split_text_batches(batches)
    )
    rows = (
        build_digest_row(*group)
        for group in groupby(parts, lambda part: part["conv_id"])
    )
    while batch := list(islice(rows, 10_000)):
        yield pa.record_batch(list(zip(*batch)), _CHAT_DIGEST_SCHEMA)
