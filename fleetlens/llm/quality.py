"""Quality filtering based on text statistics and per-host boilerplate detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.evaluation import evaluate_once
from fleetlens.llm.corpus import (
    IRREGULAR_WHITESPACE_PATTERN,
    text_hash,
    select_texts,
    unwrap_documents,
)
from fleetlens.operators.joins import Lookup
from fleetlens.sources.workspace import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"

_JOIN_KEYS = ["doc_id", "text_hash"]
_LINE_TEXT_KEYS = ["line_hash", "text_hash"]


def quality_report(
    docs_df: DataFrame,
    host: str = "source",
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_line_documents: int = 5,
    min_left_percent: int = 50,
    near_copy_percent: int = 80,
) -> DataFrame:
    """Evaluate each document's quality from its text statistics and its host's boilerplate.

    `base_failed` flags texts with fewer than `min_words` words, or with more than
    `max_repeat_percent` of their words in repeated trigrams. A line is boilerplate if, after
    normalising case, whitespace and digits, it appears in more than `max_line_documents` distinct
    texts from the same host, regardless of host size. A document is `depleted` if less than
    `min_left_percent` of its words remain after boilerplate removal, and `kept` if it has neither
    flag.

    Duplicates must not cause each other to be dropped, or to lose lines in a way that hides them
    from deduplication. Exact duplicates count as one text. Among the texts containing a line, near
    duplicates are those that reach `near_copy_percent` in both length ratio and bigram Jaccard
    similarity with the representative text (closest to the mean length, ties broken by `doc_id`).
    They keep the line if counting them as one brings it within the limit, or if they make up at
    least that percentage of its texts. Results therefore depend on the texts that share a line,
    never on host size.

    Returns one row per input row, including duplicates: `doc_id`, the statistics, the quality
    flags, the input row as `document`, and `clean_text`, which is null if no line was removed. Null
    or empty texts have no words and fail, and long texts are evaluated in full. Documents with a
    null host are grouped as one host, and rows with a null id are dropped. Other columns may have
    any name, and empty input produces an empty result.
    """
    texts_df = select_texts(
        docs_df, host=F.xxhash64(host), document=F.struct("*")
    ).select("*", text_hash())
    repeated_df = _find_repeated_lines(
        materialize(_explode_hashed_lines(texts_df)), max_line_documents
    )
    exempt_df = _find_near_duplicate_lines(
        repeated_df, texts_df, max_line_documents, near_copy_percent
    )
    removal_lookup = Lookup.computed(
        Lookup.computed(exempt_df)
        .join(repeated_df, _LINE_TEXT_KEYS, "left_anti")
        .groupBy(*_JOIN_KEYS)
        .agg(F.collect_set(F.struct("line_no", "line_words")).alias("removed"))
    )
    removed_words = F.expr(
        "aggregate(removed.line_words, 0L, (total, words) -> total + words)"
    )
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    remaining_words = n_words - F.col("n_removed_words")
    return (
        _with_statistics(
            removal_lookup.join_balanced(texts_df, _JOIN_KEYS, "left", sparse=True)
        )
        .withColumn("base_failed", (n_words < min_words) | too_repetitive)
        .withColumn(
            "n_removed_lines",
            F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
        )
        .withColumn("n_removed_words", F.coalesce(removed_words, F.lit(0)))
        .withColumn("depleted", 100 * remaining_words < min_left_percent * n_words)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
        .transform(_with_clean_text)
        .drop("removed")
    )


def filter_quality(
    docs_df: DataFrame, host: str = "source", **thresholds: float
) -> DataFrame:
    """Return documents that pass `quality_report`, in the input schema and without boilerplate."""
    return unwrap_documents(
        quality_report(docs_df, host, **thresholds).filter("kept"), F.col("clean_text")
    )


def _explode_hashed_lines(texts_df: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with a `line_hash` of the host and normalised line."""
    doc_cols = (*_JOIN_KEYS, "size")
    lines_df = texts_df.withColumn("size", F.octet_length("text").cast("long")).select(
        *doc_cols, "host", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    trimmed_line = F.trim(F.regexp_replace("line", IRREGULAR_WHITESPACE_PATTERN, " "))
    normalized_line = F.regexp_replace(F.lower(trimmed_line), "[0-9]+", "0")
    n_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    line_cols = F.xxhash64("host", "line").alias("line_hash"), (n_spaces + 1).alias(
        "line_words"
    )
    return (
        lines_df.select(
            *doc_cols, "host", "line_no", evaluate_once(normalized_line).alias("line")
        )
        .filter("line != ''")
        .select(*doc_cols, "line_no", *line_cols)
    )


def _find_repeated_lines(lines_df: DataFrame, max_documents: int) -> DataFrame:
    """Return the rows for lines that appear in more than `max_documents` distinct texts.

    Adds the count (`texts`) and `total_size` of those texts. Deduplicating before counting spreads
    a hot line across all tasks, which avoids skew.
    """
    by_line = lines_df.select(*_LINE_TEXT_KEYS, "size").distinct().groupBy("line_hash")
    counts_df = by_line.agg(
        F.count("*").alias("texts"), F.sum("size").alias("total_size")
    )
    frequent_lookup = Lookup.computed(counts_df.filter(F.col("texts") > max_documents))
    return materialize(frequent_lookup.join(lines_df, ["line_hash"]))


def _find_near_duplicate_lines(
    repeated_df: DataFrame, texts_df: DataFrame, max_documents: int, percent: int
) -> DataFrame:
    """Return the (line, text) pairs exempt from boilerplate removal as near duplicates.

    Texts that only share a footer usually fail the length filter, so few need a bigram comparison.
    """

    def filter_exempt_lines(duplicates_df: DataFrame) -> DataFrame:
        duplicates_df = materialize(duplicates_df)
        is_exempt = (
            f"texts - count < {max_documents} OR 100 * count >= {percent} * texts"
        )
        lines_df = duplicates_df.groupBy("line_hash", "texts").count().filter(is_exempt)
        return Lookup.computed(lines_df).join(duplicates_df, ["line_hash"], "left_semi")

    size = F.col("size")
    typical_size = F.col("typical_size")
    line_texts = repeated_df.groupBy(*_LINE_TEXT_KEYS, "size", "texts", "total_size")
    line_texts = materialize(line_texts.agg(F.min("doc_id").alias("doc_id")))
    distance_to_mean = F.struct(
        F.abs(size * F.col("texts") - F.col("total_size")), "doc_id"
    )
    representatives = [
        F.min_by(name, distance_to_mean).alias(f"typical_{name}")
        for name in ("doc_id", "size")
    ]
    representatives = Lookup.computed(
        line_texts.groupBy("line_hash").agg(*representatives)
    )
    has_similar_size = 100 * F.least(size, typical_size) >= percent * F.greatest(
        size, typical_size
    )
    candidates_df = filter_exempt_lines(
        representatives.join(line_texts, ["line_hash"]).filter(has_similar_size)
    )
    pair_keys = ["doc_id", "typical_doc_id"]
    similar_lookup = Lookup.computed(
        _filter_similar_pairs(
            candidates_df.select(*pair_keys).distinct(), texts_df, percent
        )
    )
    return filter_exempt_lines(
        similar_lookup.join(candidates_df, pair_keys, "left_semi")
    ).select(*_LINE_TEXT_KEYS)


def _filter_similar_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, percent: int
) -> DataFrame:
    """Keep document pairs whose word bigrams have a Jaccard similarity of at least `percent`%."""

    def with_bigrams(ids_df: DataFrame) -> DataFrame:
        df = Lookup.computed(ids_df).join_balanced(
            texts_df.select("doc_id", "text"), ["doc_id"]
        )
        df = df.withColumn("words", evaluate_once(_extract_words()))
        hashes = F.expr(
            "zip_with(words, slice(words, 2, size(words)), (a, b) -> xxhash64(a, b))"
        )
        return df.select(
            *ids_df.columns, evaluate_once(F.array_distinct(hashes)).alias("own")
        )

    representatives = with_bigrams(
        pairs_df.selectExpr("typical_doc_id AS doc_id").distinct()
    )
    representatives = Lookup.computed(
        representatives.distinct().toDF("typical_doc_id", "other")
    )
    joined_df = representatives.join(
        with_bigrams(pairs_df), ["typical_doc_id"], like=pairs_df
    )
    overlap, union_size = (
        F.size(set_op("own", "other")) for set_op in (F.array_intersect, F.array_union)
    )
    return joined_df.filter(100 * overlap >= percent * union_size).select(
        *pairs_df.columns
    )


def _extract_words() -> Column:
    return F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)


def _with_statistics(texts_df: DataFrame) -> DataFrame:
    non_blank_lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    statistics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_window_words(F.col("windows")),
    }
    return (
        texts_df.withColumn("words", evaluate_once(_extract_words()))
        .withColumn("windows", evaluate_once(_sorted_windows(F.col("words"))))
        .withColumn("lines", non_blank_lines)
        .select(
            "doc_id",
            "document",
            "removed",
            *[value.cast("long").alias(name) for name, value in statistics.items()],
        )
    )


def _sorted_windows(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so that duplicates are adjacent.

    The last two trigrams of a text are null-padded, so they never match another.
    """
    n_words = F.size(words)
    return F.sort_array(
        F.arrays_zip(
            words.alias("first"),
            F.slice(words, 2, n_words).alias("second"),
            F.slice(words, 3, n_words).alias("third"),
            F.sequence(F.lit(1), n_words).alias("at"),
        ).cast("array<struct<first: string, second: string, third: string, at: int>>")
    )


def _count_repeated_window_words(windows: Column) -> Column:
    def get_repeated_positions(left: Column, right: Column) -> Column:
        same_third, same_second, same_first = (
            left[field] == right[field] for field in ("third", "second", "first")
        )
        positions = [
            start + offset for start in (left.at, right.at) for offset in range(3)
        ]
        return F.when(same_third & same_second & same_first, F.array(*positions))

    repeated_positions = F.zip_with(
        windows, F.slice(windows, 2, F.size(windows)), get_repeated_positions
    )
    return F.size(F.array_distinct(F.flatten(F.array_compact(repeated_positions))))


def _with_clean_text(rows: DataFrame) -> DataFrame:
    line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed.line_no"
    )
    remaining_lines = F.transform(line_numbers, lambda line_no: F.col("lines")[line_no])
    lines = F.when(F.col("removed").isNotNull(), F.split("document.text", "\n"))
    rows = rows.withColumn("lines", lines).withColumn(
        "clean_text", F.array_join(remaining_lines, "\n")
    )
    return rows.drop("lines")
