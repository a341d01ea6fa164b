"""Detect and remove benchmark contamination in training documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.evaluation import evaluate_once
from fleetlens.llm.corpus import (
    ascii_lower,
    wrap_documents,
    text_hash,
    select_texts,
    unwrap_documents,
)
from fleetlens.operators.joins import Lookup
from fleetlens.settings import Setting
from fleetlens.sources.workspace import materialize

# Approximate size of one broadcast shard of the benchmark hashes. Each executor holds all shards.
HASH_SET_BYTES = Setting("spark.fleetlens.llm.hashSetBytes", 64 * 1024 * 1024)

# Non-alphanumeric ASCII characters. Every other character is treated as part of a word.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

_JOIN_KEYS = ("doc_id", "text_hash")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 13, min_hit_percent: int = 5
) -> DataFrame:
    """Find the words in each document that are covered by a benchmark n-gram.

    `benchmark` has `item_id` and `text`. Words are runs of letters and digits, compared ignoring
    ASCII case. A window (n-gram) is `window` consecutive words of an item, or the whole item if it
    is shorter. Items without words have no windows. Items without an id match but are not listed.

    Document windows are looked up in a broadcast set of the benchmark's 8-byte hashes, regardless
    of its size. Only hash matches are shuffled, and these are then verified against the actual
    words. Shorter windows are checked only where the prefix of a short item matches.

    Returns one row per distinct document: `doc_id`, `text_hash`, `n_words`, `n_hit`, the sorted
    `hit_words` (zero-based positions) and `item_ids`, and `contaminated`, which is true if at least
    one word and at least `min_hit_percent` of all words match. Null texts have no words, long texts
    are not truncated, and rows without an id are dropped. Other columns may have any name. An empty
    corpus yields no rows, and an empty benchmark yields no hits.
    """
    items = benchmark.select("item_id", _extract_words("text")).filter(
        F.size("words") > 0
    )
    item_windows = _add_hashed_windows(
        _explode_window_starts(items, window), F.lit(window)
    )
    texts = (
        select_texts(docs)
        .select("*", text_hash())
        .select(*_JOIN_KEYS, _extract_words("text"))
    )
    texts = texts.withColumn("n_words", F.size("words").cast("long"))
    item_hashes = Lookup.computed(item_windows.select("hash").distinct())
    # Keep the first row of every document so that documents without hits are reported too.
    candidates = materialize(
        _broadcast_lookup(
            _generate_candidate_windows(texts, items, window),
            item_hashes,
            "hash",
            "found",
        )
        .filter("found IS NOT NULL OR start = 0")
        .withColumn("window", F.when(F.isnotnull("found"), F.col("window")))
        .select(
            *_JOIN_KEYS,
            "n_words",
            "start",
            "found",
            F.size("window").alias("length"),
            _window_phrase(),
        )
    )
    matched_hashes = Lookup.computed(
        candidates.selectExpr("found AS hash").dropna().distinct()
    )
    by_phrase = matched_hashes.join(item_windows, ["hash"], "left_semi").groupBy(
        _window_phrase()
    )
    phrases = Lookup.computed(by_phrase.agg(F.collect_set("item_id").alias("items")))
    joined = phrases.join(candidates, ["phrase"], "left", sparse=True)
    is_hit = F.col("items").isNotNull()
    positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    report = (
        joined.filter(is_hit | (F.col("start") == 0))
        .groupBy(*_JOIN_KEYS, "n_words")
        .agg(
            _sorted_union(F.collect_list(F.when(is_hit, positions))).alias("hit_words"),
            _sorted_union(F.collect_set("items")).alias("item_ids"),
        )
        .withColumn("n_hit", F.size("hit_words").cast("long"))
    )
    meets_threshold = 100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    return report.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that `contamination_report` flags, leaving the rest unchanged."""
    report = contamination_report(docs, benchmark, **options)
    contaminated = Lookup.computed(report.filter("contaminated").select(*_JOIN_KEYS))
    return unwrap_documents(
        contaminated.join_balanced(wrap_documents(docs), _JOIN_KEYS, "left_anti")
    )


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 13
) -> DataFrame:
    """Remove matched words and their trailing separators from each text, keeping all rows."""
    report = contamination_report(docs, benchmark, window=window)
    hits = Lookup.computed(report.filter("n_hit > 0").select(*_JOIN_KEYS, "hit_words"))
    text = F.when(F.col("hit_words").isNotNull(), F.col("document.text"))
    tokens = F.regexp_extract_all(text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    joined = hits.join_balanced(wrap_documents(docs), _JOIN_KEYS, "left")
    joined = joined.withColumn("pieces", evaluate_once(tokens))
    positions = F.array_except(F.sequence(F.lit(0), F.size("pieces") - 1), "hit_words")
    cleaned = F.array_join(
        F.transform(positions, lambda position: F.col("pieces")[position]), ""
    )
    return unwrap_documents(
        joined, F.concat(F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0), cleaned)
    )


def _extract_words(text_col: str) -> Column:
    words = F.regexp_extract_all(
        ascii_lower(F.col(text_col)), F.lit(f"[^{_SEPARATORS}]+"), 0
    )
    return evaluate_once(words).alias("words")


def _window_phrase() -> Column:
    return F.concat_ws(" ", "window").alias("phrase")


def _explode_window_starts(df: DataFrame, min_words: int) -> DataFrame:
    """Emit a row per `start` with at least `min_words` words left. Shorter texts get one row."""
    last_start = F.greatest(F.size("words") - min_words, F.lit(0))
    return df.withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))


def _add_hashed_windows(starts: DataFrame, length: Column) -> DataFrame:
    """Add the `window` of up to `length` words at each start, and its `hash`."""
    window = F.slice("words", F.col("start") + 1, length)
    return starts.withColumn("window", window).withColumn("hash", F.xxhash64("window"))


def _generate_candidate_windows(
    texts: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """Generate a full window per start, plus shorter ones where a short item's prefix matches."""
    n_words = F.size("words")
    min_length = min(items.agg(F.min(n_words)).first()[0] or window, window)
    starts = _explode_window_starts(texts, min_length)
    if min_length == window:
        return _add_hashed_windows(starts, F.lit(window))
    short_items = _add_hashed_windows(
        items.filter(n_words < window).withColumn("start", F.lit(0)), F.lit(min_length)
    )
    lengths = F.array_append(F.collect_set(n_words), window).alias("lengths")
    prefixes = Lookup.computed(short_items.groupBy("hash").agg(lengths))
    joined = _broadcast_lookup(
        _add_hashed_windows(starts, F.lit(min_length)), prefixes, "lengths", "lengths"
    )
    candidates = joined.withColumn(
        "length", F.explode(F.coalesce("lengths", F.lit([window])))
    )
    return _add_hashed_windows(candidates, F.col("length"))


def _broadcast_lookup(
    df: DataFrame, lookup: Lookup, value_col: str, output_col: str
) -> DataFrame:
    """Look up `value_col` by `hash` and add it as `output_col`, without shuffling `df`.

    The lookup table is broadcast in shards, with the shard count based on its measured size.
    """
    num_shards = lookup.size // HASH_SET_BYTES.of(df.sparkSession) + 1
    joined, shard_value_cols = df, []
    for shard_id in range(num_shards):
        shard = lookup.rows.filter(F.pmod("hash", F.lit(num_shards)) == shard_id)
        shard = shard.toDF(*[f"{column}_{shard_id}" for column in shard.columns])
        joined = joined.join(
            F.broadcast(shard), F.col("hash") == F.col(f"hash_{shard_id}"), "left"
        )
        shard_value_cols.append(f"{value_col}_{shard_id}")
    return joined.select(*df.columns, F.coalesce(*shard_value_cols).alias(output_col))


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))
