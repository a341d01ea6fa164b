"""Detect credentials and distinguish live secrets from widely copied examples."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.evaluation import evaluate_once
from fleetlens.llm.corpus import (
    wrap_documents,
    text_hash,
    select_texts,
    unwrap_documents,
)
from fleetlens.operators.joins import Lookup
from fleetlens.sources.workspace import materialize


class Detector(NamedTuple):
    """A detection rule with a regex and a minimum secret length.

    The pattern must end with its only capture group, which holds the secret. Matches from a
    `certain` detector are always reported; others are reported only if they look live.
    """

    kind: str
    pattern: str
    min_length: int
    certain: bool


DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        True,
    ),
    Detector("access", r"(AKIA[A-Z0-9]+)", 16, True),
    Detector("hex", r"([0-9a-f]{32,})", 32, True),
    # Documented token prefixes for common hosted services.
    Detector(
        "prefixed",
        r"\b((?:gh[pousr]_|glpat-|xox[abp]-|[sr]k_live_|AIza)[\w-]+)",
        20,
        False,
    ),
    Detector("random", r"(?<![\w+/-])([\w+/-]{24,}={0,2})", 24, False),
)

# Keywords and repeated characters that indicate a placeholder value.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|(.)\1{5}"
)

# Generated tokens switch between digits, uppercase and lowercase far more often than identifiers.
_CHARACTER_RUN_PATTERN = "[0-9]+|[A-Z]+|[a-z]+"
_MIN_RUNS_PER_CHARACTER = 0.45

_JOIN_KEYS = ("doc_id", "text_hash")


def find_secret_candidates(
    docs: DataFrame,
    owner: str = "source",
    repository: str | None = None,
    *,
    max_owners: int = 2
) -> DataFrame:
    """Return one row per detector match, with corpus-wide owner and repository counts for its value.

    Matches are leftmost and non-overlapping within a kind. `start` and `end` are code point offsets
    of the full match, whose last `value_length` characters are the secret. Only the secret's hash
    is stored. The `verdict` is `example` if the owner and repository counts both exceed
    `max_owners`, `placeholder` if the value looks like a dummy, and `live` otherwise. `reported`
    is true for live matches and for all matches from `certain` detectors.

    Without a `repository` column, each distinct text counts as one repository, so mirrors of a
    leaked file do not cause its key to be classified as an example. Null owners count as one owner,
    and an owner's null repositories as one repository. Matches from duplicate rows are deduplicated.
    """
    repository_hash = (
        F.xxhash64(owner, repository) if repository else F.xxhash64("text")
    )
    matches = materialize(
        _extract_matches(
            select_texts(docs, owner=F.xxhash64(owner), repository=repository_hash)
        )
    )
    by_value = matches.filter("is_long_enough").groupBy("value_hash")
    value_counts = by_value.agg(
        F.count_distinct("owner").alias("n_owners"),
        F.count_distinct("repository").alias("n_repositories"),
    )
    shared_values = Lookup.computed(
        value_counts.filter("n_owners > 1 OR n_repositories > 1")
    )
    verdict = (
        F.when(F.least("n_owners", "n_repositories") > max_owners, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("placeholder")
    )
    return (
        shared_values.join(
            _resolve_match_offsets(matches), ["value_hash"], "left", like=matches
        )
        .fillna(1, ["n_owners", "n_repositories"])
        .withColumns({"kind": _get_detector_field("kind"), "verdict": verdict})
        .withColumn(
            "reported", _get_detector_field("certain") | (F.col("verdict") == "live")
        )
        .drop("looks_live")
    )


def secret_report(docs: DataFrame, *columns: str | None, **limits: int) -> DataFrame:
    """Return each row's `doc_id` and reported `spans`, sorted by start and then `DETECTORS` order.

    Arguments are forwarded to `find_secret_candidates`. Null or empty texts have no spans.
    """
    reported = find_secret_candidates(docs, *columns, **limits).filter("reported")
    span = F.struct(
        "start", "detector", "kind", "end", "verdict", "n_owners", "n_repositories"
    )
    spans = reported.groupBy(*_JOIN_KEYS).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    joined = wrap_documents(docs).join(spans.hint("merge"), list(_JOIN_KEYS), "left")
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_secrets(
    docs: DataFrame, *columns: str | None, mask: str = "[REDACTED]", **limits: int
) -> DataFrame:
    """Replace each live secret with `mask`, returning all rows with a non-null id.

    Widely copied examples and placeholders are preserved, and overlapping secrets share one mask.
    Null texts, duplicate rows and other columns of any name are passed through. Empty input
    produces an empty result.
    """
    live_matches = find_secret_candidates(docs, *columns, **limits).filter(
        "verdict = 'live'"
    )
    secrets = live_matches.withColumn(
        "start_byte", F.col("end_byte") - F.col("value_length")
    )
    offset_window = Window.partitionBy(*_JOIN_KEYS).orderBy("start_byte", "end_byte")
    previous_end = F.max("end_byte").over(
        offset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.struct(
        F.coalesce("resume", F.lit(0)).alias("start"), F.col("start_byte").alias("end")
    )
    starts_new_span = F.col("resume").isNull() | (F.col("start_byte") > F.col("resume"))
    redactions = Lookup.computed(
        secrets.withColumn("resume", previous_end)
        .groupBy(*_JOIN_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.when(starts_new_span, gap))).alias("gaps"),
            F.max("end_byte").alias("rest"),
        )
    )
    # Binary values can be sliced at any offset without scanning from the start of the text.
    encoded = F.when(F.col("gaps").isNotNull(), F.col("document.text").cast("binary"))
    joined = redactions.join_balanced(wrap_documents(docs), _JOIN_KEYS, "left")
    joined = joined.withColumn("bytes", evaluate_once(encoded))

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring("bytes", start + 1, end - start).cast("string")

    segments = F.transform("gaps", lambda gap: slice_text(gap.start, gap.end))
    segments = F.array_append(segments, slice_text(F.col("rest"), F.length("bytes")))
    return unwrap_documents(joined, F.array_join(segments, mask))


def _get_detector_field(field: str) -> Column:
    return F.lit([getattr(detector, field) for detector in DETECTORS])[
        F.col("detector")
    ]


def _extract_matches(texts: DataFrame) -> DataFrame:
    """Extract all matches in order, with each end offset relative to the previous match's end."""

    def apply_detector(detector: Detector) -> Column:
        pattern = F.lit(detector.pattern)
        parts = F.arrays_zip(
            F.split("text", detector.pattern).alias("gap"),
            F.regexp_extract_all("text", pattern, 0).alias("match"),
            F.regexp_extract_all("text", pattern, 1).alias("value"),
        )
        return F.when(F.col("text").rlike(detector.pattern), parts)

    keys = (*_JOIN_KEYS, "owner", "repository")
    by_detector = F.posexplode(F.array(*map(apply_detector, DETECTORS))).alias(
        "detector", "parts"
    )
    value = F.col("part.value")
    segment = F.concat("part.gap", "part.match")
    return (
        texts.select("*", text_hash())
        .select(*keys, by_detector)
        .select(*keys, "detector", F.posexplode("parts").alias("match_no", "part"))
        .filter(value.isNotNull())
        .select(
            *keys,
            "detector",
            "match_no",
            F.length(segment).alias("advance"),
            F.octet_length(segment).alias("advance_bytes"),
            F.length("part.match").alias("match_length"),
            F.length(value).alias("value_length"),
            F.unhex(F.sha2(value, 256)).alias("value_hash"),
            (F.length(value) >= _get_detector_field("min_length")).alias(
                "is_long_enough"
            ),
            _looks_live(value).alias("looks_live"),
        )
    )


def _looks_live(value: Column) -> Column:
    run_count = F.regexp_count(value, F.lit(_CHARACTER_RUN_PATTERN))
    has_all_char_classes = (
        value.rlike("[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]")
    )
    is_generated = has_all_char_classes & (
        run_count >= _MIN_RUNS_PER_CHARACTER * F.length(value)
    )
    return ~value.rlike(_PLACEHOLDER_PATTERN) & (
        (_get_detector_field("kind") != "random") | is_generated
    )


def _resolve_match_offsets(matches: DataFrame) -> DataFrame:
    """Convert relative offsets to absolute offsets with a running sum.

    Matches below the minimum length contribute to the sum, so they are filtered out afterwards.
    """
    cumulative_window = Window.partitionBy(*_JOIN_KEYS, "detector").orderBy("match_no")
    value_columns = ("value_length", "value_hash", "looks_live")
    return (
        matches.dropDuplicates([*_JOIN_KEYS, "detector", "match_no"])
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .withColumn(
            "end_byte", F.sum("advance_bytes").over(cumulative_window).cast("int")
        )
        .filter("is_long_enough")
        .withColumn("start", F.col("end") - F.col("match_length"))
        .select(*_JOIN_KEYS, "detector", "start", "end", "end_byte", *value_columns)
    )
