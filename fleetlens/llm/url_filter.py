"""Allow or block URLs using explicit rules, falling back to a gradient-boosted tree model."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.corpus import ascii_lower
from fleetlens.operators.joins import Lookup
from fleetlens.sources.workspace import checkpoint

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Pseudocount for smoothing each suffix's block rate towards the global rate.
_PRIOR_URLS = 20

# Suffix statistics are computed for the last one, two and three DNS labels of each host.
_DEPTHS = (1, 2, 3)

# Training URLs use out-of-fold suffix statistics to prevent target leakage. Otherwise a rare suffix
# would reveal the URL's own label, and the model would not generalize to new URLs. Half of the
# sites are each assigned to a single fold, so that the model also learns to score unseen sites.
_FOLDS = 5

# The classifier samples split thresholds per partition. The bounded sample is repartitioned from
# one partition into this many, so that its layout is independent of the input partitioning.
_TRAINING_PARTITIONS = 8


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, restricted to the prefix `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A gradient-boosted tree classifier over lexical URL features.

    `allowed` and `blocked` are the labelled row counts per class. If either class is missing, no
    trees are trained and every URL scores `blocked_share`.
    """

    trees: GBTClassificationModel | None
    suffixes: Lookup
    allowed: int
    blocked: int

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        *,
        max_rows: int = 100_000,
        trees: int = 12,
        depth: int = 4,
    ) -> Self:
        """Train on rows with a `url` and a boolean `blocked` label, ignoring null labels.

        Suffix statistics use all rows. The trees are trained on a stratified sample of up to about
        `max_rows` distinct URLs, at most half per class, weighted to represent the full dataset.
        Sampling is hash-based, so it is independent of row order and partitioning.
        """
        urls = _parse_urls(labelled.filter(F.col("blocked").isNotNull()), "blocked")
        site = F.element_at("suffixes", -1)
        fold = F.when(F.xxhash64(site) % 2 == 0, F.hash(site)).otherwise(F.hash("url"))
        fold = F.pmod(fold, F.lit(_FOLDS)).alias("fold")
        counts = (
            F.count("*").alias("fold_urls"),
            F.count_if("blocked").alias("fold_blocked"),
        )
        exploded_df = urls.select(
            F.explode("suffixes").alias("suffix"), fold, "blocked"
        )
        fold_stats = Lookup.computed(exploded_df.groupBy("suffix", "fold").agg(*counts))
        sums = [
            F.sum(f"fold_{name}").alias(f"suffix_{name}")
            for name in ("urls", "blocked")
        ]
        suffix_stats = Lookup.computed(fold_stats.rows.groupBy("suffix").agg(*sums))
        untrained = cls(None, suffix_stats, *_count_labels(suffix_stats))
        if not untrained.has_both_labels:
            return untrained
        class_count = F.when(F.col("blocked"), untrained.blocked).otherwise(
            untrained.allowed
        )
        sample = _weighted_sample(urls, 2 * class_count / max_rows).withColumn(
            "fold", fold
        )
        oof_exprs = [
            f"suffix_{name} - fold_{name} AS suffix_{name}"
            for name in ("urls", "blocked")
        ]
        oof_stats = suffix_stats.join_balanced(fold_stats.rows, ["suffix"]).selectExpr(
            "suffix", "fold", *oof_exprs
        )
        sample = untrained._described(sample, Lookup.computed(oof_stats), "fold")
        repartitioned_df = checkpoint(sample.repartition(1)).repartition(
            _TRAINING_PARTITIONS
        )
        train_df = repartitioned_df.select(
            _assemble_feature_vector(repartitioned_df),
            "weight",
            F.col("blocked").cast("double").alias("label"),
        )
        classifier = GBTClassifier(
            weightCol="weight", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0
        )
        return replace(untrained, trees=classifier.fit(checkpoint(train_df)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by `save` in this or another session."""
        suffix_stats = Lookup.stored(spark.read.parquet(f"{folder}/suffixes"))
        untrained = cls(None, suffix_stats, *_count_labels(suffix_stats))
        if not untrained.has_both_labels:
            return untrained
        return replace(untrained, trees=GBTClassificationModel.load(f"{folder}/trees"))

    def save(self, folder: str) -> None:
        """Write the trees and suffix statistics. Raises if the folder already contains a model."""
        self.suffixes.rows.write.parquet(f"{folder}/suffixes")
        if self.trees is not None:
            self.trees.save(f"{folder}/trees")

    @property
    def has_both_labels(self) -> bool:
        return self.allowed > 0 and self.blocked > 0

    @property
    def blocked_share(self) -> float:
        return self.blocked / max(self.allowed + self.blocked, 1)

    def features(self, urls: DataFrame) -> DataFrame:
        """Return each `url` with one column per model feature."""
        return self._described(_parse_urls(urls), self.suffixes).select(
            "url", "features.*"
        )

    def score(self, urls: DataFrame) -> DataFrame:
        """Add `block_score`, the probability that a parsed URL should be blocked."""
        if self.trees is None:
            return urls.withColumn("block_score", F.lit(self.blocked_share))
        features_df = self._described(urls, self.suffixes)
        scored = self.trees.transform(
            features_df.select(*urls.columns, _assemble_feature_vector(features_df))
        )
        return scored.select(
            *urls.columns, vector_to_array("probability")[1].alias("block_score")
        )

    def _described(
        self, urls: DataFrame, suffix_stats: Lookup, *extra_join_keys: str
    ) -> DataFrame:
        """Add a `features` struct column to parsed URLs."""
        parts = {name: F.col(name) for name in ("url", "host", "path")}
        parts["query"] = F.regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
        features = {
            f"{name}_length": F.length(part) for name, part in parts.items()
        } | {
            "top_label_length": F.length(F.col("suffixes")[0]) - len("1:"),
            "host_dots": _count_matches(parts["host"], r"\."),
            "host_hyphens": _count_matches(parts["host"], "-"),
            "depth": _count_matches(parts["path"], "/[^/]"),
            "parameters": _count_matches(parts["query"], "[^&]+"),
        }
        for name in ("url", "host"):
            length = F.greatest(F.length(name), F.lit(1))
            features[f"{name}_digit_ratio"] = (
                _count_matches(parts[name], "[0-9]") / length
            )
            features[f"{name}_entropy"] = _entropy(parts[name])
        df = urls
        for index, depth in enumerate(_DEPTHS):
            suffix_col = {"suffix": F.col("suffixes")[index]}
            join_keys = ["suffix", *extra_join_keys]
            df = suffix_stats.join(
                df.withColumns(suffix_col),
                join_keys,
                "left",
                urls.withColumns(suffix_col),
            )
            renames = {
                f"suffix_{name}": f"{name}_{depth}" for name in ("urls", "blocked")
            }
            df = df.withColumnsRenamed(renames).fillna(0, [*renames.values()])
            total, blocked = map(F.col, renames.values())
            block_rate = (blocked + _PRIOR_URLS * self.blocked_share) / (
                total + _PRIOR_URLS
            )
            features |= {
                f"suffix{depth}_log_urls": F.log1p(total),
                f"suffix{depth}_blocked": block_rate,
            }
        feature_cols = [
            feature.cast("double").alias(name) for name, feature in features.items()
        ]
        return df.select(*urls.columns, F.struct(*feature_cols).alias("features"))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Assign a `verdict` of allow or block to each (`page_id`, `url`) row.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    a URL is blocked when its `block_score` exceeds `threshold`. The result also includes `host`,
    `path` and `rule`. A URL that is null or has no `://` gets an empty host and path and falls back
    to the model. Rows are classified independently, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces an empty result.
    """
    host, path = F.col("host"), F.col("path")
    rule_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    matched_rule = F.coalesce(*rule_exprs, F.lit(None).cast("array<string>"))
    predicted = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return model.score(_parse_urls(pages, "page_id")).select(
        "page_id",
        "host",
        "path",
        matched_rule[0].alias("rule"),
        F.coalesce(matched_rule[1], predicted).alias("verdict"),
        "block_score",
    )


def url_host(url: Column) -> Column:
    """Extract the text after the first `://` up to a `/`, `?` or `#`, in ASCII lowercase."""
    return ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def _parse_urls(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse `url` into `host`, `path` and `suffixes`.

    Each suffix is prefixed with its depth and excludes any userinfo, port or trailing dot.
    """
    hostname = F.regexp_replace(
        F.substring_index("host", "@", -1), r"\.?(?::[0-9]*+)?\z", ""
    )
    suffixes = [
        F.concat(F.lit(f"{n}:"), F.substring_index("name", ".", -n)) for n in _DEPTHS
    ]
    return (
        df.select(*passthrough_cols, F.coalesce("url", F.lit("")).alias("url"))
        .withColumn("host", url_host(F.col("url")))
        .withColumns(
            {
                "path": F.regexp_extract("url", _HOST_AND_PATH_PATTERN, 2),
                "name": hostname,
            }
        )
        .withColumn("suffixes", F.array(*suffixes))
        .drop("name")
    )


def _assemble_feature_vector(features_df: DataFrame) -> Column:
    names = features_df.schema["features"].dataType.names
    return array_to_vector(F.array(*[f"features.{name}" for name in names])).alias(
        "features"
    )


def _count_labels(suffix_stats: Lookup) -> tuple[int, int]:
    total, blocked = suffix_stats.rows.agg(
        F.sum("suffix_urls"), F.sum("suffix_blocked")
    ).first()
    return (total - blocked, blocked) if total else (0, 0)


def _weighted_sample(urls: DataFrame, sampling_interval: Column) -> DataFrame:
    """Sample distinct labelled URLs with probability proportional to their frequency.

    A URL with at least `sampling_interval` occurrences is always included, weighted by that count.
    """
    frequency = F.col("copies")
    hash_fraction = F.pmod(F.xxhash64("url", "blocked"), F.lit(1 << 53)) / (1 << 53)
    url_counts = urls.groupBy("url", "blocked").agg(F.count("*").alias("copies"))
    sampled = url_counts.filter(hash_fraction * sampling_interval < frequency)
    weighted = sampled.withColumn("weight", F.greatest(frequency, sampling_interval))
    return _parse_urls(weighted, "blocked", "weight")


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a string's character frequencies, in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - probability * F.log2(probability)

    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    return F.aggregate(characters, F.lit(0.0), add_entropy_term)
