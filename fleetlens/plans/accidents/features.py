"""Feature preparation, encoding and train/test splits for cleaned accident reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import strip_prefix
from fleetlens.operators.encoding import OneHot
from fleetlens.operators.splits import (
    contiguous_fold,
    add_shuffle_positions,
    training_size,
)
from fleetlens.plans.accidents.cleaning import (
    SEGMENT_PREFIX_LENGTH,
    clean_accident_reports,
)
from fleetlens.sources.workspace import materialize

FEATURES = ("segment", "city", "product")

TRAIN_FRACTION = 0.85
FOLDS = 3

# Models evaluated on a time-based holdout are trained on the months before this date.
HOLDOUT_START = "2016-01-01"


def report_features(clean_reports: DataFrame) -> DataFrame:
    """Strip the segment prefix so that `Segment B` and `segment B` map to the same level."""
    return clean_reports.withColumn(
        "segment", strip_prefix("segment", SEGMENT_PREFIX_LENGTH)
    )


def is_before(cutoff_date: str) -> Column:
    return F.col("month_ending") < F.lit(cutoff_date).cast("date")


def one_hot_report_features(
    spark: SparkSession, source: str, *, train_before: str = HOLDOUT_START
) -> DataFrame:
    """One-hot encode segment, city and product using the levels seen before `train_before`.

    Returns each report's active indices in a vector of size `width`, with null for unseen levels.
    """
    reports = report_features(clean_accident_reports(spark, source))
    encoder = OneHot.fit(reports.filter(is_before(train_before)), FEATURES)
    index_columns = [f"{name}_slot" for name in FEATURES]
    return encoder.transform(reports).select(
        "row_id", *index_columns, F.lit(encoder.width).alias("width")
    )


def exact_train_test_split(
    spark: SparkSession,
    source: str,
    *,
    fraction: float = TRAIN_FRACTION,
    folds: int = FOLDS,
    seed: int = 0,
) -> DataFrame:
    """Randomly split cleaned reports into exact-size train/test sets and assign training folds."""
    row_ids = materialize(clean_accident_reports(spark, source).select("row_id"))
    train_count = training_size(row_ids.count(), fraction)
    position = F.col("shuffle_pos")
    is_train = position < train_count
    fold = F.when(is_train, contiguous_fold(position, train_count, folds))
    shuffled = add_shuffle_positions(row_ids, "row_id", seed, "shuffle_pos")
    return shuffled.withColumns({"is_train": is_train, "fold": fold})
