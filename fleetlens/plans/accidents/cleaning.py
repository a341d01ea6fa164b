"""Parsing and validation of raw accident reports, with reporting on rejected rows."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.evaluation import evaluate_once
from fleetlens.functions.numbers import (
    MILLION,
    parse_grouped_number,
    parse_integer,
    rate_per,
)
from fleetlens.functions.text import is_blank, strip_prefix
from fleetlens.functions.times import parse_date
from fleetlens.operators.aggregates import pooled_rate
from fleetlens.operators.filters import first_matching_reason
from fleetlens.operators.joins import Lookup
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.tables import read_table

# Reports with at least this many accidents per million miles are treated as data errors.
MAX_ACCIDENT_RATE = 2000.0

# Prefixes are stripped by length, so variants such as `CITY 7` and `Product_3` also parse.
CITY_PREFIX_LENGTH = len("City ")
PRODUCT_PREFIX_LENGTH = len("Product ")
SEGMENT_PREFIX_LENGTH = len("Segment ")

_TEXT_FIELDS = ("month_ending", "segment", "city", "product", "miles")


def validate_reports(
    raw_df: DataFrame, rate_limit: float | None = MAX_ACCIDENT_RATE
) -> DataFrame:
    """Add a `parsed` struct of typed fields and a rejection `reason` (null for valid reports)."""
    parsed = F.struct(
        parse_date(F.col("month_ending")).alias("month_ending"),
        "segment",
        parse_integer(strip_prefix("city", CITY_PREFIX_LENGTH), "int").alias("city"),
        parse_integer(strip_prefix("product", PRODUCT_PREFIX_LENGTH), "int").alias(
            "product"
        ),
        parse_grouped_number(F.col("miles")).alias("miles"),
        "reported_accidents",
    )
    blank_checks = [is_blank(F.col(name)) for name in _TEXT_FIELDS]
    reason = first_matching_reason(
        {
            "missing": reduce(or_, blank_checks, F.isnull("reported_accidents")),
            "bad_date": F.isnull("parsed.month_ending"),
            "bad_miles": F.isnull("parsed.miles"),
            "bad_city": F.isnull("parsed.city"),
            "bad_product": F.isnull("parsed.product"),
            "no_miles": F.col("parsed.miles") <= 0,
            "negative_accidents": F.col("reported_accidents") < 0,
            "outlier": F.col("accident_rate") >= rate_limit,
        }
    )
    return (
        raw_df.withColumn("parsed", evaluate_once(parsed))
        .withColumn("accident_rate", rate_per("reported_accidents", "parsed.miles"))
        .withColumn("reason", reason)
    )


def select_valid_reports(validated_df: DataFrame) -> DataFrame:
    """Return the reports that pass `validate_reports`, with typed fields and `accident_rate`."""
    return _select_parsed_fields(validated_df.filter("reason IS NULL"))


def select_rejected_reports(validated_df: DataFrame) -> DataFrame:
    """Return the reports that fail `validate_reports`, with their raw fields and `reason`."""
    return validated_df.filter("reason IS NOT NULL").drop("parsed", "accident_rate")


def clean_accident_reports(
    spark: SparkSession, source: str, *, rate_limit: float | None = MAX_ACCIDENT_RATE
) -> DataFrame:
    """Return typed, valid reports without rate outliers, the input to all accident analyses.

    A report is kept if its date is valid, its segment is not blank, its city and product end in
    an integer, its miles are positive, its accident count is non-negative and its rate is below
    `rate_limit`, if set. Malformed text never fails the job, and reports are not deduplicated.
    """
    return select_valid_reports(
        _load_validated_reports(spark, source, rate_limit)
    ).drop("received_on")


def rejected_accident_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rate_limit: float = MAX_ACCIDENT_RATE
) -> DataFrame:
    """Quarantine the reports that fail validation, each with its first matching reason."""
    rejected_df = select_rejected_reports(
        _load_validated_reports(spark, source, rate_limit)
    )
    published_df = OutputFolder(spark, output).publish("rejected_reports", rejected_df)
    return published_df.select("row_id", "reason")


def accident_outlier_review(
    spark: SparkSession, source: str, *, rate_limit: float = MAX_ACCIDENT_RATE
) -> DataFrame:
    """List rate outliers for review, with the pooled rate for their city and product."""
    validated_df = _load_validated_reports(spark, source, rate_limit)
    peer_keys = ["city", "product"]
    peer_stats = (
        select_valid_reports(validated_df)
        .groupBy(*peer_keys)
        .agg(
            F.count("*").alias("peer_reports"),
            pooled_rate("reported_accidents", "miles").alias("peer_rate"),
        )
    )
    outliers = _select_parsed_fields(validated_df.filter("reason = 'outlier'"))
    joined_df = (
        Lookup.computed(peer_stats)
        .join(outliers, peer_keys, "left")
        .fillna({"peer_reports": 0})
    )
    expected_accidents = (F.col("peer_rate") * F.col("miles") / MILLION).alias(
        "expected_accidents"
    )
    report_cols = ["row_id", "month_ending", *peer_keys, "accident_rate"]
    return joined_df.select(
        *report_cols, "peer_reports", "peer_rate", expected_accidents
    )


def repeated_accident_reports(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate clean reports and how much they inflate the accident and mileage totals."""
    grouped_reports = clean_accident_reports(spark, source).groupBy(
        *_TEXT_FIELDS, "reported_accidents"
    )
    report_counts = grouped_reports.agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("copies")
    )
    return report_counts.filter("copies > 1").selectExpr(
        "first_row_id",
        "copies",
        "reported_accidents * (copies - 1) AS extra_accidents",
        "miles * (copies - 1) AS extra_miles",
    )


def _load_validated_reports(
    spark: SparkSession, source: str, rate_limit: float | None
) -> DataFrame:
    return validate_reports(read_table(spark, source, "accident_reports"), rate_limit)


def _select_parsed_fields(validated_df: DataFrame) -> DataFrame:
    excluded_cols = {
        *_TEXT_FIELDS,
        "reported_accidents",
        "parsed",
        "accident_rate",
        "reason",
    }
    passthrough_cols = [
        name for name in validated_df.columns if name not in excluded_cols
    ]
    return validated_df.select(*passthrough_cols, "parsed.*", "accident_rate")
