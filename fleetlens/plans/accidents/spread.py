"""How the accident rates of single reports are distributed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numbers import rate_per
from fleetlens.operators.joins import Lookup
from fleetlens.operators.outliers import box_stats, trim_outliers_iteratively
from fleetlens.operators.quantiles import approx_quantiles
from fleetlens.plans.accidents.cleaning import clean_accident_reports
from fleetlens.sources.workspace import materialize


def product_boxes(clean_reports: DataFrame) -> DataFrame:
    """Compute box-plot statistics per product. `clean_reports` is scanned multiple times."""
    return box_stats(clean_reports, ["product"], "accident_rate").withColumnRenamed(
        "rows", "reports"
    )


def product_rate_box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each product's report rates."""
    rates = clean_accident_reports(spark, source).select("product", "accident_rate")
    return product_boxes(materialize(rates))


def iterative_rate_outlier_trim(spark: SparkSession, source: str) -> DataFrame:
    """Iteratively remove each product's box-plot outliers and summarize the remaining reports."""
    columns = ["product", "reported_accidents", "miles", "accident_rate"]
    reports = materialize(clean_accident_reports(spark, source).select(*columns))
    inlier_bounds = Lookup.computed(
        trim_outliers_iteratively(reports, ["product"], "accident_rate")
    )
    is_inlier = F.expr("accident_rate BETWEEN kept_low AND kept_high")
    inlier_accidents = F.sum(F.when(is_inlier, F.col("reported_accidents")))
    inlier_miles = F.sum(F.when(is_inlier, F.col("miles")))
    by_product = inlier_bounds.join(reports, ["product"]).groupBy("product", "rounds")
    return by_product.agg(
        F.count_if(is_inlier).alias("kept"),
        F.count_if(~is_inlier).alias("removed"),
        F.max("kept_high").alias("max_kept_rate"),
        rate_per(inlier_accidents, inlier_miles).alias("accident_rate"),
    )


def approx_rate_quartiles(
    spark: SparkSession, source: str, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate the quartiles of report rates for each product and year in a single pass."""
    group_keys = ["product", "report_year"]
    reports = clean_accident_reports(spark, source).withColumn(
        "report_year", F.year("month_ending")
    )
    return approx_quantiles(
        reports, group_keys, "accident_rate", [0.25, 0.5, 0.75], accuracy
    ).selectExpr(
        *group_keys,
        "rows AS reports",
        "estimates[0] AS q1",
        "estimates[1] AS median",
        "estimates[2] AS q3",
    )
