"""Incrementally maintained monthly accident totals per city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans.accidents.cleaning import validate_reports
from fleetlens.plans.accidents.rates import ACCIDENT_RATE_SQL, exposure_totals
from fleetlens.sources.increments import update_file_summaries
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.stored import SnapshotTable
from fleetlens.sources.workspace import checkpoint

CITY_MONTH_TABLE = "city_month_accidents"
CITY_MONTH_KEY = ["month_ending", "city"]

# `_shares` stores each batch's contribution to the row, with a fingerprint of its reports.
_TOTALS_SCHEMA = (
    "month_ending date, city int, accidents bigint, miles double, accident_rate double, "
    "first_rate double, batches bigint, "
    "_shares array<struct<batch: int, fingerprint: bigint, accidents: bigint, miles: double>>"
)
_FILE_TOTALS_SCHEMA = (
    "file_path string, month_ending date, city int, batch int, accidents bigint, miles double, "
    "_hashes decimal(38, 0)"
)


def accident_totals_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert monthly totals per city, restating months with late-arriving reports.

    Reports are applied to `city_month_accidents` in batches, one per year of receipt, oldest first.
    Each run compares every batch with the table and applies only those that differ. Reruns are
    therefore idempotent, and adding, correcting or deleting a report in any year gives the same
    totals as a full refresh. `first_rate` is the rate after a row's first batch, and `batches` is
    the number of batches that contribute to the row.

    `accident_file_totals` stores per-file aggregates, so a rerun reads only new or changed files,
    even when the source is a catalog table.
    """
    results = OutputFolder(spark, output)
    table = results.whole(CITY_MONTH_TABLE, _TOTALS_SCHEMA)
    file_totals_table = results.whole("accident_file_totals", _FILE_TOTALS_SCHEMA)
    source_totals = checkpoint(
        _aggregate_by_batch(
            update_file_summaries(
                file_totals_table, source, "accident_reports", _aggregate_by_file
            )
        )
    )
    by_fingerprint = source_totals.union(_read_batch_totals(table)).groupBy(
        *CITY_MONTH_KEY, "batch", "fingerprint"
    )
    changed_batches = (
        by_fingerprint.count().filter("count = 1").select("batch").distinct()
    )
    for (batch,) in sorted(changed_batches.collect()):
        # Drop the batch's previous totals first, so keys no longer in it keep no stale values.
        other_batches = _read_batch_totals(table).filter(F.col("batch") != batch)
        table.write(
            _combine_batch_totals(
                other_batches.union(source_totals.filter(F.col("batch") == batch))
            )
        )
    return (
        table.read()
        if table.version() >= 0
        else table.write(_combine_batch_totals(source_totals))
    )


def _aggregate_by_file(raw: DataFrame) -> DataFrame:
    batch = F.year("received_on").alias("batch")
    valid_reports = validate_reports(raw).filter("reason IS NULL")
    hash_sum = F.sum(
        F.xxhash64("row_id", "miles", "reported_accidents").cast("decimal(28)")
    )
    return (
        valid_reports.select("file_path", "row_id", "parsed.*", batch)
        .groupBy("file_path", *CITY_MONTH_KEY, "batch")
        .agg(hash_sum.alias("_hashes"), *exposure_totals())
    )


def _aggregate_by_batch(file_totals: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("accidents", "miles")]
    by_batch = file_totals.groupBy(*CITY_MONTH_KEY, "batch")
    return by_batch.agg(F.xxhash64(F.sum("_hashes")).alias("fingerprint"), *sums)


def _read_batch_totals(table: SnapshotTable) -> DataFrame:
    return table.stored().select(*CITY_MONTH_KEY, F.inline("_shares"))


def _combine_batch_totals(batch_totals: DataFrame) -> DataFrame:
    sorted_batches = F.sort_array(
        F.collect_list(F.struct(*batch_totals.drop(*CITY_MONTH_KEY).columns))
    )
    return (
        batch_totals.groupBy(*CITY_MONTH_KEY)
        .agg(sorted_batches.alias("_shares"))
        .selectExpr(
            "*",
            "aggregate(_shares.accidents, 0L, (total, part) -> total + part) AS accidents",
            "aggregate(_shares.miles, 0D, (total, part) -> total + part) AS miles",
            "_shares[0].accidents / _shares[0].miles * 1e6 AS first_rate",
            "CAST(size(_shares) AS BIGINT) AS batches",
        )
        .withColumn("accident_rate", F.expr(ACCIDENT_RATE_SQL))
    )
