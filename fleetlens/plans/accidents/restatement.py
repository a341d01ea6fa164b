"""Restatement of published accident totals when reports are corrected or withdrawn.

A change batch contains `row_id` and any of a report's raw fields, where null means unchanged. It
may also contain a `withdrawn` flag: true soft-deletes the report, and false restores it.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.operators.aggregates import merge_totals
from fleetlens.operators.joins import Lookup
from fleetlens.plans.accidents.cleaning import validate_reports, select_valid_reports
from fleetlens.plans.accidents.rates import exposure_totals, with_accident_rate
from fleetlens.plans.accidents.totals import CITY_MONTH_KEY
from fleetlens.sources import files
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.stored import SnapshotTable
from fleetlens.sources.tables import read_table
from fleetlens.sources.workspace import checkpoint, checkpoint_with_metrics, materialize

_REPORT_FIELDS = (
    "month_ending",
    "segment",
    "city",
    "product",
    "miles",
    "reported_accidents",
)
_SUM_COLUMNS = ("reports", "accidents", "miles")

_TOTALS_SCHEMA = (
    "month_ending date, city int, reports bigint, accidents bigint, miles double, "
    "accident_rate double"
)
_STATE_SCHEMAS = {
    "first_published": _TOTALS_SCHEMA,
    "applied": "batch string, fingerprint string",
    "changes": (
        "row_id bigint, month_ending string, segment string, city string, product string, "
        "miles string, reported_accidents bigint, withdrawn boolean"
    ),
}

# Subtracting miles from a floating-point sum can cause catastrophic cancellation. If net miles fall
# below this fraction of the summed absolute miles, the total is recomputed from its reports.
_MIN_REMAINDER = 1e-4


def accident_restatement_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    changes: str | None = None,
) -> DataFrame:
    """Apply corrections and withdrawals, and return the city totals with their original rates.

    `changes` is a directory with one Parquet file or subdirectory per batch. Batches are applied in
    name order. See `restate_totals`.
    """
    paths = files.matching(spark, f"{changes}/[!._]*") if changes else []
    batches = {path.rpartition("/")[2]: spark.read.parquet(path) for path in paths}
    return restate_totals(
        read_table(spark, source, "accident_reports"), batches, output
    )


def restate_totals(
    reports: DataFrame, batches: Mapping[str, DataFrame], output: str | None = None
) -> DataFrame:
    """Publish `restated_totals` by month and city, and apply the named batches to it in order.

    Changes are cumulative, and a report is revalidated after each one. Its old contribution is
    retracted and its new one added, so the totals match a full recompute over the updated reports.
    Groups with no remaining reports are dropped. Each batch is committed atomically, and batch
    names already applied are skipped. If `reports` differs from the last run, the table is rebuilt.

    Returns each month and city that has reports now or had them initially, with `old_reports` and
    `old_rate` as first published. Changes to an unknown `row_id` have no effect. A batch with
    conflicting values for the same field of a report raises an error.
    """
    reports = reports.select("row_id", *_REPORT_FIELDS, F.lit(False).alias("withdrawn"))
    table = OutputFolder(reports.sparkSession, output).whole(
        "restated_totals", _TOTALS_SCHEMA
    )
    checksum = F.sum(
        F.xxhash64(F.to_json(F.struct("row_id", *_REPORT_FIELDS))).cast("decimal(28)")
    )
    fingerprint = str(reports.agg(checksum).first()[0])
    batch_log = _read_state(table, "applied").filter(
        F.col("fingerprint") == fingerprint
    )
    if not (applied_names := {row.batch for row in batch_log.collect()}):
        _publish_initial_totals(table, reports, fingerprint)
    if pending_batches := {
        name: batch for name, batch in batches.items() if name not in applied_names
    }:
        affected_reports = _select_affected_reports(pending_batches.values(), reports)
        for name, batch in pending_batches.items():
            _apply_batch(
                table,
                reports,
                affected_reports,
                batch,
                _batch_log_entry(table.spark, name, fingerprint),
            )
    initial_totals = _read_state(table, "first_published")
    initial_rates = initial_totals.selectExpr(
        *CITY_MONTH_KEY, "reports AS old_reports", "accident_rate AS old_rate"
    )
    return initial_rates.join(table.read(), CITY_MONTH_KEY, "full").fillna(
        0, ["old_reports", *_SUM_COLUMNS]
    )


def _publish_initial_totals(
    table: SnapshotTable, reports: DataFrame, fingerprint: str
) -> None:
    totals = checkpoint(with_accident_rate(_aggregate_by_city_month(reports)))
    empty_changes = _read_state(table, "changes").limit(0)
    log_entry = _batch_log_entry(table.spark, None, fingerprint)
    table.write(
        totals, first_published=totals, changes=empty_changes, applied=log_entry
    )


def _select_affected_reports(
    batches: Iterable[DataFrame], reports: DataFrame
) -> DataFrame:
    """Return the reports affected by any of the batches, using a single scan of `reports`."""
    row_ids = reduce(
        DataFrame.union,
        [_deduplicate_changes(batch).select("row_id") for batch in batches],
    )
    affected_ids = Lookup.computed(row_ids.distinct())
    return materialize(affected_ids.join_balanced(reports, ["row_id"], "left_semi"))


def _apply_batch(
    table: SnapshotTable,
    reports: DataFrame,
    affected_reports: DataFrame,
    batch: DataFrame,
    log_entry: DataFrame,
) -> None:
    """Update the totals incrementally by cleaning the batch's reports before and after its changes.

    The full `reports` dataset is only used to recompute totals that have lost precision.
    """
    prior_changes = _read_state(table, "changes")
    batch_changes = Lookup.computed(_deduplicate_changes(batch))
    matched_prior_changes = Lookup.computed(
        batch_changes.join_balanced(prior_changes, ["row_id"], "left_semi")
    )
    batch_reports = batch_changes.join_balanced(
        affected_reports, ["row_id"], "left_semi"
    )
    pre_update_reports = checkpoint(
        _apply_changes(batch_reports, matched_prior_changes)
    )
    base_changes = matched_prior_changes.rows.unionByName(
        matched_prior_changes.join_balanced(batch_changes.rows, ["row_id"], "left_anti")
    )
    merged_changes = batch_changes.join_balanced(
        prior_changes, ["row_id"], "left_anti"
    ).union(_apply_changes(base_changes, batch_changes))

    stored_totals = table.stored().select(*CITY_MONTH_KEY, *_SUM_COLUMNS)
    retractions = _aggregate_by_city_month(pre_update_reports).withColumns(
        {name: -F.col(name) for name in _SUM_COLUMNS}
    )
    partial_totals = (
        stored_totals,
        retractions,
        _aggregate_by_city_month(_apply_changes(pre_update_reports, batch_changes)),
    )
    merged_totals = merge_totals(
        [df.withColumn("moved", F.abs("miles")) for df in partial_totals],
        CITY_MONTH_KEY,
    )
    is_precise = F.col("miles") >= _MIN_REMAINDER * F.col("moved")
    nonempty_totals, metrics = checkpoint_with_metrics(
        merged_totals.filter("reports > 0"), imprecise=F.count_if(~is_precise)
    )
    totals = nonempty_totals.filter(is_precise).drop("moved")
    if metrics["imprecise"]:
        recomputed_totals = _aggregate_by_city_month(
            _apply_changes(reports, Lookup.computed(merged_changes))
        )
        totals = totals.union(
            recomputed_totals.join(
                nonempty_totals.filter(~is_precise), CITY_MONTH_KEY, "left_semi"
            )
        )
    table.write(
        with_accident_rate(totals),
        first_published=_read_state(table, "first_published"),
        changes=merged_changes,
        applied=_read_state(table, "applied").union(log_entry),
    )


def _deduplicate_changes(batch: DataFrame) -> DataFrame:
    def require_single_value(name: str) -> Column:
        error_message = F.format_string(
            f"Report %d has two values of {name} in one batch", "row_id"
        )
        return F.when(
            F.min(name) != F.max(name), F.raise_error(error_message)
        ).otherwise(F.max(name))

    typed_columns = [
        (F.col(field.name) if field.name in batch.columns else F.lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(_STATE_SCHEMAS["changes"])
    ]
    by_report = (
        batch.select(*typed_columns).filter("row_id IS NOT NULL").groupBy("row_id")
    )
    return by_report.agg(
        *[
            require_single_value(name).alias(name)
            for name in (*_REPORT_FIELDS, "withdrawn")
        ]
    )


def _apply_changes(reports: DataFrame, changes: Lookup) -> DataFrame:
    """Overwrite fields in `reports` with the non-null values from `changes`, joined on `row_id`."""
    field_names = (*_REPORT_FIELDS, "withdrawn")
    change_structs = changes.view(
        lambda df: df.select("row_id", F.struct(*field_names).alias("change"))
    )
    return change_structs.join_balanced(reports, ["row_id"], "left").select(
        "row_id",
        *[F.coalesce(f"change.{name}", name).alias(name) for name in field_names],
    )


def _aggregate_by_city_month(reports: DataFrame) -> DataFrame:
    valid_reports = select_valid_reports(
        validate_reports(reports.filter("NOT withdrawn"))
    )
    return valid_reports.groupBy(*CITY_MONTH_KEY).agg(
        F.count("*").alias("reports"), *exposure_totals()
    )


def _read_state(table: SnapshotTable, key: str) -> DataFrame:
    return table.state(key, _STATE_SCHEMAS[key])


def _batch_log_entry(
    spark: SparkSession, batch_name: str | None, fingerprint: str
) -> DataFrame:
    columns = F.lit(batch_name).cast("string").alias("batch"), F.lit(fingerprint).alias(
        "fingerprint"
    )
    return spark.range(0, 1, 1, 1).select(*columns)
