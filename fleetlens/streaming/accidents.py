"""Accident rates updated incrementally from the report stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans.accidents.cleaning import (
    validate_reports,
    select_rejected_reports,
    select_valid_reports,
)
from fleetlens.plans.accidents.rates import ACCIDENT_RATE_SQL, exposure_totals
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.tables import read_table_stream
from fleetlens.streaming.runner import merge_batch_totals, run_stream

SEGMENT_MONTHS_TABLE = "segment_months"

_SEGMENT_MONTH_KEYS = ["month_ending", "segment"]
_SEGMENT_MONTHS_SCHEMA = (
    "month_ending date, segment string, reports bigint, accidents bigint, miles double, "
    "accident_rate double"
)


def stream_accident_rates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean incoming reports and maintain monthly accident rates per segment in `segment_months`.

    Late reports count toward their reporting month. Rejected reports go to `quarantined_reports`.
    """
    validated = validate_reports(read_table_stream(spark, source, "accident_reports"))
    results = OutputFolder(spark, output)
    table = results.whole(SEGMENT_MONTHS_TABLE, _SEGMENT_MONTHS_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_totals = batch.groupBy(*_SEGMENT_MONTH_KEYS).agg(
            F.count("*").alias("reports"), *exposure_totals()
        )
        merge_batch_totals(
            table,
            batch_totals,
            _SEGMENT_MONTH_KEYS,
            batch_id,
            f"{ACCIDENT_RATE_SQL} AS accident_rate",
        )

    rejected = select_rejected_reports(validated)
    run_stream(
        select_valid_reports(validated),
        results,
        SEGMENT_MONTHS_TABLE,
        process_batch,
        quarantined_reports=rejected,
    )
    return table.read()
