"""Widget tables and totals updated from streams of file uploads, points and geocoder responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import month_start
from fleetlens.operators.filters import split_valid_points
from fleetlens.operators.joins import Lookup
from fleetlens.operators.quantiles import within_bounds
from fleetlens.plans.deliveries import WIDGET_CSV, WIDGET_FEED, malformed_lines
from fleetlens.plans.widgets.geocoding import parse_responses, totals_by_area
from fleetlens.plans.widgets.readings import point_totals
from fleetlens.plans.widgets.states import state_index
from fleetlens.sources.csv_files import upload_records
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.stored import PartitionedTable, get_distinct_partitions
from fleetlens.sources.tables import read_table_stream
from fleetlens.streaming.runner import (
    merge_batch_totals,
    deduplicate_stream,
    run_stateful_stream,
    run_stream,
)

# An unbounded stream has no final quantile, so use the upper cutoff from an earlier full analysis.
FIXED_CUTOFF = 9288.83183

_POINTS_SCHEMA = (
    "file_name string, line_no int, upload_id bigint, lat double, lng double, widgets double, "
    "_partition string"
)
_LOADED_FILES_SCHEMA = "file_name string, upload_id bigint, _partition string"
_FILES_PER_PARTITION = 1_000

_STATE_MONTH_KEYS = ["state", "month_start"]
_STATE_MONTHS_SCHEMA = (
    "state string, month_start date, points bigint, total_widgets double"
)
_GEOCODED_TOTALS_SCHEMA = "state string, results bigint, total_widgets double"


def stream_widget_csv_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest widget files into `uploaded_points`; a re-uploaded file replaces its previous rows.

    The highest `upload_id` per file takes precedence regardless of arrival order, even if it has no
    records. Malformed lines from every upload, including superseded ones, go to
    `quarantined_lines`, so the result does not depend on batch boundaries.
    """
    results = OutputFolder(spark, output)
    table = results.partitioned("uploaded_points", _POINTS_SCHEMA)
    uploads = read_table_stream(spark, source, "csv_uploads").filter(
        F.col("feed") == WIDGET_FEED
    )
    malformed = malformed_lines(upload_records(uploads, WIDGET_CSV))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _upsert_uploads(table, batch, batch_id)

    run_stream(
        uploads, results, "uploaded_points", process_batch, quarantined_lines=malformed
    )
    return table.read()


def stream_state_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cut: float = FIXED_CUTOFF,
) -> DataFrame:
    """Maintain monthly widget totals per state in `state_months`, excluding values above `cut`.

    Points with invalid coordinates go to `quarantined_points`.
    """
    valid_points, rejected = split_valid_points(
        read_table_stream(spark, source, "widget_points")
    )
    spatial_index = state_index(spark, source)
    results = OutputFolder(spark, output)
    table = results.whole("state_months", _STATE_MONTHS_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        located_points = spatial_index.join(batch).withColumn(
            "month_start", month_start("observed_at")
        )
        monthly_totals = located_points.groupBy(*_STATE_MONTH_KEYS).agg(*point_totals())
        merge_batch_totals(table, monthly_totals, _STATE_MONTH_KEYS, batch_id)

    trimmed_points = valid_points.filter(within_bounds("widgets", high=cut))
    run_stream(
        trimmed_points,
        results,
        "state_months",
        process_batch,
        quarantined_points=rejected,
    )
    return table.read()


def stream_geocoded_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cut: float = FIXED_CUTOFF,
) -> DataFrame:
    """Join points to geocoder responses, regardless of arrival order, and aggregate by state.

    For each point, the stream-stream join buffers only its widget value and the state names in its
    response. The totals are maintained in `geocoded_totals`.
    """
    results = OutputFolder(spark, output)
    table = results.whole("geocoded_totals", _GEOCODED_TOTALS_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch_totals(table, totals_by_area(batch), ["state"], batch_id)

    points = read_table_stream(spark, source, "widget_points").filter(
        within_bounds("widgets", high=cut)
    )
    parsed = parse_responses(read_table_stream(spark, source, "geocode_responses"))
    resolved_responses = parsed.filter("array_size(areas) > 0").select(
        "point_id", "areas"
    )
    unique_responses = deduplicate_stream(resolved_responses, "point_id")
    joined = points.select("point_id", "widgets").join(unique_responses, "point_id")
    run_stateful_stream(joined, results, "geocoded_totals", process_batch)
    return table.read()


def _upsert_uploads(table: PartitionedTable, uploads: DataFrame, batch_id: int) -> None:
    """Write a batch's files to new partitions, rewriting only partitions with superseded uploads."""
    loaded_files = table.state("files", _LOADED_FILES_SCHEMA)
    latest_uploads = Lookup.computed(
        uploads.groupBy("file_name").agg(F.max("upload_id").alias("upload_id"))
    )
    previous_uploads = latest_uploads.join_balanced(
        loaded_files, ["file_name"], "left_semi"
    )
    previous_uploads = previous_uploads.toDF(
        "file_name", "earlier_id", "earlier_partition"
    ).hint("merge")
    bucket = F.pmod(
        F.xxhash64("file_name"),
        F.lit(latest_uploads.rows.count() // _FILES_PER_PARTITION + 1),
    )
    partition = F.concat_ws("-", F.lit(batch_id), bucket)
    accepted_uploads = Lookup.computed(
        latest_uploads.rows.join(previous_uploads, "file_name", "left")
        .filter("earlier_id IS NULL OR earlier_id < upload_id")
        .withColumn("_partition", partition)
    )
    affected_partitions = get_distinct_partitions(
        accepted_uploads.rows, F.col("earlier_partition")
    )
    files_to_load = accepted_uploads.view(lambda df: df.select(*loaded_files.columns))
    records = upload_records(
        files_to_load.join_balanced(uploads, ["file_name", "upload_id"]), WIDGET_CSV
    )
    new_rows = records.filter("NOT malformed").withColumn("_partition", partition)
    unchanged_rows = files_to_load.join(
        table.stored(affected_partitions), ["file_name"], "left_anti"
    )
    merged = unchanged_rows.unionByName(new_rows.select(*unchanged_rows.columns))
    loaded_files = files_to_load.join_balanced(
        loaded_files, ["file_name"], "left_anti"
    ).union(files_to_load.rows)
    table.write(
        merged, F.col("_partition"), affected_partitions, batch_id, files=loaded_files
    )
