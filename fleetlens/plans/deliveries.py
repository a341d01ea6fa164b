"""Declared schemas, ingestion and schema checks for uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.numbers import parse_integer, parse_number
from fleetlens.session import run_concurrently
from fleetlens.sources.csv_files import (
    CsvSchema,
    infer_upload_schemas,
    latest_uploads,
    upload_records,
)
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.tables import read_table
from fleetlens.sources.workspace import materialize

__all__ = ["accident_csv_ingest", "csv_schema_inference"]

ACCIDENT_FEED = "accidents"
ACCIDENT_CSV: CsvSchema = {
    "Month_Ending": None,
    "Segment": None,
    "City": None,
    "Product": None,
    "Miles": None,
    "Reported_Accidents": parse_integer,
}

WIDGET_FEED = "widgets"
WIDGET_CSV: CsvSchema = {
    "lat": parse_number,
    "lng": parse_number,
    "widgets": parse_number,
}


def malformed_lines(records: DataFrame) -> DataFrame:
    """Select the location and text of each malformed line from `upload_records` for quarantine."""
    return records.filter("malformed").select(
        "upload_id", "file_name", "line_no", "line"
    )


def accident_csv_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the latest accident files into `raw_reports`, and bad lines into `malformed_lines`.

    Returns both well-formed and malformed lines. Data columns are null for malformed lines.
    """
    uploads = latest_uploads(read_table(spark, source, "csv_uploads"), ACCIDENT_FEED)
    records = materialize(upload_records(uploads, ACCIDENT_CSV))
    well_formed = records.filter("NOT malformed").drop("line", "malformed")
    results = OutputFolder(spark, output)
    loaded, quarantined = run_concurrently(
        spark,
        lambda: results.publish("raw_reports", well_formed),
        lambda: results.publish("malformed_lines", malformed_lines(records)),
    )
    key_cols = ["upload_id", "line_no"]
    loaded_rows = loaded.selectExpr(
        *key_cols, "false AS malformed", *map(str.lower, ACCIDENT_CSV)
    )
    quarantined_rows = quarantined.selectExpr(*key_cols, "true AS malformed")
    return loaded_rows.unionByName(quarantined_rows, allowMissingColumns=True)


def csv_schema_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer the column types of every upload to reveal drift from the declared schema."""
    return infer_upload_schemas(read_table(spark, source, "csv_uploads"))
