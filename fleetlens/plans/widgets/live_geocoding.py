"""Look up the state of each point with a reverse geocoding service."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.filters import split_valid_points
from fleetlens.plans.widgets.geocoding import parse_areas
from fleetlens.plans.widgets.readings import point_totals, trim_upper_tail
from fleetlens.plans.widgets.totals import export_totals
from fleetlens.sources.geocoding_service import (
    RESPONSE_SCHEMA,
    Geocoder,
    make_http_client,
)
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.stored import KeyedTable
from fleetlens.sources.tables import read_table
from fleetlens.sources.workspace import checkpoint, materialize

_COORDINATE_COLUMNS = ["lat", "lng"]
_RESPONSE_CACHE_SCHEMA = (
    f"{RESPONSE_SCHEMA}, areas array<struct<result_no: int, state: string>>"
)


def live_reverse_geocoding(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    url: str,
    calls_per_second: float = Geocoder.calls_per_second,
) -> DataFrame:
    """Reverse geocode the points that remain after trimming and sum the widgets by state.

    `url` has `{lat}` and `{lng}` placeholders. See `geocode_and_aggregate` for the outputs.
    """
    points_df = read_table(spark, source, "widget_points")
    geocoder = Geocoder(make_http_client(url), calls_per_second)
    return geocode_and_aggregate(points_df, geocoder, OutputFolder(spark, output))


def geocode_and_aggregate(
    points_df: DataFrame,
    geocoder: Geocoder,
    output_folder: OutputFolder,
    seconds_per_commit: float = 3600,
) -> DataFrame:
    """Total the trimmed widgets by the states that a service names, as `state_totals.csv`.

    Each place is asked for once, however many points share it. Answers are committed to
    `place_answers` as the job goes, so a rerun, also after a stop, asks only for the places that
    have none. Those whose calls failed are listed in `failed_calls`.
    """
    valid_df, rejected_df = split_valid_points(trim_upper_tail(points_df))
    output_folder.publish("rejected_points", rejected_df)
    locations_df = materialize(
        valid_df.groupBy(*_COORDINATE_COLUMNS).agg(*point_totals())
    )
    response_cache = output_folder.keyed(
        "place_answers", _RESPONSE_CACHE_SCHEMA, _COORDINATE_COLUMNS
    )
    _geocode_missing_locations(
        locations_df, response_cache, geocoder, seconds_per_commit
    )

    geocoded_df = locations_df.join(
        response_cache.read().hint("merge"), _COORDINATE_COLUMNS
    )
    failed_df = geocoded_df.filter("areas IS NULL").fillna({"error": "unreadable"})
    output_folder.publish(
        "failed_calls", failed_df.select(*locations_df.columns, "error")
    )
    areas_df = geocoded_df.select("points", "total_widgets", F.inline("areas"))
    agg_exprs = F.sum("points").alias("results"), F.sum("total_widgets").alias(
        "total_widgets"
    )
    totals_df = checkpoint(areas_df.groupBy("state").agg(*agg_exprs))
    export_totals(totals_df, output_folder)
    return totals_df


def _geocode_missing_locations(
    locations_df: DataFrame,
    response_cache: KeyedTable,
    geocoder: Geocoder,
    seconds_per_commit: float,
) -> None:
    cached_df = response_cache.stored().filter("areas IS NOT NULL").hint("merge")
    missing_df = locations_df.join(cached_df, _COORDINATE_COLUMNS, "left_anti")
    num_batches = max(
        1,
        math.ceil(missing_df.count() / geocoder.calls_per_second / seconds_per_commit),
    )
    for batch_id in range(num_batches):
        batch_df = missing_df.filter(
            F.pmod(F.xxhash64(*_COORDINATE_COLUMNS), F.lit(num_batches)) == batch_id
        )
        response_cache.upsert(geocoder.answer(batch_df).select("*", parse_areas()))
