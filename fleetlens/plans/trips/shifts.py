"""Sessionization of drivers' trips into working shifts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.aggregates import merge_totals
from fleetlens.operators.skew import Sample
from fleetlens.operators.slices import Slices
from fleetlens.plans.trips.selection import (
    CANCELLED,
    has_status,
    filter_real_trips,
    deduplicate_trips,
)
from fleetlens.sources.tables import read_table
from fleetlens.sources.workspace import materialize


def driver_shifts(
    spark: SparkSession, source: str, *, break_minutes: int = 60
) -> DataFrame:
    """Group each real driver's trips into shifts, with their cancellations and time on trips.

    A trip lasts from request to completion, and has zero duration if its completion time is null or
    precedes the request. A shift ends when more than `break_minutes` pass without a trip.
    Overlapping time is counted once in `busy_seconds`.

    Uses a sweep line: each trip emits deltas for two counters, trips in progress and trips that
    keep the shift open. Their running sums mark where shifts begin, and scale to any number of
    trips per driver.
    """
    with_request_time = read_table(spark, source, "trips").filter(
        "request_at IS NOT NULL"
    )
    trips = deduplicate_trips(
        filter_real_trips(with_request_time, read_table(spark, source, "driver")),
        "driver_uuid",
        "request_at",
        F.greatest("request_at", "completed_at").alias("ends_at"),
        has_status(CANCELLED),
    )
    break_interval = f"INTERVAL {int(break_minutes)} MINUTES"
    deltas = trips.selectExpr(
        "driver_uuid",
        f"""stack(3,
            request_at, 1, 1, 1, int({CANCELLED}),
            ends_at, -1, 0, 0, 0,
            ends_at + {break_interval}, 0, -1, 0, 0) AS (moment, busy, open, trips, cancelled)""",
    )
    events = materialize(merge_totals([deltas], ["driver_uuid", "moment"]))
    sample = Sample(events.select("driver_uuid", "moment"))
    running_counts = _with_running_sums(
        events, sample, {f"{name}_now": F.col(name) for name in ("busy", "open")}
    )
    is_shift_start = F.expr("int(open_now = open)")
    shift_events = _with_running_sums(
        materialize(running_counts), sample, {"shift_no": is_shift_start}
    )

    # Total the busy intervals by adding each end time and subtracting each start time.
    seconds = "CAST(moment - TIMESTAMP_NTZ '2000-01-01' AS DECIMAL(24, 6))"
    busy_seconds = f"sum({seconds} * (int(busy_now = 0) - int(busy_now = busy)))"
    shifts = shift_events.groupBy("driver_uuid", "shift_no").agg(
        F.min("moment").alias("shift_start"),
        F.expr(f"max(moment) - {break_interval} AS shift_end"),
        F.sum("trips").alias("trips"),
        F.sum("cancelled").alias("cancelled"),
        F.expr(f"double({busy_seconds}) AS busy_seconds"),
    )
    return shifts.drop("shift_no")


def _with_running_sums(
    events: DataFrame, sample: Sample, sums: Mapping[str, Column]
) -> DataFrame:
    slices = Slices.of(events, "driver_uuid", F.col("moment"), sample)
    return slices.add_preceding(slices.sums_within(sums), sums).select(
        *events.columns, *sums
    )
