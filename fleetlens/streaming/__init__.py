"""Streaming jobs.

These are called like batch jobs. Each processes the available input and returns its output table.
Rerunning a job with the same `output` folder resumes from its checkpoint.
"""

from fleetlens.streaming.accidents import stream_accident_rates
from fleetlens.streaming.trips import (
    stream_city_trips_per_driver,
    stream_completed_trips,
    stream_driver_cancellation,
    stream_trip_ingest,
)
from fleetlens.streaming.widgets import (
    stream_geocoded_totals,
    stream_state_totals,
    stream_widget_csv_ingest,
)

__all__ = [
    "stream_accident_rates",
    "stream_city_trips_per_driver",
    "stream_completed_trips",
    "stream_driver_cancellation",
    "stream_geocoded_totals",
    "stream_state_totals",
    "stream_trip_ingest",
    "stream_widget_csv_ingest",
]
