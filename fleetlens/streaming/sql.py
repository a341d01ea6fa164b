"""DuckDB reference queries for each streaming job's expected output once all input has arrived."""

from fleetlens.plans.accidents.sql import CLEAN, TOTALS
from fleetlens.plans.deliveries_sql import UPLOADED_POINTS
from fleetlens.plans.trips.sql import LOCAL_TIME, NUMBERED_REAL_TRIPS, REAL_TRIPS
from fleetlens.plans.widgets.sql import NAMED_STATES, located_points_sql

_KEPT_POINTS = (
    "(SELECT * FROM widget_points WHERE isfinite(widgets) AND widgets <= 9288.83183)"
)

STREAM_TRIP_INGEST = """
    SELECT DISTINCT trips.uuid AS trip_uuid, trips.* EXCLUDE uuid,
        coalesce(is_test_account, false) AS is_test_trip
    FROM trips LEFT JOIN driver ON driver.uuid = driver_uuid"""

STREAM_COMPLETED_TRIPS = f"""
    SELECT completed_at::DATE AS completed_on, city_uuid, count(*) AS completed_trips
    FROM {REAL_TRIPS} WHERE status = 'completed' AND completed_at IS NOT NULL GROUP BY 1, 2"""

STREAM_CITY_TRIPS_PER_DRIVER = f"""
    SELECT city_uuid, local_at::DATE AS local_date, count(*) AS trips,
        count(DISTINCT driver_uuid) AS drivers,
        count(*) / nullif(drivers, 0) AS average_trip_per_driver
    FROM (
        SELECT DISTINCT trips.*, {LOCAL_TIME} AS local_at
        FROM trips JOIN city ON city.uuid = city_uuid)
    WHERE local_at IS NOT NULL GROUP BY 1, 2"""

STREAM_DRIVER_CANCELLATION = f"""
    SELECT driver_uuid, count(*) AS trips, max(request_at) AS last_request_at,
        avg(cancelled) AS pct_cancelled, avg(cancelled) FILTER (from_last <= 100) AS pct_latest100
    FROM {NUMBERED_REAL_TRIPS} GROUP BY 1"""

STREAM_ACCIDENT_RATES = f"""
    SELECT month_ending, segment, count(*) AS reports, {TOTALS} FROM {CLEAN} GROUP BY 1, 2"""

STREAM_WIDGET_CSV_INGEST = UPLOADED_POINTS

STREAM_STATE_TOTALS = f"""
    SELECT state, date_trunc('month', observed_at)::DATE AS month_start,
        count(*) AS points, sum(widgets) AS total_widgets
    FROM {located_points_sql(_KEPT_POINTS)} WHERE state IS NOT NULL GROUP BY 1, 2"""

STREAM_GEOCODED_TOTALS = f"""
    SELECT state, count(*) AS results, sum(widgets) AS total_widgets
    FROM {_KEPT_POINTS} JOIN {NAMED_STATES} USING (point_id) GROUP BY state"""
