"""Jobs on trips, drivers and cities."""

from fleetlens.plans.trips.analysis import trip_metrics_job
from fleetlens.plans.trips.cancellations import (
    cancellation_by_experience,
    cancellation_rate_table,
    cancellation_risk_model,
    driver_cancellation_scorecard,
    first_trips_per_driver,
    prior_trip_counts,
    top_cancelling_drivers,
    trailing_cancellation_rate,
)
from fleetlens.plans.trips.quality import trip_integrity_audit, trips_by_account_kind
from fleetlens.plans.trips.refresh import cancellation_rate_refresh
from fleetlens.plans.trips.shifts import driver_shifts
from fleetlens.plans.trips.turnover import driver_turnover
from fleetlens.plans.trips.volume import (
    approx_active_drivers,
    busy_city_months,
    city_month_trip_metrics,
    completed_trip_count,
    local_hour_demand,
    real_driver_share,
    trips_in_local_time,
    trips_per_driver_by_city,
)

__all__ = [
    "approx_active_drivers",
    "busy_city_months",
    "cancellation_by_experience",
    "cancellation_rate_refresh",
    "cancellation_rate_table",
    "cancellation_risk_model",
    "city_month_trip_metrics",
    "completed_trip_count",
    "driver_cancellation_scorecard",
    "driver_shifts",
    "driver_turnover",
    "first_trips_per_driver",
    "local_hour_demand",
    "prior_trip_counts",
    "real_driver_share",
    "top_cancelling_drivers",
    "trailing_cancellation_rate",
    "trip_integrity_audit",
    "trip_metrics_job",
    "trips_by_account_kind",
    "trips_in_local_time",
    "trips_per_driver_by_city",
]
