"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetlens import streaming
from fleetlens.plans import (
    accidents,
    deliveries,
    driver_history,
    trends,
    trips,
    widgets,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name)
    for module in (
        trips,
        driver_history,
        deliveries,
        accidents,
        widgets,
        streaming,
        trends,
    )
    for name in module.__all__
}
