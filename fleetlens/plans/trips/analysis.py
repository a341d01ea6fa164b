"""End-to-end trip analysis job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from fleetlens.plans.trips.cancellations import (
    CANCELLATION_RATE,
    cancellation_rate_table,
)
from fleetlens.plans.trips.volume import (
    CITY_PERIOD,
    COMPLETED_PERIOD,
    HOME_COUNTRY,
    LARGE_CITY_TRIPS,
    completed_trip_count,
    real_driver_share,
    trips_per_driver_by_city,
)
from fleetlens.session import run_concurrently
from fleetlens.sources.sinks import OutputFolder


def trip_metrics_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    completed_period: Sequence[str] = COMPLETED_PERIOD,
    city_period: Sequence[str] = CITY_PERIOD,
    country: str = HOME_COUNTRY,
    threshold: int = LARGE_CITY_TRIPS,
) -> DataFrame:
    """Publish the four trip reports and return a one-row summary of the stored tables.

    The tables are `real_driver_share`, `completed_trip_count`, `trips_per_driver` and
    `cancellation_rate`. If `cancellation_rate` already exists, the job fails before writing
    anything. That table is written last, so an interrupted run can be retried.
    """
    results = OutputFolder(spark, output)
    results.require_new(CANCELLATION_RATE)
    completed_kwargs, city_kwargs = (
        dict(zip(("start", "end"), p)) for p in (completed_period, city_period)
    )
    driver_share, trip_count, city_metrics = run_concurrently(
        spark,
        lambda: results.publish("real_driver_share", real_driver_share(spark, source)),
        lambda: results.publish(
            "completed_trip_count",
            completed_trip_count(spark, source, **completed_kwargs),
        ),
        lambda: trips_per_driver_by_city(
            spark,
            source,
            results.path,
            country=country,
            threshold=threshold,
            **city_kwargs,
        ),
    )
    rates = cancellation_rate_table(spark, source, results.path)
    subqueries = {
        "of_count": _summary_subquery(trip_count, "completed_trips"),
        "of_cities": _summary_subquery(
            city_metrics,
            "count(*) AS cities",
            "coalesce(sum(trips), 0) AS city_trips",
            "count_if(above_threshold) AS busy_cities",
        ),
        "of_rates": _summary_subquery(
            rates,
            "count(*) AS cancellation_rows",
            "avg(pct_cancelled) AS mean_pct_cancelled",
            "avg(pct_cancelled_last100) AS mean_pct_cancelled_last100",
        ),
    }
    summary = driver_share.withColumns(subqueries)
    return summary.select(
        "not_test_driver_percentage", *[f"{name}.*" for name in subqueries]
    )


def _summary_subquery(df: DataFrame, *exprs: str) -> Column:
    return df.selectExpr(f"struct({', '.join(exprs)})").scalar()
