"""Per-series autoregressive (AR) models, for any number of series.

Each value is regressed on an intercept and `order` lags by least squares, using the minimum-norm
solution if the fit is not unique. Missing periods are skipped, not imputed. Series length is
bounded by the number of calendar periods, so each grouped series is small enough to fit in a task.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.times import month_end_after


def min_series_length(order: int) -> int:
    """Return the minimum series length that gives as many equations as coefficients."""
    return 2 * order + 1


def ar_fit(
    series: DataFrame, by: Sequence[str], period_col: str, value_col: str, order: int
) -> DataFrame:
    """Fit each series and return its `coefficient` per `term`, with its length as `periods`.

    Term 0 is the intercept and term k is lag k. Series that are too short to fit are omitted.
    """
    coefficients = _apply_per_series(
        lambda values: _fit_coefficients(values, order), order
    )
    terms = F.posexplode(coefficients).alias("term", "coefficient")
    return _collect_series(series, by, period_col, value_col).select(
        *by, terms, "periods"
    )


def ar_forecast(
    series: DataFrame,
    by: Sequence[str],
    period_col: str,
    value_col: str,
    order: int,
    steps: int = 1,
) -> DataFrame:
    """Recursively forecast each monthly series for the next `steps` month ends.

    Returns `horizon` (1-based), the period and value, and the series length as `periods`. The
    value is null for a series that is too short to fit.
    """
    forecast = _apply_per_series(
        lambda values: _forecast_values(values, order, steps), order
    )
    with_forecast = _collect_series(series, by, period_col, value_col).withColumn(
        "_path", forecast
    )
    with_horizon = with_forecast.withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(steps)))
    )
    return with_horizon.select(
        *by,
        "horizon",
        month_end_after("_latest", F.col("horizon")).alias(period_col),
        F.element_at("_path", F.col("horizon")).alias(value_col),
        "periods",
    )


def ar_backtest(
    series: DataFrame,
    by: Sequence[str],
    period_col: str,
    value_col: str,
    order: int,
    min_history: int,
) -> DataFrame:
    """Backtest one-step-ahead forecasts over an expanding window.

    Each observation after the first `min_history` gets a `forecast` based only on earlier ones.
    `previous` is the preceding observation, which serves as the naive baseline.
    """
    history_window = (
        Window.partitionBy(*by)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_history = series.withColumn(
        "_values", F.collect_list(value_col).over(history_window)
    )
    next_value = _apply_per_series(
        lambda values: _forecast_values(values, order, 1), order
    )[0]
    return with_history.where(F.size("_values") >= min_history).select(
        *by,
        period_col,
        value_col,
        next_value.alias("forecast"),
        F.try_element_at("_values", F.lit(-1)).alias("previous"),
    )


def _collect_series(
    series: DataFrame, by: Sequence[str], period_col: str, value_col: str
) -> DataFrame:
    aggregated = series.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct(period_col, value_col)))[value_col].alias(
            "_values"
        ),
        F.max(period_col).alias("_latest"),
        F.count("*").alias("periods"),
    )
    return aggregated.where("periods > 0")


def _apply_per_series(func: Callable[[np.ndarray], np.ndarray], order: int) -> Column:
    @F.pandas_udf("array<double>")
    def autoregression(batch: pd.Series) -> pd.Series:
        results = [
            func(values) if len(values) >= min_series_length(order) else None
            for values in batch
        ]
        return pd.Series(results, dtype=object)

    return autoregression("_values")


def _fit_coefficients(values: np.ndarray, order: int) -> np.ndarray:
    lags = [values[order - k : -k] for k in range(1, order + 1)]
    design_matrix = np.column_stack([np.ones(len(values) - order), *lags])
    return np.linalg.lstsq(design_matrix, values[order:], rcond=None)[0]


def _forecast_values(values: np.ndarray, order: int, steps: int) -> np.ndarray:
    coefficients = _fit_coefficients(values, order)
    for _ in range(steps):
        values = np.append(
            values, coefficients[0] + coefficients[1:] @ values[::-1][:order]
        )
    return values[-steps:]
