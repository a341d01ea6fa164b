"""Autoregressive forecasts of monthly accident rates.

Each series has one pooled rate per date with at least one cleaned report. Missing months are
skipped rather than imputed, and forecasts are not clipped at zero.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.autoregression import ar_backtest, ar_fit, ar_forecast
from fleetlens.operators.series import add_lag_features, find_missing_months
from fleetlens.plans.accidents.cleaning import clean_accident_reports
from fleetlens.plans.accidents.rates import monthly_rates
from fleetlens.sources.workspace import checkpoint

# Number of lagged rates used as predictors.
AR_ORDER = 6

_SERIES_COLUMNS = ("month_ending", "accident_rate")


def history_with_forecast(clean_reports: DataFrame, order: int = AR_ORDER) -> DataFrame:
    history = checkpoint(monthly_rates(clean_reports))
    forecast = (
        ar_forecast(history, [], *_SERIES_COLUMNS, order)
        .select(*_SERIES_COLUMNS)
        .dropna()
    )
    return history.withColumn("is_forecast", F.lit(False)).union(
        forecast.withColumn("is_forecast", F.lit(True))
    )


def monthly_rate_forecast(
    spark: SparkSession, source: str, *, order: int = AR_ORDER
) -> DataFrame:
    """Return the overall monthly accident rates and a forecast for the next month.

    The forecast is omitted if there are fewer than 2 * order + 1 months of history.
    """
    return history_with_forecast(clean_accident_reports(spark, source), order)


def rate_autoregression_coefficients(
    spark: SparkSession, source: str, *, order: int = AR_ORDER
) -> DataFrame:
    """Return the autoregression coefficients for each product. Term 0 is the intercept."""
    coefficients = ar_fit(
        _load_monthly_rates(spark, source, "product"),
        ["product"],
        *_SERIES_COLUMNS,
        order,
    )
    return coefficients.withColumnRenamed("periods", "months")


def city_product_rate_forecasts(
    spark: SparkSession, source: str, *, order: int = AR_ORDER
) -> DataFrame:
    """Forecast next month's rate with one model per city and product; null if history is too short."""
    series_keys = ["city", "product"]
    return ar_forecast(
        _load_monthly_rates(spark, source, *series_keys),
        series_keys,
        *_SERIES_COLUMNS,
        order,
    ).selectExpr(
        *series_keys,
        "periods AS months",
        "month_ending AS forecast_month",
        "accident_rate AS forecast_rate",
    )


def city_rate_year_ahead(
    spark: SparkSession, source: str, *, order: int = AR_ORDER, min_months: int = 24
) -> DataFrame:
    """Recursively forecast each city's accident rate for the next twelve months."""
    forecasts = ar_forecast(
        _load_monthly_rates(spark, source, "city"),
        ["city"],
        *_SERIES_COLUMNS,
        order,
        steps=12,
    )
    return forecasts.filter(F.col("periods") >= min_months).selectExpr(
        "city", "horizon", "month_ending", "accident_rate AS forecast_rate"
    )


def rate_forecast_backtest(
    spark: SparkSession, source: str, *, order: int = AR_ORDER, min_months: int = 24
) -> DataFrame:
    """Backtest the one-month-ahead forecast against each product's actual rates.

    `naive_rate` is the previous month's rate, the baseline a useful forecast must outperform.
    """
    series = _load_monthly_rates(spark, source, "product")
    return ar_backtest(
        series, ["product"], *_SERIES_COLUMNS, order, min_months
    ).withColumnsRenamed(
        {
            "accident_rate": "actual_rate",
            "forecast": "forecast_rate",
            "previous": "naive_rate",
        }
    )


def forecast_accuracy_by_product(
    spark: SparkSession, source: str, *, order: int = AR_ORDER, min_months: int = 24
) -> DataFrame:
    """Summarize backtest errors by product and compare them with the naive baseline.

    `bias` is the mean of forecast minus actual rate, and `mean_error` is the mean absolute error. A
    `relative_error` below 1 means the forecast outperforms repeating the previous month's rate.
    """
    backtest = rate_forecast_backtest(spark, source, order=order, min_months=min_months)
    error_metrics = (
        backtest.dropna()
        .groupBy("product")
        .agg(
            F.count("*").alias("forecasts"),
            F.expr("avg(forecast_rate - actual_rate) AS bias"),
            F.expr("avg(abs(forecast_rate - actual_rate)) AS mean_error"),
            F.expr("avg(abs(naive_rate - actual_rate)) AS naive_error"),
        )
    )
    return error_metrics.withColumn(
        "relative_error", F.try_divide("mean_error", "naive_error")
    )


def city_rate_lag_features(
    spark: SparkSession, source: str, *, order: int = AR_ORDER
) -> DataFrame:
    """Return each city's monthly accident rate with lag features for downstream models."""
    return add_lag_features(
        _load_monthly_rates(spark, source, "city"), ["city"], *_SERIES_COLUMNS, order
    )


def accident_series_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find the months missing from each city/product series, which forecasts silently skip."""
    reports = clean_accident_reports(spark, source)
    return find_missing_months(reports, ["city", "product"], "month_ending")


def _load_monthly_rates(
    spark: SparkSession, source: str, *series_keys: str
) -> DataFrame:
    return monthly_rates(clean_accident_reports(spark, source), *series_keys)
