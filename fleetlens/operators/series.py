"""Operations on time series that have one row per key and date.

A series' length is bounded by its date range, regardless of input volume, so it fits in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.times import month_end_after


def add_lag_features(
    series: DataFrame, by: Sequence[str], period_col: str, value_col: str, num_lags: int
) -> DataFrame:
    """Add lagged values as `lag_1`, `lag_2` and so on, dropping rows where any lag is missing."""
    window = Window.partitionBy(*by).orderBy(period_col)
    lag_cols = {
        f"lag_{k}": F.lag(value_col, k).over(window) for k in range(1, num_lags + 1)
    }
    return series.withColumns(lag_cols).dropna(subset=list(lag_cols))


def last_observation(
    series: DataFrame, by: Sequence[str], period_col: str, value_col: str
) -> DataFrame:
    """Return the latest period and value of each series, and its length as `periods`."""
    return series.groupBy(*by).agg(
        F.max(period_col).alias(period_col),
        F.max_by(value_col, period_col).alias(value_col),
        F.count("*").alias("periods"),
    )


def find_missing_months(df: DataFrame, by: Sequence[str], date_col: str) -> DataFrame:
    """Return each gap of consecutive missing months between a key's first and last month.

    `gap_start` and `gap_end` are the month-end dates of the first and last missing months.
    """
    months = df.select(*by, F.last_day(date_col).alias("month")).distinct()
    previous_month = F.lag("month").over(Window.partitionBy(*by).orderBy("month"))
    gaps = months.withColumn("previous", previous_month).select(
        *by,
        month_end_after("previous").alias("gap_start"),
        month_end_after("month", -1).alias("gap_end"),
        (F.months_between("month", "previous").cast("int") - 1).alias("missing_months"),
    )
    return gaps.filter("missing_months > 0")


def add_seasonal_decomposition(
    series: DataFrame, by: Sequence[str], month_col: str, value_col: str
) -> DataFrame:
    """Add `trend` and `seasonal` components to monthly values, using classical decomposition.

    The trend is a centred 2x12 moving average, and is null unless all 13 calendar months have a
    value. The effect of each month of the year is its mean detrended value. The seasonal components
    are the mean-centred effects, and are null for the whole series if any of the 12 is missing.
    """
    month_window = Window.partitionBy(*by).orderBy(
        F.year(month_col) * 12 + F.month(month_col)
    )
    outer_window = month_window.rangeBetween(-6, 6)
    inner_window = month_window.rangeBetween(-5, 5)
    moving_avg = (
        F.sum(value_col).over(outer_window) + F.sum(value_col).over(inner_window)
    ) / 24
    with_trend = series.withColumn(
        "trend", F.when(F.count(value_col).over(outer_window) == 13, moving_avg)
    )

    series_window = Window.partitionBy(*by)
    season_window = Window.partitionBy(*by, F.month(month_col))
    effect = F.avg(F.col(value_col) - F.col("trend")).over(season_window)
    deduplicated_effect = F.when(
        F.col(month_col) == F.min(month_col).over(season_window), effect
    )
    centred_effect = F.col("_effect") - F.avg("_once").over(series_window)
    seasonal = F.when(F.count("_once").over(series_window) == 12, centred_effect).alias(
        "seasonal"
    )
    with_effects = with_trend.withColumns(
        {"_effect": effect, "_once": deduplicated_effect}
    )
    return with_effects.select(*with_trend.columns, seasonal)
