from datetime import date

import numpy as np
import pytest

from fleetlens.operators.autoregression import ar_fit, ar_forecast
from fleetlens.plans import accidents
from tests.brute_force import (
    fit_autoregression,
    load_clean_reports,
    forecast_rates,
    month_end,
    compute_rate_series,
)
from tests.support import assert_same_rows, make_df

TOLERANCE = 1e-6


def compute_rate_series_by_group(source, *keys):
    return {
        key: compute_rate_series(group)
        for key, group in load_clean_reports(source).groupby(list(keys))
    }


def test_monthly_history_is_followed_by_one_forecast(spark, source):
    rates = compute_rate_series(load_clean_reports(source))
    expected = [(month, rate, False) for month, rate in rates.items()]
    expected.append((month_end(rates.index[-1]), *forecast_rates(rates), True))
    assert_same_rows(
        accidents.monthly_rate_forecast(spark, source), expected, TOLERANCE
    )


def test_coefficients_per_product(spark, source):
    expected = [
        (*key, term, coefficient, len(rates))
        for key, rates in compute_rate_series_by_group(source, "product").items()
        if len(rates) >= 13
        for term, coefficient in enumerate(fit_autoregression(rates))
    ]
    assert_same_rows(
        accidents.rate_autoregression_coefficients(spark, source), expected, TOLERANCE
    )


def test_forecast_per_city_and_product(spark, source):
    expected = []
    for key, rates in compute_rate_series_by_group(source, "city", "product").items():
        forecast = forecast_rates(rates)[0] if len(rates) >= 13 else None
        expected.append((*key, len(rates), month_end(rates.index[-1]), forecast))
    assert_same_rows(
        accidents.city_product_rate_forecasts(spark, source), expected, TOLERANCE
    )


def test_year_ahead_forecast_is_recursive(spark, source):
    expected = [
        (*key, horizon, month_end(rates.index[-1], horizon), value)
        for key, rates in compute_rate_series_by_group(source, "city").items()
        if len(rates) >= 24
        for horizon, value in enumerate(forecast_rates(rates, 12), start=1)
    ]
    assert_same_rows(accidents.city_rate_year_ahead(spark, source), expected, TOLERANCE)


def test_backtest_trains_only_on_earlier_months(spark, source):
    expected = [
        (
            *key,
            rates.index[n],
            rates.iloc[n],
            *forecast_rates(rates.iloc[:n]),
            rates.iloc[n - 1],
        )
        for key, rates in compute_rate_series_by_group(source, "product").items()
        for n in range(24, len(rates))
    ]
    assert_same_rows(
        accidents.rate_forecast_backtest(spark, source), expected, TOLERANCE
    )


def test_accuracy_aggregates_backtest_errors(spark, awkward_source):
    expected = []
    for key, rates in compute_rate_series_by_group(awkward_source, "product").items():
        errors = [
            forecast_rates(rates.iloc[:n])[0] - rates.iloc[n]
            for n in range(24, len(rates))
        ]
        if errors:
            mae = np.abs(errors).mean()
            naive_mae = rates.diff().iloc[24:].abs().mean()
            expected.append(
                (*key, len(errors), np.mean(errors), mae, naive_mae, mae / naive_mae)
            )
    accuracy = accidents.forecast_accuracy_by_product(spark, awkward_source)
    assert_same_rows(accuracy, expected, TOLERANCE)


def test_degenerate_series_use_minimum_norm_solution(spark):
    series_values = {
        "zero": [0.0] * 13,
        "flat": [2.0] * 13,
        "line": list(range(13)),
        "short": [1.0] * 12,
    }
    rows = [
        (name, month_end(date(2015, 1, 1), month), float(value))
        for name, values in series_values.items()
        for month, value in enumerate(values)
    ]
    series = make_df(spark, "name string, month date, rate double", rows)
    forecast = ar_forecast(series, ["name"], "month", "rate", 6).select("name", "rate")
    assert_same_rows(
        forecast, [("zero", 0.0), ("flat", 2.0), ("line", 13.0), ("short", None)]
    )
    flat_fit = ar_fit(series, ["name"], "month", "rate", 6).filter("name = 'flat'")
    assert_same_rows(flat_fit.select("coefficient"), [(2 / 25,)] + [(4 / 25,)] * 6)


@pytest.mark.parametrize(
    "job",
    [
        accidents.monthly_rate_forecast,
        accidents.rate_autoregression_coefficients,
        accidents.city_product_rate_forecasts,
        accidents.city_rate_year_ahead,
        accidents.rate_forecast_backtest,
    ],
)
def test_empty_input_returns_no_forecasts(spark, job, empty_source):
    assert job(spark, empty_source).collect() == []
