"""Batch jobs for mileage and accident reports."""

from fleetlens.plans.accidents.analysis import accident_analysis_job
from fleetlens.plans.accidents.cleaning import (
    accident_outlier_review,
    clean_accident_reports,
    rejected_accident_reports,
    repeated_accident_reports,
)
from fleetlens.plans.accidents.comparisons import (
    accident_rate_change_breakdown,
    accident_rate_intervals,
    outlier_limit_sensitivity,
)
from fleetlens.plans.accidents.features import (
    exact_train_test_split,
    one_hot_report_features,
)
from fleetlens.plans.accidents.forecasts import (
    accident_series_gaps,
    city_product_rate_forecasts,
    city_rate_lag_features,
    city_rate_year_ahead,
    forecast_accuracy_by_product,
    monthly_rate_forecast,
    rate_autoregression_coefficients,
    rate_forecast_backtest,
)
from fleetlens.plans.accidents.models import (
    accident_rate_regression,
    holdout_r2_by_product,
    multiplicative_rate_model,
    ridge_alpha_selection,
    ridge_interaction_model,
    ridge_rate_coefficients,
    score_new_reports,
    tuned_rate_model_job,
)
from fleetlens.plans.accidents.rates import (
    accident_rate_cube,
    accident_rate_seasonality,
    accident_rates_by_dimension,
    latest_rate_per_series,
    standardized_city_rates,
)
from fleetlens.plans.accidents.restatement import accident_restatement_job
from fleetlens.plans.accidents.spread import (
    approx_rate_quartiles,
    iterative_rate_outlier_trim,
    product_rate_box_stats,
)
from fleetlens.plans.accidents.totals import accident_totals_upsert

__all__ = [
    "accident_analysis_job",
    "accident_outlier_review",
    "accident_rate_change_breakdown",
    "accident_rate_cube",
    "accident_rate_intervals",
    "accident_rate_regression",
    "accident_rate_seasonality",
    "accident_rates_by_dimension",
    "accident_restatement_job",
    "accident_series_gaps",
    "accident_totals_upsert",
    "approx_rate_quartiles",
    "city_product_rate_forecasts",
    "city_rate_lag_features",
    "city_rate_year_ahead",
    "clean_accident_reports",
    "exact_train_test_split",
    "forecast_accuracy_by_product",
    "holdout_r2_by_product",
    "iterative_rate_outlier_trim",
    "latest_rate_per_series",
    "monthly_rate_forecast",
    "multiplicative_rate_model",
    "one_hot_report_features",
    "outlier_limit_sensitivity",
    "product_rate_box_stats",
    "rate_autoregression_coefficients",
    "rate_forecast_backtest",
    "rejected_accident_reports",
    "repeated_accident_reports",
    "ridge_alpha_selection",
    "ridge_interaction_model",
    "ridge_rate_coefficients",
    "score_new_reports",
    "standardized_city_rates",
    "tuned_rate_model_job",
]
