"""Poisson regression with exposure, modelling event rates as a product of per-level factors."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.linear_model import INTERCEPT, LinearModel
from fleetlens.operators.ridge import fit_cells

# A level has converged when its fitted and observed event counts agree within either tolerance.
_RELATIVE_TOLERANCE = 5e-4
_ABSOLUTE_TOLERANCE = 5e-3

_MAX_STEPS = 100
_MAX_STEP_SIZE = 3.0
_DAMPING = 1e-6


def fit_rate_factors(
    cells: DataFrame, features: Sequence[str], events_column: str, exposure_column: str
) -> LinearModel:
    """Fit a log-rate model whose expected event totals match the observed totals for every level.

    `cells` has one row per level combination and is scanned once per iteration, so checkpoint it.
    Newton's method converges in a few iterations even with correlated features, where iterative
    proportional fitting needs hundreds. A level with no events gets a factor of 0.
    """
    spark = cells.sparkSession

    def compute_newton_step(predicted_cells: DataFrame) -> pd.DataFrame:
        """Return each term's fitted events (`support`), residual (`total`) and step (`weight`)."""
        residuals = predicted_cells.withColumn(
            "total", F.col(events_column) - F.col("support")
        )
        return fit_cells(
            residuals.where("support > 0"), features, [_DAMPING]
        ).set_index("term")

    observed = cells.withColumns(
        {"support": F.col(exposure_column), "total": F.col(events_column)}
    )
    weights = _initial_factors(fit_cells(observed, features, [1.0]).set_index("term"))
    for _ in range(_MAX_STEPS):
        model = LinearModel.of(spark, features, weights.reset_index())
        expected_events = F.exp("prediction") * F.col(exposure_column)
        step = compute_newton_step(
            model.predict(cells).withColumn("support", expected_events)
        )
        tolerance = np.maximum(
            _RELATIVE_TOLERANCE * step["support"], _ABSOLUTE_TOLERANCE
        )
        if (step["total"].abs() <= tolerance).all():
            return model
        step_scale = _MAX_STEP_SIZE / max(step["weight"].abs().max(), _MAX_STEP_SIZE)
        weights.loc[step.index, "weight"] += step_scale * step["weight"]
    raise RuntimeError(f"The rate factors did not balance within {_MAX_STEPS} steps")


def _initial_factors(marginals: pd.DataFrame) -> pd.DataFrame:
    """Initialize the weights to the logs of the overall rate and each level's relative rate."""
    rates = marginals["total"] / marginals["support"]
    overall_rate = rates.get(INTERCEPT) or 1.0
    factors = rates.where(rates.index == INTERCEPT, rates / overall_rate)
    with np.errstate(divide="ignore"):
        return marginals.assign(weight=np.log(factors))
