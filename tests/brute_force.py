"""Single-machine reference implementations of the models, used to validate the Spark jobs."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from fleetlens.plans.accidents.sql import CLEAN_ACCIDENT_REPORTS
from tests.support import sql

FEATURES = ["level", "city", "product"]


def load_clean_reports(source: str) -> pd.DataFrame:
    reports = sql(source, f"{CLEAN_ACCIDENT_REPORTS} ORDER BY row_id").to_pandas()
    is_before_cutoff = pd.to_datetime(reports["month_ending"]) < "2016-01-01"
    return reports.assign(level=reports["segment"].str[8:], is_early=is_before_cutoff)


def compute_rate_series(reports: pd.DataFrame) -> pd.Series:
    monthly_totals = reports.groupby("month_ending")[
        ["reported_accidents", "miles"]
    ].sum()
    return monthly_totals["reported_accidents"] / monthly_totals["miles"] * 1e6


def fit_autoregression(rates: Sequence[float]) -> np.ndarray:
    rates = list(rates)
    design_matrix = [
        [1.0, *reversed(rates[end - 6 : end])] for end in range(6, len(rates))
    ]
    return np.linalg.pinv(np.array(design_matrix)) @ rates[6:]


def forecast_rates(rates: Sequence[float], steps: int = 1) -> list[float]:
    coefficients = fit_autoregression(rates)
    values = list(rates)
    for _ in range(steps):
        values.append(float(coefficients @ [1.0, *reversed(values[-6:])]))
    return values[-steps:]


def month_end(day, month_offset: int = 1):
    return (pd.Period(day, "M") + month_offset).end_time.date()


class Ridge:
    """Ridge regression via least squares on the full one-hot matrix augmented with an L2 penalty."""

    def __init__(
        self,
        train: pd.DataFrame,
        features: Sequence[str] = FEATURES,
        alpha: float = 0.1,
    ):
        self.features = list(features)
        indicators = self._indicators(train)
        n_rows, n_columns = indicators.shape
        design_matrix = np.block(
            [
                [np.ones((n_rows, 1)), indicators],
                [np.zeros((n_columns, 1)), alpha**0.5 * np.eye(n_columns)],
            ]
        )
        target = np.concatenate([train["accident_rate"], np.zeros(n_columns)])
        coefficients = np.linalg.solve(
            design_matrix.T @ design_matrix, design_matrix.T @ target
        )
        self.intercept = coefficients[0]
        self.weights = pd.Series(coefficients[1:], indicators.columns)

    def known(self, reports: pd.DataFrame) -> pd.DataFrame:
        return self._indicators(reports).reindex(
            columns=self.weights.index, fill_value=0.0
        )

    def predict(self, reports: pd.DataFrame) -> pd.Series:
        return self.intercept + self.known(reports) @ self.weights

    def r2(self, reports: pd.DataFrame) -> float | None:
        rates = reports["accident_rate"]
        if rates.nunique() < 2:
            return None
        return float(
            1 - ((rates - self.predict(reports)) ** 2).mean() / rates.var(ddof=0)
        )

    def _indicators(self, reports: pd.DataFrame) -> pd.DataFrame:
        return pd.get_dummies(
            reports[self.features].astype(str), prefix_sep=":", dtype=float
        )
