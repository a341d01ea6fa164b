"""Ridge regression on categorical features, fitted to the output of `aggregate_level_cells`.

The model minimises the sum of squared errors plus alpha times the sum of squared weights. The
intercept is not penalised. Models of all sizes are solved by preconditioned conjugate gradients.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import Lookup, estimate_row_bytes
from fleetlens.operators.linear_model import (
    INTERCEPT,
    LinearModel,
    r2_score,
    feature_term,
)
from fleetlens.session import run_concurrently
from fleetlens.settings import MAX_SOLVER_STEPS, MAX_WEIGHTS, PAIR_SUM_BYTES
from fleetlens.sources.workspace import checkpoint_with_metrics

# The solver stops when the relative residual reaches the target. Rounding error accumulates in its
# running estimate, so the residual is then recomputed and checked against the accepted tolerance.
_TARGET_RESIDUAL = 1e-15
_ACCEPTED_RESIDUAL = 1e-10

_WEIGHT_TYPES = {
    "term": "string",
    "support": "float64",
    "total": "float64",
    "alpha": "float64",
    "weight": "float64",
}

# Batched matrix-vector product, with one vector per row.
_MatrixProduct = Callable[[np.ndarray], np.ndarray]


def fit_ridge(cells: DataFrame, features: Sequence[str], alpha: float) -> LinearModel:
    """Fit a single ridge model to the output of `aggregate_level_cells`."""
    return LinearModel.of(
        cells.sparkSession, features, fit_cells(cells, features, [alpha])
    )


def fit_cells(
    cells: DataFrame, features: Sequence[str], alphas: Sequence[float]
) -> pd.DataFrame:
    """Return the fitted `weight` per `term` and `alpha`, with the term's `support` and `total`.

    A cell's `support` is its weight in the loss and `total` is its weighted sum of labels. Spark
    sums these for each pair of co-occurring terms to build the sparse normal equations. These are
    collected to the driver only if small; otherwise each iteration runs the matrix product in
    Spark. All alphas are solved as a batch, so they share one product per iteration.
    Raises if the number of terms exceeds `MAX_WEIGHTS` or the solver does not converge.
    """
    if min(alphas) <= 0:
        raise ValueError(
            "Indicators of all levels are collinear, so alpha must be positive"
        )
    spark = cells.sparkSession
    sums = _pair_sums(cells, features)
    is_diagonal = F.col("term") == F.col("other")
    pairs, metrics = checkpoint_with_metrics(
        sums, width=F.count_if(is_diagonal), size=F.sum(estimate_row_bytes(sums))
    )
    if not metrics["width"]:
        return pd.DataFrame(columns=list(_WEIGHT_TYPES)).astype(_WEIGHT_TYPES)
    if metrics["width"] > MAX_WEIGHTS.of(spark):
        raise ValueError(
            f"The model has {metrics['width']} weights; see {MAX_WEIGHTS.key}"
        )

    fits_on_driver = metrics["size"] <= PAIR_SUM_BYTES.of(spark)
    pairs_pdf = (
        (pairs if fits_on_driver else pairs.where(is_diagonal)).toArrow().to_pandas()
    )
    diagonal = pairs_pdf[pairs_pdf["term"] == pairs_pdf["other"]]
    terms = diagonal.set_index("term")[["support", "total"]].sort_index()
    term_names = terms.index
    product = (
        _local_matrix_product(pairs_pdf, term_names)
        if fits_on_driver
        else _spark_product(pairs, term_names)
    )
    support, total = terms.sum() / len(features)
    solutions = _solve(
        product, terms, support, np.array(alphas, float), MAX_SOLVER_STEPS.of(spark)
    )
    models = []
    for alpha, weights in zip(alphas, solutions):
        model = terms.assign(alpha=alpha, weight=weights)
        model.loc[INTERCEPT] = (
            support,
            total,
            alpha,
            (total - terms["support"] @ weights) / support,
        )
        models.append(model)
    return pd.concat(models).reset_index().astype(_WEIGHT_TYPES)


def cross_validate_ridge(
    cells: DataFrame, features: Sequence[str], alphas: Sequence[float], num_folds: int
) -> dict[float, float | None]:
    """Run k-fold cross-validation and return the mean out-of-fold R-squared for each alpha.

    `cells` is the output of `aggregate_level_cells`, grouped by the features and `fold`. A fold
    with a constant label scores 0.
    """
    alphas = [float(alpha) for alpha in alphas]

    def fit_excluding_fold(fold: int) -> pd.DataFrame:
        return fit_cells(cells.where(F.col("fold") != fold), features, alphas).assign(
            fold=fold
        )

    fold_weights = run_concurrently(
        cells.sparkSession, *[partial(fit_excluding_fold, n) for n in range(num_folds)]
    )
    models = LinearModel.of(cells.sparkSession, features, pd.concat(fold_weights))
    validation_cells = cells.withColumn("alpha", F.explode(F.lit(alphas)))
    by_fold = models.predict(validation_cells, by=["fold", "alpha"]).groupBy(
        "alpha", "fold"
    )
    scores = by_fold.agg(r2_score(if_constant=0.0).alias("r2"))
    mean_scores = dict(scores.groupBy("alpha").agg(F.avg("r2")).collect())
    return {alpha: mean_scores.get(alpha) for alpha in alphas}


def _pair_sums(cells: DataFrame, features: Sequence[str]) -> DataFrame:
    feature_pairs = list(combinations_with_replacement(features, 2))
    terms = [feature_term(name) for pair in feature_pairs for name in pair]
    stacked = F.stack(F.lit(len(feature_pairs)), *terms).alias("term", "other")
    sums = [F.sum(name).alias(name) for name in ("support", "total")]
    return cells.select(stacked, "support", "total").groupBy("term", "other").agg(*sums)


def _local_matrix_product(pairs: pd.DataFrame, terms: pd.Index) -> _MatrixProduct:
    left, right = (terms.get_indexer(pairs[side]) for side in ("term", "other"))
    triangle_values = pairs["support"].to_numpy() / np.where(left == right, 2, 1)
    rows, columns = np.concatenate([left, right]), np.concatenate([right, left])
    order = np.lexsort([columns, rows])
    columns, values = columns[order], np.tile(triangle_values, 2)[order]
    row_offsets = np.searchsorted(rows[order], np.arange(len(terms)))
    return lambda vectors: np.stack(
        [np.add.reduceat(values * vector[columns], row_offsets) for vector in vectors]
    )


def _spark_product(pairs: DataFrame, terms: pd.Index) -> _MatrixProduct:
    transposed = pairs.where("term != other").select("other", "term", "support")
    symmetric_matrix = pairs.select("term", "other", "support").union(transposed)

    def multiply(vectors: np.ndarray) -> np.ndarray:
        weights = {f"weight_{i}": vector for i, vector in enumerate(vectors)}
        weight_lookup = Lookup.local(
            pairs.sparkSession, pa.table({"other": terms, **weights})
        )
        products = [F.sum(F.col("support") * F.col(name)) for name in weights]
        sums = (
            weight_lookup.join(symmetric_matrix, ["other"])
            .groupBy("term")
            .agg(*products)
        )
        return sums.toArrow().to_pandas().set_index("term").loc[terms].to_numpy().T

    return multiply


def _solve(
    product: _MatrixProduct,
    terms: pd.DataFrame,
    rows: float,
    alphas: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Return one row of weights per alpha. `product` multiplies by the Gram matrix of pair sums."""
    support = terms["support"].to_numpy()
    total = terms["total"].to_numpy()
    feature_ids = pd.factorize(terms.index.str.split("=").str[0])[0]
    # Each feature's weights sum to zero at the optimum, so penalising that sum does not change the
    # solution. It keeps the system well conditioned when alpha is tiny relative to the row count.
    sum_penalty = rows / np.bincount(feature_ids) ** 2
    scales = (support + alphas[:, None]) ** -0.5

    def apply_operator(scaled_weights: np.ndarray, active: np.ndarray) -> np.ndarray:
        weights = scales[active] * scaled_weights
        # Centring eliminates the intercept from the system.
        centred = product(weights) - np.outer(weights @ support, support) / rows
        penalties = np.stack(
            [sum_penalty * np.bincount(feature_ids, vector) for vector in weights]
        )
        return scales[active] * (
            centred + alphas[active, None] * weights + penalties[:, feature_ids]
        )

    moments = total - support * total.sum() / support.sum()
    return scales * _conjugate_gradients(apply_operator, scales * moments, max_steps)


def _conjugate_gradients(
    apply_operator: Callable[[np.ndarray, np.ndarray], np.ndarray],
    rhs: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Solve one linear system per row of `rhs`. Each iteration updates only unconverged systems."""

    def row_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.sum(left * right, axis=1, keepdims=True)

    solutions = np.zeros_like(rhs)
    residuals = rhs.copy()
    directions = rhs.copy()
    tolerance_sq = _TARGET_RESIDUAL**2 * row_dot(rhs, rhs)
    for _ in range(max_steps):
        if not len(
            active := np.flatnonzero(row_dot(residuals, residuals) > tolerance_sq)
        ):
            break
        residual = residuals[active]
        direction = directions[active]
        matvec = apply_operator(direction, active)
        residual_sq = row_dot(residual, residual)
        step_size = residual_sq / row_dot(direction, matvec)
        solutions[active] += step_size * direction
        residuals[active] = residual = residual - step_size * matvec
        directions[active] = (
            residual + row_dot(residual, residual) / residual_sq * direction
        )
    row_norms = partial(np.linalg.norm, axis=1)
    residual_norms = row_norms(rhs - apply_operator(solutions, np.arange(len(rhs))))
    if not np.all(
        residual_norms <= _ACCEPTED_RESIDUAL * (row_norms(rhs) + row_norms(solutions))
    ):
        raise RuntimeError(f"The ridge model did not converge within {max_steps} steps")
    return solutions
