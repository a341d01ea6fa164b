"""Regression models of a report's accident rate on its segment, city and product.

The ridge models fit one coefficient per level and weight reports equally, regardless of mileage.
Levels not seen in training contribute 0, and predictions are not clipped.
"""

from collections.abc import Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numbers import MILLION
from fleetlens.operators.linear_model import (
    LinearModel,
    aggregate_level_cells,
    r2_score,
    rmse,
)
from fleetlens.operators.multiplicative import fit_rate_factors
from fleetlens.operators.ranking import add_row_numbers
from fleetlens.operators.ridge import cross_validate_ridge, fit_ridge
from fleetlens.operators.splits import (
    contiguous_fold,
    add_shuffle_positions,
    shuffle_split,
    training_size,
)
from fleetlens.plans.accidents.cleaning import MAX_ACCIDENT_RATE, clean_accident_reports
from fleetlens.plans.accidents.features import (
    FEATURES,
    FOLDS,
    HOLDOUT_START,
    TRAIN_FRACTION,
    is_before,
    report_features,
)
from fleetlens.plans.accidents.rates import exposure_totals
from fleetlens.session import run_concurrently
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.workspace import checkpoint, materialize

ALPHA = 0.1
ALPHA_GRID = (0.1, 1.0, 10.0, 100.0, 1000.0)

# Alphas scoring within this tolerance of the best are treated as tied; the smallest is selected.
_SCORE_TOLERANCE = 1e-6


def evaluate_random_holdout(
    clean_reports: DataFrame, id_column: str, alpha: float = ALPHA, seed: int = 0
) -> tuple[DataFrame, LinearModel, float | None]:
    """Train a ridge model on a random 85% of `clean_reports`, which is scanned multiple times.

    Returns the reports with `is_train`, `actual_rate` and `predicted_rate`, the model, and its R²
    on the test set.
    """
    reports = shuffle_split(
        report_features(clean_reports), id_column, TRAIN_FRACTION, seed
    )
    cells = _cells(reports, "is_train")
    model = fit_ridge(cells.filter("is_train"), FEATURES, alpha)
    test_r2 = model.predict(cells.filter("NOT is_train")).agg(r2_score()).first()[0]
    return _rename_rate_columns(model.predict(reports)), model, test_r2


def accident_rate_regression(
    spark: SparkSession, source: str, *, alpha: float = ALPHA, seed: int = 0
) -> DataFrame:
    """Train a ridge model on a random 85% split; return predictions for all reports and test R²."""
    reports = clean_accident_reports(spark, source).select(
        "row_id", *FEATURES, "accident_rate"
    )
    predictions, _, score = evaluate_random_holdout(
        materialize(reports), "row_id", alpha, seed
    )
    test_r2 = F.lit(score).cast("double").alias("test_r2")
    return predictions.select(
        "row_id", "is_train", "actual_rate", "predicted_rate", test_r2
    )


def ridge_rate_coefficients(
    spark: SparkSession, source: str, *, alpha: float = ALPHA
) -> DataFrame:
    """Fit a ridge model on all reports and return its segment, city and product coefficients."""
    cells = aggregate_level_cells(
        _load_report_features(spark, source), FEATURES, "accident_rate"
    )
    coefficients = fit_ridge(cells, FEATURES, alpha).coefficients()
    report_count = F.col("support").cast("bigint").alias("reports")
    return coefficients.select("feature", "level", report_count, "weight")


def ridge_alpha_selection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    alphas: Sequence[float] = ALPHA_GRID,
    folds: int = FOLDS,
) -> DataFrame:
    """Select the ridge penalty by cross-validation over contiguous folds in `row_id` order.

    The model is then refitted on all reports with that penalty and saved as `rate_model`.
    """
    reports = materialize(
        _load_report_features(spark, source).select(
            "row_id", *FEATURES, "accident_rate"
        )
    )
    fold = contiguous_fold(F.col("number") - 1, reports.count(), folds)
    numbered_reports = add_row_numbers(reports, None, F.col("row_id"), "number")
    cells = _cells(numbered_reports.withColumn("fold", fold), "fold")
    cv_scores = cross_validate_ridge(cells, FEATURES, alphas, folds)
    best_alpha = _best_alpha(cv_scores)
    model = fit_ridge(cells, FEATURES, best_alpha)
    OutputFolder(spark, output).publish("rate_model", model.coefficients())
    return _score_table(spark, cv_scores)


def tuned_rate_model_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rate_limit: float = MAX_ACCIDENT_RATE,
    alphas: Sequence[float] = ALPHA_GRID,
    seed: int = 0,
) -> DataFrame:
    """Tune the ridge penalty on a random 85% of the reports and evaluate the model on the rest.

    Training reports are assigned round-robin to three folds; test reports have a null `fold`.
    Writes each penalty's score as `alpha_scores`, the refitted `rate_model` and `test_predictions`.
    """
    clean_reports = report_features(
        clean_accident_reports(spark, source, rate_limit=rate_limit)
    )
    clean_reports = materialize(
        clean_reports.select("row_id", *FEATURES, "accident_rate")
    )
    position = F.col("position")
    fold = F.when(
        position < training_size(clean_reports.count(), TRAIN_FRACTION),
        position % FOLDS,
    )
    shuffled = add_shuffle_positions(clean_reports, "row_id", seed, "position")
    reports = materialize(shuffled.withColumn("fold", fold.cast("int")))
    train_cells = _cells(reports.filter("fold IS NOT NULL"), "fold")
    cv_scores = cross_validate_ridge(train_cells, FEATURES, alphas, FOLDS)
    best_alpha = _best_alpha(cv_scores)
    model = fit_ridge(train_cells, FEATURES, best_alpha)

    test_cells = aggregate_level_cells(
        reports.filter("fold IS NULL"), FEATURES, "accident_rate"
    )
    predictions = _rename_rate_columns(model.predict(reports))
    predictions = predictions.select("row_id", "fold", "actual_rate", "predicted_rate")
    coefficients = model.coefficients().withColumn("alpha", F.lit(best_alpha))
    output_folder = OutputFolder(spark, output)
    (test_r2,), *_ = run_concurrently(
        spark,
        model.predict(test_cells).agg(r2_score()).first,
        lambda: output_folder.publish("alpha_scores", _score_table(spark, cv_scores)),
        lambda: output_folder.publish("rate_model", coefficients),
        lambda: output_folder.publish(
            "test_predictions", predictions.filter("fold IS NULL").drop("fold")
        ),
    )
    metrics = {
        "alpha": best_alpha,
        "cv_r2": cv_scores[best_alpha] or 0.0,
        "test_r2": test_r2,
    }
    return predictions.withColumns(
        {name: F.lit(value).cast("double") for name, value in metrics.items()}
    )


def score_new_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    train_before: str = HOLDOUT_START,
    alpha: float = ALPHA,
) -> DataFrame:
    """Train on reports before `train_before`, save the model as `rate_model` and score the rest.

    `unseen_levels` counts a report's levels that were not seen in training, which contribute 0.
    """
    output_folder = OutputFolder(spark, output)
    reports = _load_report_features(spark, source)
    is_train = is_before(train_before)
    train_cells = aggregate_level_cells(
        reports.filter(is_train), FEATURES, "accident_rate"
    )
    coefficients = output_folder.publish(
        "rate_model", fit_ridge(train_cells, FEATURES, alpha).coefficients()
    )
    model = LinearModel.from_coefficients(FEATURES, coefficients)
    scored_reports = _rename_rate_columns(model.predict(reports.filter(~is_train)))
    predictions = scored_reports.select(
        "row_id", "actual_rate", "predicted_rate", "unseen_levels"
    )
    return output_folder.publish("predictions", predictions)


def holdout_r2_by_product(
    spark: SparkSession,
    source: str,
    *,
    train_before: str = HOLDOUT_START,
    alpha: float = ALPHA,
) -> DataFrame:
    """Train on reports before `train_before` and return the holdout RMSE and R² per product."""
    cells = _cells_by_period(spark, source, train_before)
    model = fit_ridge(cells.filter("is_train"), FEATURES, alpha)
    by_product = model.predict(cells.filter("NOT is_train")).groupBy("product")
    report_count = F.sum("support").cast("bigint").alias("reports")
    return by_product.agg(report_count, rmse().alias("rmse"), r2_score().alias("r2"))


def ridge_interaction_model(
    spark: SparkSession,
    source: str,
    *,
    train_before: str = HOLDOUT_START,
    alpha: float = ALPHA,
) -> DataFrame:
    """Predict holdout-period rates using a ridge model with pairwise interaction terms."""
    interactions = {
        f"{a}_{b}": F.concat_ws("/", a, b) for a, b in combinations(FEATURES, 2)
    }
    cells = _cells_by_period(spark, source, train_before).withColumns(interactions)
    model = fit_ridge(cells.filter("is_train"), [*FEATURES, *interactions], alpha)
    return model.predict(cells.filter("NOT is_train")).selectExpr(
        "segment AS segment_level",
        "city",
        "product",
        "CAST(support AS BIGINT) AS reports",
        "total / support AS mean_rate",
        "prediction AS predicted_rate",
    )


def multiplicative_rate_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Model rates as a base rate multiplied by segment, city and product factors.

    Reports are weighted by mileage, and each level's fitted accident total matches its observed
    total. Factors are saved as `rate_factors`, with the base rate under the feature `intercept`.
    """
    totals = (
        clean_accident_reports(spark, source).groupBy(*FEATURES).agg(*exposure_totals())
    )
    cells = checkpoint(totals).withColumn("million_miles", F.col("miles") / MILLION)
    model = fit_rate_factors(cells, FEATURES, "accidents", "million_miles")
    factors = model.coefficients().selectExpr(
        "feature", "level", "exp(weight) AS factor"
    )
    OutputFolder(spark, output).publish("rate_factors", factors)
    return model.predict(cells).selectExpr(
        *totals.columns,
        "exp(prediction) AS fitted_rate",
        "exp(prediction) * million_miles AS fitted_accidents",
    )


def _load_report_features(spark: SparkSession, source: str) -> DataFrame:
    return report_features(clean_accident_reports(spark, source))


def _cells(reports: DataFrame, split_column: str) -> DataFrame:
    return checkpoint(
        aggregate_level_cells(reports, [split_column, *FEATURES], "accident_rate")
    )


def _cells_by_period(spark: SparkSession, source: str, train_before: str) -> DataFrame:
    reports = _load_report_features(spark, source).withColumn(
        "is_train", is_before(train_before)
    )
    return _cells(reports, "is_train")


def _rename_rate_columns(predictions: DataFrame) -> DataFrame:
    column_mapping = {"accident_rate": "actual_rate", "prediction": "predicted_rate"}
    return predictions.withColumnsRenamed(column_mapping)


def _score_table(spark: SparkSession, scores: dict[float, float | None]) -> DataFrame:
    table = pa.table(
        {"alpha": list(scores), "mean_r2": pa.array(scores.values(), pa.float64())}
    )
    return spark.createDataFrame(table).withColumn(
        "chosen", F.col("alpha") == _best_alpha(scores)
    )


def _best_alpha(scores: dict[float, float | None]) -> float:
    valid_scores = {
        alpha: score for alpha, score in scores.items() if score is not None
    }
    if not valid_scores:
        return min(scores)
    score_threshold = max(valid_scores.values()) - _SCORE_TOLERANCE
    return min(
        alpha for alpha, score in valid_scores.items() if score >= score_threshold
    )
