import math
from datetime import date
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from fleetlens.operators import ridge
from fleetlens.operators.linear_model import aggregate_level_cells
from fleetlens.operators.multiplicative import fit_rate_factors
from fleetlens.operators.ridge import fit_cells
from fleetlens.plans import accidents
from fleetlens.settings import MAX_SOLVER_STEPS, MAX_WEIGHTS, PAIR_SUM_BYTES
from tests.brute_force import (
    FEATURES,
    Ridge,
    load_clean_reports,
    forecast_rates,
    compute_rate_series,
)
from tests.support import (
    append_input_rows,
    assert_same_rows,
    temporary_conf,
    make_df,
    to_pandas,
    published,
    collect_rows,
)

TOLERANCE = 1e-7


def split_early_late_reports(source):
    reports = load_clean_reports(source)
    return reports[reports["is_early"]], reports[~reports["is_early"]]


def compute_expected_coefficients(reports, alpha=0.1):
    model = Ridge(reports, alpha=alpha)
    counts = model.known(reports).sum()
    return [("intercept", "", len(reports), model.intercept)] + [
        (*name.replace("level:", "segment:").split(":"), int(counts[name]), weight)
        for name, weight in model.weights.items()
    ]


def test_ridge_coefficients_match_reference(spark, source):
    expected = compute_expected_coefficients(load_clean_reports(source))
    assert_same_rows(
        accidents.ridge_rate_coefficients(spark, source), expected, TOLERANCE
    )


def generate_reports_and_cells(spark, rows, **levels):
    rng = np.random.default_rng(0)
    reports = pd.DataFrame(
        {name: rng.zipf(1.1, rows) % count for name, count in levels.items()}
    )
    reports["accident_rate"] = rng.exponential(100, rows)
    return reports, aggregate_level_cells(
        spark.createDataFrame(reports), list(levels), "accident_rate"
    )


@pytest.mark.parametrize(
    ("rows", "levels", "least_width", "settings"),
    [
        pytest.param(5000, {"a": 9000, "b": 9000, "c": 5}, 4097, {}, id="wide"),
        pytest.param(
            200, {"a": 3, "b": 2}, 5, {PAIR_SUM_BYTES: 0}, id="multiplied in Spark"
        ),
    ],
)
def test_wide_and_distributed_fits_match_reference(
    spark, rows, levels, least_width, settings
):
    reports, cells = generate_reports_and_cells(spark, rows, **levels)
    with temporary_conf(spark, settings):
        fitted = fit_cells(cells, list(levels), [0.1])
    model = Ridge(reports, list(levels))
    assert len(model.weights) >= least_width
    expected = [
        (term.replace(":", "="), weight) for term, weight in model.weights.items()
    ]
    expected.append(("intercept=", model.intercept))
    assert_same_rows(fitted[["term", "weight"]], expected, TOLERANCE)


def test_distributed_matrix_product_is_batched_across_alphas(spark, monkeypatch):
    def spark_product_spy(pairs, terms):
        product = spark_product(pairs, terms)
        return lambda vectors: batch_sizes.append(len(vectors)) or product(vectors)

    spark_product = ridge._spark_product
    batch_sizes = []
    alphas = [0.01, 0.1, 3.0, 500.0]
    monkeypatch.setattr(ridge, "_spark_product", spark_product_spy)
    reports, cells = generate_reports_and_cells(spark, 200, a=3, b=2)
    with temporary_conf(spark, {PAIR_SUM_BYTES: 0}):
        fitted = fit_cells(cells, ["a", "b"], alphas).query("term != 'intercept='")
    assert batch_sizes[0] == len(alphas) and len(batch_sizes) <= 8
    for alpha, group in fitted.groupby("alpha"):
        weights = Ridge(reports, ["a", "b"], alpha=alpha).weights
        expected = [
            (term.replace(":", "="), weight) for term, weight in weights.items()
        ]
        assert_same_rows(group[["term", "weight"]], expected, TOLERANCE)


@pytest.mark.parametrize(
    ("limit", "error"), [(MAX_SOLVER_STEPS, "converge"), (MAX_WEIGHTS, "see")]
)
def test_fit_raises_when_limit_is_exceeded(spark, limit, error):
    _, cells = generate_reports_and_cells(spark, 200, a=9, b=9)
    with temporary_conf(spark, {limit: 2}), pytest.raises(
        (RuntimeError, ValueError), match=error
    ):
        fit_cells(cells, ["a", "b"], [0.1])


def test_alpha_is_tuned_on_training_set_only(spark, awkward_source, tmp_path):
    alphas = (0.1, 30.0, 1000.0)
    tuned_df = accidents.tuned_rate_model_job(
        spark, awkward_source, str(tmp_path), rate_limit=500, alphas=alphas
    )
    result = to_pandas(tuned_df)
    reports = load_clean_reports(awkward_source).query("accident_rate < 500")
    reports = reports.merge(result[["row_id", "fold"]], how="left")
    train = reports.dropna(subset="fold")
    test = reports[reports["fold"].isna()]
    folds = [fold for _, fold in train.groupby("fold")]
    fold_sizes = map(len, np.array_split(range(math.floor(0.85 * len(reports))), 3))
    assert list(map(len, folds)) == list(fold_sizes)
    scores = {
        alpha: np.mean(
            [Ridge(train.drop(fold.index), alpha=alpha).r2(fold) for fold in folds]
        )
        for alpha in alphas
    }
    best_alpha = max(scores, key=scores.get)
    model = Ridge(train, alpha=best_alpha)
    expected = reports[["row_id", "fold", "accident_rate"]].assign(
        predicted=model.predict(reports),
        alpha=best_alpha,
        cv_r2=scores[best_alpha],
        test_r2=model.r2(test),
    )
    assert_same_rows(result, expected, TOLERANCE)
    assert_same_rows(
        published(tmp_path, "alpha_scores").iloc[:, :2], scores.items(), TOLERANCE
    )
    assert set(published(tmp_path, "rate_model")["alpha"]) == {best_alpha}
    assert set(published(tmp_path, "test_predictions")["row_id"]) == set(test["row_id"])


def test_computes_rate_forecast_and_fit_per_outlier_limit(spark, sample_source):
    reports = load_clean_reports(sample_source)
    outlier_count = accidents.accident_outlier_review(spark, sample_source).count()
    expected = [(0, 0, len(reports) + outlier_count, None, None, None)]
    for limit in (100, 2000):
        inliers = reports[reports["accident_rate"] < limit]
        rate = inliers["reported_accidents"].sum() / inliers["miles"].sum() * 1e6
        counts = len(inliers), len(reports) + outlier_count - len(inliers)
        expected.append(
            (
                limit,
                *counts,
                rate,
                *forecast_rates(compute_rate_series(inliers)),
                Ridge(inliers).r2(inliers),
            )
        )
    result_df = accidents.outlier_limit_sensitivity(
        spark, sample_source, limits=[2000, 0, 100]
    )
    no_limit_row, *limit_rows = collect_rows(result_df.orderBy("rate_limit"))
    assert_same_rows(limit_rows, expected, TOLERANCE)
    assert no_limit_row[:3] == (None, len(reports) + outlier_count, 0)


@pytest.mark.parametrize(
    "options", [{}, {"blocks": 0}], ids=["blocks", "single reports"]
)
def test_confidence_intervals_agree_with_reference_bootstrap(
    spark, sample_source, options
):
    reports = load_clean_reports(sample_source)
    rng = np.random.default_rng(0)
    reports = reports.assign(month=reports["month_ending"])
    estimate_intervals = partial(
        accidents.accident_rate_intervals, spark, sample_source, **options
    )
    intervals_df = estimate_intervals()
    within_bounds = []
    for dimension, member, report_count, rate, low, high in collect_rows(intervals_df):
        group = reports[reports[dimension].astype(str) == member]
        counts = group["reported_accidents"].to_numpy()
        miles = group["miles"].to_numpy() / 1e6
        assert (report_count, rate) == (
            len(group),
            pytest.approx(counts.sum() / miles.sum()),
        )
        assert (low is None) == (high is None) == (report_count < 30)
        if report_count >= 30:
            sample_indices = rng.integers(report_count, size=(4000, report_count))
            rates = counts[sample_indices].sum(axis=1) / miles[sample_indices].sum(
                axis=1
            )
            p01, p05, p95, p99 = np.quantile(rates, [0.01, 0.05, 0.95, 0.99])
            within_bounds.append(p01 <= low <= p05 and p95 <= high <= p99)
    assert np.mean(within_bounds) >= 0.95
    with temporary_conf(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_same_rows(estimate_intervals(), intervals_df)


def test_regression_fits_on_train_split_and_evaluates_on_test_split(spark, source):
    result = to_pandas(accidents.accident_rate_regression(spark, source))
    reports = load_clean_reports(source).merge(
        result[["row_id", "is_train"]], how="left"
    )
    assert reports["is_train"].sum() == math.floor(0.85 * len(reports))
    model = Ridge(reports[reports["is_train"]])
    expected = reports[["row_id", "is_train", "accident_rate"]].assign(
        predicted=model.predict(reports), r2=model.r2(reports[~reports["is_train"]])
    )
    assert_same_rows(result, expected, TOLERANCE)


def test_split_is_random_permutation_with_exact_sizes_and_contiguous_folds(
    spark, source
):
    split = to_pandas(accidents.exact_train_test_split(spark, source)).sort_values(
        "shuffle_pos"
    )
    ids = load_clean_reports(source)["row_id"]
    train_size = math.floor(0.85 * len(ids))
    assert sorted(split["row_id"]) == list(ids)
    assert list(split["shuffle_pos"]) == list(range(len(ids)))
    assert list(split["is_train"]) == [
        position < train_size for position in range(len(ids))
    ]
    folds = [
        fold
        for fold, part in enumerate(np.array_split(range(train_size), 3))
        for _ in part
    ]
    assert list(split["fold"].fillna(-1)) == folds + [-1] * (len(ids) - train_size)
    assert abs(split["row_id"].rank().corr(split["shuffle_pos"])) < 5 / math.sqrt(
        len(ids)
    )


def test_selects_alpha_by_cross_validation_and_saves_model(spark, source, tmp_path):
    reports = load_clean_reports(source)
    folds = np.array_split(reports.index.to_numpy(), 3)
    scores = {
        alpha: np.mean(
            [
                Ridge(reports.drop(rows), alpha=alpha).r2(reports.loc[rows])
                for rows in folds
            ]
        )
        for alpha in (0.1, 1.0, 10.0, 100.0, 1000.0)
    }
    best_alpha = min(
        alpha for alpha, score in scores.items() if score >= max(scores.values()) - 1e-6
    )
    result_df = accidents.ridge_alpha_selection(spark, source, str(tmp_path))
    assert_same_rows(
        result_df,
        [(alpha, score, alpha == best_alpha) for alpha, score in scores.items()],
    )
    saved_model = published(tmp_path, "rate_model").astype({"support": int})
    assert_same_rows(
        saved_model, compute_expected_coefficients(reports, best_alpha), TOLERANCE
    )


def test_scores_new_reports_with_saved_model(spark, source, tmp_path):
    train, test = split_early_late_reports(source)
    model = Ridge(train)
    expected = test[["row_id", "accident_rate"]].assign(
        predicted=model.predict(test),
        unseen=3 - model.known(test).sum(axis=1).astype(int),
    )
    assert expected["unseen"].any()
    assert_same_rows(
        accidents.score_new_reports(spark, source, str(tmp_path)), expected, TOLERANCE
    )
    assert_same_rows(published(tmp_path, "predictions"), expected, TOLERANCE)
    assert len(published(tmp_path, "rate_model")) == len(model.weights) + 1


def test_holdout_scores_per_product(spark, source):
    train, test = split_early_late_reports(source)
    model = Ridge(train)
    test = test.assign(error=(test["accident_rate"] - model.predict(test)) ** 2)
    expected = [
        (product, len(group), math.sqrt(group["error"].mean()), model.r2(group))
        for product, group in test.groupby("product")
    ]
    assert_same_rows(
        accidents.holdout_r2_by_product(spark, source), expected, TOLERANCE
    )


def test_interaction_model(spark, source):
    reports = load_clean_reports(source)
    interactions = {
        f"{a} {b}": list(zip(reports[a], reports[b]))
        for a, b in combinations(FEATURES, 2)
    }
    reports = reports.assign(**interactions)
    test = reports[~reports["is_early"]]
    test = test.assign(
        predicted=Ridge(
            reports[reports["is_early"]], [*FEATURES, *interactions]
        ).predict(test)
    )
    expected = test.groupby(FEATURES, as_index=False).agg(
        reports=("row_id", "size"),
        rate=("accident_rate", "mean"),
        predicted=("predicted", "first"),
    )
    assert_same_rows(
        accidents.ridge_interaction_model(spark, source), expected, TOLERANCE
    )


def assert_marginal_totals_match(cells, features):
    for feature in features:
        sums = cells.groupby(feature)[["accidents", "fitted_accidents"]].sum()
        tolerance = np.maximum(1e-3 * sums["accidents"], 0.01)
        assert ((sums["fitted_accidents"] - sums["accidents"]).abs() <= tolerance).all()


def test_multiplicative_model_matches_marginal_totals_and_saved_factors(
    spark, source, tmp_path
):
    features = ["segment", "city", "product"]
    cells = to_pandas(accidents.multiplicative_rate_model(spark, source, str(tmp_path)))
    totals = (
        load_clean_reports(source)
        .groupby(features)[["reported_accidents", "miles"]]
        .sum()
    )
    assert_same_rows(cells.iloc[:, :5], totals.reset_index())
    assert_marginal_totals_match(cells, features)
    factors = published(tmp_path, "rate_factors").set_index(["feature", "level"])[
        "factor"
    ]
    rates = math.prod(cells[name].astype(str).map(factors[name]) for name in features)
    np.testing.assert_allclose(cells["fitted_rate"], rates * factors["intercept", ""])
    np.testing.assert_allclose(
        cells["fitted_accidents"], cells.eval("fitted_rate * miles / 1e6")
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([(1, 1, 0, 2.0), (2, 1, 0, 3.0)], id="no events at all"),
        pytest.param(
            [(1, 1, 0, 9e6), (2, 1, 50, 1.0), (2, 2, 7, 4.0)], id="an eventless level"
        ),
        pytest.param(
            [(1, 1, 900, 1.0), (1, 2, 0, 50.0), (2, 2, 700, 1.0)],
            id="no finite optimum",
        ),
        pytest.param(
            [
                (n, n + d, 10 ** (n % 5), 1e3 if d else 1.0)
                for n in range(12)
                for d in (0, 1)
            ],
            id="a chain of entangled levels",
        ),
    ],
)
def test_rate_factors_match_marginal_totals_in_edge_cases(spark, rows):
    cells_df = make_df(spark, "a int, b int, accidents bigint, exposure double", rows)
    fitted_df = fit_rate_factors(cells_df, ["a", "b"], "accidents", "exposure").predict(
        cells_df
    )
    fitted_df = fitted_df.selectExpr(
        "*", "exp(prediction) * exposure AS fitted_accidents"
    )
    assert_marginal_totals_match(to_pandas(fitted_df), ["a", "b"])


def test_r2_is_undefined_for_constant_rates(spark, tmp_path):
    fields = "Segment A", "City 1", "Product 1", "300,000", 7, date(2017, 1, 1)
    reports = [(2**62 + n, f"1/31/{15 + n % 2}", *fields) for n in range(60)]
    source = append_input_rows(tmp_path, accident_reports=reports)
    regression_df = accidents.accident_rate_regression(spark, source)
    assert_same_rows(
        regression_df.select("predicted_rate", "test_r2"), [(70 / 3, None)] * 60
    )
    assert_same_rows(
        accidents.holdout_r2_by_product(spark, source), [(1, 30, 0.0, None)]
    )
    selection_df = accidents.ridge_alpha_selection(spark, source, alphas=[1, 10])
    assert_same_rows(selection_df, [(1.0, 0.0, True), (10.0, 0.0, False)])


def test_predictions_are_null_without_training_data(spark, awkward_source):
    scored_df = accidents.score_new_reports(
        spark, awkward_source, train_before="1990-01-01"
    )
    assert set(collect_rows(scored_df.select("predicted_rate", "unseen_levels"))) == {
        (None, 3)
    }


@pytest.mark.parametrize(
    "job",
    [
        accidents.accident_rate_regression,
        accidents.exact_train_test_split,
        accidents.ridge_rate_coefficients,
        accidents.score_new_reports,
        accidents.holdout_r2_by_product,
        accidents.ridge_interaction_model,
        accidents.multiplicative_rate_model,
        accidents.tuned_rate_model_job,
        accidents.accident_rate_intervals,
    ],
)
def test_empty_input_returns_no_rows(spark, job, empty_source):
    assert job(spark, empty_source).collect() == []


def test_empty_input_selects_smallest_alpha(spark, empty_source):
    selection_df = accidents.ridge_alpha_selection(spark, empty_source, alphas=[5, 2])
    assert_same_rows(selection_df, [(2.0, None, True), (5.0, None, False)])
