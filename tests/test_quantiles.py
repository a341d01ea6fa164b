import math
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.operators.outliers import box_stats, trim_outliers_iteratively
from fleetlens.operators.quantiles import (
    grouped_quantiles,
    quantile_class,
    quantile_trim,
    quantiles,
)
from fleetlens.settings import SUB_BINS_PER_BIN
from tests.support import assert_same_rows, temporary_conf, make_df, collect_rows

PROBABILITIES = [0, 0.005, 0.3, 0.5, 0.995, 1]


def generate_distributions():
    rng = np.random.default_rng(0)
    return {
        "heavy tails": rng.standard_cauchy(1500),
        "narrow": 1000 + rng.random(400) * 1e-9,
        "mostly one value": np.where(
            rng.random(600) < 0.7, 42.0, rng.lognormal(3, 2, 600)
        ),
        "few values": rng.integers(-2, 3, 300).astype(float),
        "single": np.array([-0.0]),
        None: np.array([1.0, 2.0, 3.0, 4.0, 100.0]),
    }


def make_values_df(spark, values):
    return make_df(spark, "value double", [(value,) for value in values])


def make_grouped_values_df(spark):
    rows = [
        (name, value)
        for name, values in generate_distributions().items()
        for value in values
    ]
    ignored_rows = [("narrow", None), ("narrow", math.nan), ("only infinite", math.inf)]
    return make_df(spark, "name string, value double", rows + ignored_rows)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=60))
def test_quantiles_of_arbitrary_doubles_match_numpy(spark, as_if_huge, values):
    actual = quantiles(make_values_df(spark, values), "value", PROBABILITIES)
    tolerance = 1e-15 * max(map(abs, values)) + 1e-322
    np.testing.assert_allclose(
        actual, np.quantile(values, PROBABILITIES), rtol=0, atol=tolerance
    )


def test_median_is_exact_when_all_values_share_one_bin(spark, either_way):
    values = generate_distributions()["narrow"][:399]
    assert quantiles(make_values_df(spark, values), "value", [0.5]) == [
        np.median(values)
    ]


def test_grouped_quantiles_match_numpy(spark, either_way):
    named_probabilities = {f"p{index}": p for index, p in enumerate(PROBABILITIES)}
    expected = [
        (name, len(values), *np.quantile(values, PROBABILITIES))
        for name, values in generate_distributions().items()
    ]
    assert_same_rows(
        grouped_quantiles(
            make_grouped_values_df(spark), ["name"], "value", **named_probabilities
        ),
        expected,
        1e-14,
    )


def test_ignores_null_and_non_finite_values(spark):
    values_df = make_values_df(
        spark, [1.0, 2.0, 4.0, 10.0, None, math.nan, math.inf, -math.inf]
    )
    assert quantiles(values_df, "value", [0.25, 0.5, 0.995]) == pytest.approx(
        [1.75, 3, 9.91]
    )
    assert_same_rows(quantile_trim(values_df, "value", 0.005), [(1.0,), (2.0,), (4.0,)])
    assert_same_rows(quantile_trim(values_df, "value", 0.005, "both"), [(2.0,), (4.0,)])
    assert quantiles(make_values_df(spark, [None, math.nan]), "value", [0.5]) == [None]


def test_rejects_nondeterministic_column(spark):
    random_udf = F.udf(lambda: 1 + random.SystemRandom().random() / 100, "double")
    with temporary_conf(spark, {SUB_BINS_PER_BIN: 4}), pytest.raises(
        RuntimeError, match="changed"
    ):
        quantiles(spark.range(2000).select(random_udf().alias("value")), "value", [0.5])


def test_rejects_probability_greater_than_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles(make_values_df(spark, [1.0]), "value", [99.5])


def test_quantile_classes_are_left_closed_and_include_maximum(spark):
    values_df = make_values_df(spark, [0.0, 0.9, 1.0, 5.0, 9.0])
    classes_df = values_df.select(quantile_class("value", [0, 1, 5, 5, 9]))
    assert collect_rows(classes_df) == [(0,), (0,), (1,), (3,), (3,)]


def test_box_stats(spark):
    stats_by_group = {
        row[0]: row[1:]
        for row in collect_rows(
            box_stats(make_grouped_values_df(spark), ["name"], "value")
        )
    }
    assert stats_by_group[None] == (5, 2, 3, 4, 1, 4, 1)
    assert stats_by_group["single"] == (1, 0, 0, 0, 0, 0, 0)


def compute_expected_iqr_trim(values):
    iterations = 0
    while True:
        q1, q3 = np.quantile(values, [0.25, 0.75])
        is_inlier = (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
        if is_inlier.all():
            return iterations, values.min(), values.max()
        values = values[is_inlier]
        iterations = iterations + 1


def test_iterative_outlier_trim_matches_numpy(spark, either_way):
    expected = [
        (name, *compute_expected_iqr_trim(values))
        for name, values in generate_distributions().items()
    ]
    assert_same_rows(
        trim_outliers_iteratively(make_grouped_values_df(spark), ["name"], "value"),
        expected,
        tolerance=0,
    )
