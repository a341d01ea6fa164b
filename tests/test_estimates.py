"""Test that jobs with approximate results stay within their error bounds."""

import numpy as np
import pytest

from fleetlens.operators.aggregates import approx_distinct_cube
from fleetlens.operators.shrinkage import PRIOR_STRENGTHS, BetaBinomialModel
from fleetlens.plans import accidents, trips, widgets
from fleetlens.plans.trips.sql import REAL_TRIPS
from fleetlens.plans.widgets.sql import located_points_sql
from tests import awkward
from tests.brute_force import load_clean_reports
from tests.support import (
    append_input_rows,
    assert_same_rows,
    to_pandas,
    collect_rows,
    sql,
)


def assert_near_rank(estimate, values, probability, rank_error):
    tolerance = rank_error + 2 / len(values)
    low, high = np.quantile(
        values, np.clip([probability - tolerance, probability + tolerance], 0, 1)
    )
    assert low <= estimate <= high


def load_readings(source):
    return sql(
        source, f"FROM {located_points_sql('widget_points')} WHERE isfinite(widgets)"
    ).to_pandas()


def test_widget_quantiles(spark, source):
    values = load_readings(source)["widgets"]
    rows = collect_rows(widgets.approx_widget_quantiles(spark, source))
    assert [row[:2] for row in rows] == [
        (p, len(values)) for p in (0.005, 0.25, 0.5, 0.75, 0.995)
    ]
    for probability, _, estimate in rows:
        assert_near_rank(estimate, values, probability, 0.0005)


def test_rate_quartiles(spark, source):
    reports = load_clean_reports(source)
    groups = reports.groupby(
        ["product", reports["month_ending"].map(lambda day: day.year)]
    )
    rows = collect_rows(accidents.approx_rate_quartiles(spark, source))
    assert {row[:2]: row[2] for row in rows} == groups.size().to_dict()
    for product, year, _, *quartiles in rows:
        rates = groups.get_group((product, year))["accident_rate"]
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert_near_rank(estimate, rates, probability, 0.005)


def test_trimmed_state_totals_are_exact_for_estimated_cutoff(spark, source):
    readings = load_readings(source)
    result = to_pandas(widgets.approx_trimmed_state_totals(spark, source))
    (cutoff,) = set(result["cut_high"])
    assert_near_rank(cutoff, readings["widgets"], 0.995, 0.0005)
    expected = [
        (
            state,
            len(values),
            cutoff,
            (values <= cutoff).sum(),
            values[values <= cutoff].sum(),
        )
        for state, values in readings.groupby("state")["widgets"]
    ]
    assert_same_rows(result, expected)


def test_sampled_totals(spark, source):
    readings = load_readings(source)
    trimmed = readings[readings["widgets"] <= readings["widgets"].quantile(0.995)]
    rows = collect_rows(widgets.sampled_state_totals(spark, source))
    assert_same_rows(
        [row[:1] for row in rows], sql(source, "SELECT state_name FROM state_layer")
    )
    for state, sample_size, estimate, standard_error in rows:
        values = trimmed.loc[trimmed["state"] == state, "widgets"]
        assert abs(sample_size - len(values) / 10) <= 5 + 2 * np.sqrt(len(values))
        assert abs(estimate - values.sum()) <= 12 * np.sqrt((values**2).sum())
        if sample_size <= 1:
            assert standard_error == pytest.approx(np.sqrt(90) * abs(estimate) / 10)


def test_active_drivers(spark, source):
    exact = sql(
        source,
        """SELECT city_uuid, date_trunc('month', request_at)::DATE AS month,
            count(*), count(DISTINCT driver_uuid)
        FROM trips WHERE city_uuid IS NOT NULL AND month IS NOT NULL AND driver_uuid IS NOT NULL
        GROUP BY CUBE (city_uuid, month)""",
    )
    exact_counts = {row[:3]: row[3] for row in collect_rows(exact)}
    rows = collect_rows(trips.approx_active_drivers(spark, source))
    assert_same_rows([row[:3] for row in rows], exact_counts)
    for *key, driver_count, trips_per_driver in rows:
        assert abs(driver_count - exact_counts[*key]) <= max(
            1, 0.05 * exact_counts[*key]
        )
        assert trips_per_driver == key[2] / driver_count


def test_large_distinct_counts_are_independent_of_partitioning_and_duplicates(spark):
    ids = spark.range(0, 200_000, numPartitions=1).selectExpr("id % 2 AS part", "id")
    baseline_counts, counts_with_duplicates = (
        dict(
            collect_rows(
                approx_distinct_cube(df, ["part"], "id").select("part", "entities")
            )
        )
        for df in (ids, ids.union(ids).repartition(5))
    )
    assert baseline_counts == counts_with_duplicates
    assert baseline_counts == pytest.approx(
        {0: 100_000, 1: 100_000, None: 200_000}, rel=0.03
    )


def test_risk_features_count_strictly_earlier_trips(spark, source):
    expected = sql(
        source,
        f"""SELECT t.uuid, count(h.uuid), count(*) FILTER (h.cancelled = 1), t.cancelled = 1
        FROM {REAL_TRIPS} t
        LEFT JOIN {REAL_TRIPS} h ON h.driver_uuid = t.driver_uuid AND h.request_at < t.request_at
        WHERE t.request_at >= '2017-01-01' GROUP BY ALL""",
    )
    result = to_pandas(trips.cancellation_risk_model(spark, source))
    assert_same_rows(result.drop(columns="risk"), expected)
    assert result["risk"].between(0, 1, inclusive="neither").all()


def test_prior_strength_is_selected_without_truncating_long_histories(spark):
    rng = np.random.default_rng(0)
    trials = rng.integers(2000, 9000, 4000)
    hit_rates = rng.uniform(0, 0.6, 4000)
    hits = (trials * hit_rates).astype(int)
    outcomes = rng.random(4000) < (hits + 0.3 * 4096) / (trials + 4096)
    prior_mean = (outcomes.sum() + 0.5) / 4001

    def log_loss(prior_strength):
        risk = (hits + prior_mean * prior_strength) / (trials + prior_strength)
        return -np.log(np.where(outcomes, risk, 1 - risk)).sum()

    records = zip(trials.tolist(), hits.tolist(), outcomes.tolist())
    train_df = spark.createDataFrame(
        records, "rows bigint, hits bigint, outcome boolean"
    )
    assert min(PRIOR_STRENGTHS, key=log_loss) == 4096
    assert BetaBinomialModel.fit(
        train_df, "rows", "hits", "outcome"
    ) == BetaBinomialModel(prior_mean, 4096)


def test_risk_model_outperforms_base_rate_on_holdout_trips(spark, sample_source):
    query = f"SELECT avg(cancelled) FROM {REAL_TRIPS} WHERE request_at < '2017-01-01'"
    ((base_rate,),) = collect_rows(sql(sample_source, query))
    result = to_pandas(trips.cancellation_risk_model(spark, sample_source))

    def log_loss(risk):
        return -np.log(np.where(result["cancelled"], risk, 1 - risk)).mean()

    assert log_loss(result["risk"]) < log_loss(base_rate)


def test_risk_model_does_not_leak_current_or_future_outcomes(
    spark, awkward_source, tmp_path
):
    tables = awkward.generate_tables()
    cutoff = max(trip[4] for trip in tables["trips"] if trip[1] == "d0" and trip[4])
    flipped_trips = [
        (
            (
                *trip[:3],
                "completed" if trip[3] == "cancelled" else "cancelled",
                *trip[4:],
            )
            if trip[4] and trip[4] >= cutoff
            else trip
        )
        for trip in tables["trips"]
    ]
    modified_source = append_input_rows(
        tmp_path, trips=flipped_trips, driver=tables["driver"]
    )
    unaffected_ids = [
        trip[0] for trip in flipped_trips if trip[4] and trip[4] <= cutoff
    ]
    before, after = (
        to_pandas(trips.cancellation_risk_model(spark, source))[["trip_uuid", "risk"]]
        for source in (awkward_source, modified_source)
    )
    assert_same_rows(
        *[risks[risks["trip_uuid"].isin(unaffected_ids)] for risks in (before, after)]
    )


@pytest.mark.parametrize(
    "job",
    [
        trips.approx_active_drivers,
        trips.cancellation_risk_model,
        accidents.approx_rate_quartiles,
        widgets.approx_trimmed_state_totals,
        widgets.sampled_state_totals,
    ],
)
def test_empty_input_returns_no_estimates(spark, job, empty_source):
    assert job(spark, empty_source).collect() == []


def test_quantile_estimates_are_null_for_empty_input(spark, empty_source):
    rows = collect_rows(widgets.approx_widget_quantiles(spark, empty_source))
    assert [row[1:] for row in rows] == [(0, None)] * 5
