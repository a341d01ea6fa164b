"""Check the physical plan properties that performance at scale depends on."""

import re

import pytest

from fleetlens.plans import accidents, trips, widgets
from tests.support import temporary_conf, get_physical_plan


@pytest.fixture
def plan_of(spark, awkward_source):
    with temporary_conf(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield lambda job: get_physical_plan(job(spark, awkward_source))


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def get_pushed_filters(plan):
    return " ".join(re.findall(r"PushedFilters: \[.*?\]", plan))


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (accidents.clean_accident_reports, 0),
        (accidents.one_hot_report_features, 0),
        (trips.trips_in_local_time, 0),
        (widgets.point_state_assignment, 0),
        (widgets.two_sided_widget_trim, 0),
        (accidents.accident_rates_by_dimension, 1),
        (trips.prior_trip_counts, 1),
        (trips.trailing_cancellation_rate, 1),
        (widgets.trim_effect_by_state, 1),
    ],
)
def test_plan_has_no_extra_shuffles_or_cross_joins(plan_of, job, expected):
    plan = plan_of(job)
    assert count_shuffles(plan) == expected
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_date_and_threshold_filters_are_pushed_down(plan_of):
    trip_count_plan = plan_of(trips.completed_trip_count)
    assert "GreaterThanOrEqual(completed_at" in get_pushed_filters(trip_count_plan)
    assert "city_uuid" not in trip_count_plan
    assert "LessThanOrEqual(widgets" in get_pushed_filters(
        plan_of(widgets.sampled_state_totals)
    )


def test_reports_are_parsed_once(plan_of):
    assert plan_of(accidents.accident_rates_by_dimension).count("lpad(") == 1


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(trips.first_trips_per_driver)
    )


def test_lookup_above_broadcast_limit_uses_sort_merge_join(plan_of, as_if_huge):
    assert "SortMergeJoin [driver_uuid" in plan_of(trips.trips_by_account_kind)
