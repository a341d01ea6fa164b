import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.history import first_n_rate, last_n_rate, add_prior_counts
from fleetlens.operators.ranking import first_n_per_key, add_row_numbers
from fleetlens.operators.slices import Slices
from fleetlens.operators.splits import (
    contiguous_fold,
    add_shuffle_positions,
    shuffle_split,
)
from fleetlens.settings import MIN_SLICE_ROWS
from fleetlens.sources.workspace import materialize
from tests.support import assert_same_rows, temporary_conf, make_df, collect_rows

EVENTS_SCHEMA = "id int, key string, time int, hit boolean"


def generate_skewed_events(seed):
    """Generate events with about half the rows on one hot key and half of those at one timestamp."""
    rng = random.Random(seed)
    events = [
        (
            rng.randrange(10**6),
            rng.choice(
                ["heavy", "heavy", "heavy", "medium", f"light{rng.randrange(9)}", None]
            ),
            rng.choice([40, 40, 40, rng.randrange(80), rng.randrange(800), None]),
            rng.choice([True, False, None]),
        )
        for _ in range(900)
    ]
    return events + events[:50]


def get_event_history(event, events, inclusive=True):
    _, key, time, _ = event
    if key is None or time is None:
        return []
    key_events = sorted(
        (t, i, bool(hit)) for i, k, t, hit in events if k == key and t is not None
    )
    return [hit for t, _, hit in key_events if t < time or (inclusive and t == time)]


def share(hits):
    return sum(hits) / len(hits) if hits else None


@pytest.mark.parametrize("inclusive", [True, False])
def test_counts_match_brute_force(spark, either_way, inclusive):
    events = generate_skewed_events(1)
    events_df = make_df(spark, EVENTS_SCHEMA, events)
    result = add_prior_counts(
        events_df, "key", "time", F.col("hit"), inclusive=inclusive
    )
    histories = [get_event_history(event, events, inclusive) for event in events]
    assert_same_rows(result, [(*e, len(h), sum(h)) for e, h in zip(events, histories)])


@pytest.mark.parametrize("n", [1, 7, 150])
def test_rates_match_brute_force(spark, either_way, n):
    events = generate_skewed_events(n)
    args = make_df(spark, EVENTS_SCHEMA, events), "key", "time", "id", F.col("hit"), n
    pairs = [(event, get_event_history(event, events)) for event in events]
    assert_same_rows(
        first_n_rate(*args), [(*e, share(h), share(h[:n])) for e, h in pairs]
    )
    assert_same_rows(
        last_n_rate(*args), [(*e, len(h[-n:]), share(h[-n:])) for e, h in pairs]
    )


def test_rows_with_tied_timestamps_have_equal_rates(spark):
    events = [
        (1, "a", 1, True),
        (2, "a", 2, False),
        (3, "a", 2, True),
        (4, "a", 3, False),
    ]
    args = make_df(spark, EVENTS_SCHEMA, events), "key", "time", "id", F.col("hit"), 3
    first_n_df = first_n_rate(*args).select("id", "cumulative_rate", "first_n_rate")
    assert_same_rows(
        first_n_df,
        [(1, 1.0, 1.0), (2, 2 / 3, 2 / 3), (3, 2 / 3, 2 / 3), (4, 0.5, 2 / 3)],
    )
    last_n_df = last_n_rate(*args).select("id", "last_n_rate")
    assert_same_rows(last_n_df, [(1, 1.0), (2, 2 / 3), (3, 2 / 3), (4, 1 / 3)])


def test_slice_boundaries_from_different_distribution_do_not_change_results(
    spark, as_if_huge
):
    events_df = make_df(spark, EVENTS_SCHEMA, generate_skewed_events(2))
    reference_df = make_df(
        spark, EVENTS_SCHEMA, [(n, f"light{n % 2}", n, True) for n in range(500)]
    )
    args = events_df, "key", "time", "id", F.col("hit"), 5
    assert_same_rows(last_n_rate(*args, like=reference_df), last_n_rate(*args))


@pytest.mark.parametrize(
    ("key", "time"),
    [
        pytest.param("IF(id % 3 = 0, -1, id % 5000)", "id", id="one key"),
        pytest.param(
            "IF(id % 3 = 0, -1, id % 5000)", "IF(id % 3 = 0, 7, id)", id="one moment"
        ),
        pytest.param("IF(id % 3 = 0, NULL, id % 5000)", "id", id="no key"),
        pytest.param("-1", "IF(id % 3 = 0, NULL, id)", id="no time"),
    ],
)
def test_slicing_limits_partition_skew(spark, key, time):
    single_partition_df = spark.range(0, 120_000, numPartitions=1)
    events_df = materialize(
        single_partition_df.selectExpr(f"{key} AS key", f"{time} AS time")
    )
    with temporary_conf(
        spark, {MIN_SLICE_ROWS: 1000, "spark.sql.adaptive.enabled": "false"}
    ):
        running_sums = Slices.of(events_df, "key", F.col("time")).sums_within(
            {"so_far": F.lit(1)}
        )
        partition_counts = running_sums.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("so_far") > 0)
        )
        assert (
            max(row_count for _, row_count in partition_counts.collect()) < 120_000 / 4
        )


def test_global_row_numbers(spark, either_way):
    values = random.Random(3).sample(range(-5000, 5000), 700)
    df = make_df(spark, "value int", [(value,) for value in values])
    expected = [
        (value, row_number) for row_number, value in enumerate(sorted(values), start=1)
    ]
    assert_same_rows(add_row_numbers(df, None, F.col("value"), "number"), expected)


@pytest.mark.parametrize("n", [3, 1200])
def test_first_n_per_key(spark, n):
    df = spark.range(0, 9000, numPartitions=3).selectExpr("id % 2 AS key", "id")
    expected = [(value % 2, value, value // 2 + 1) for value in range(2 * n)]
    assert_same_rows(first_n_per_key(df, ["key"], ["id"], n), expected)


def test_shuffle_split_is_exact_and_independent_of_partitioning(spark, either_way):
    ids = spark.range(101)
    split = dict(collect_rows(shuffle_split(ids, "id", 0.85, seed=0)))
    positions = collect_rows(
        add_shuffle_positions(ids.repartition(7), "id", 0, "position")
    )
    assert sum(split.values()) == 85
    assert split == {row_id: position < 85 for row_id, position in positions}
    assert split != dict(collect_rows(shuffle_split(ids, "id", 0.85, seed=1)))


@pytest.mark.parametrize(
    ("rows", "folds"), [(2, [0, 1]), (3, [0, 1, 2]), (5, [0, 0, 1, 1, 2])]
)
def test_remainder_rows_are_assigned_to_first_folds(spark, rows, folds):
    folds_df = spark.range(rows).select(contiguous_fold(F.col("id"), rows, 3))
    assert [fold for (fold,) in collect_rows(folds_df)] == folds


def test_rare_keys_are_preserved_under_null_key_skew(spark, as_if_huge):
    rows = [(None, n) for n in range(400)] + [("light", 1), ("light", 2)]
    result = add_prior_counts(
        make_df(spark, "key string, time int", rows), "key", "time", F.lit(True)
    )
    expected = [(None, n, 0, 0) for n in range(400)] + [
        ("light", 1, 1, 1),
        ("light", 2, 2, 2),
    ]
    assert_same_rows(result, expected)
