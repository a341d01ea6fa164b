import pytest
from pyspark.sql import functions as F

from fleetlens.operators.joins import Lookup, add_state_code, exclude_keys
from fleetlens.operators.key_filter import KeyFilter
from fleetlens.settings import BROADCAST_BYTES, KEY_FILTER_BYTES
from fleetlens.sources.postal_codes import us_state_codes
from tests.support import (
    assert_same_rows,
    temporary_conf,
    make_df,
    capture_task_metrics,
    get_physical_plan,
    collect_rows,
)


def make_skewed_facts_df(spark, hot_key="7"):
    key_expr = (
        f"CASE WHEN id % 3 = 0 THEN {hot_key} WHEN id % 100 != 1 THEN id % 1009 END"
    )
    return spark.range(0, 6000, numPartitions=16).selectExpr(f"{key_expr} AS key", "id")


def make_labels_df(spark):
    return spark.range(1, 1000, 2).selectExpr(
        "id AS key", "concat('label ', id) AS label"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    joined_df = Lookup.stored(make_labels_df(spark)).join(
        make_skewed_facts_df(spark), ["key"], how
    )
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df, make_skewed_facts_df(spark).join(make_labels_df(spark), "key", how)
    )


@pytest.mark.parametrize("heavy_key", ["7", "NULL"])
def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_huge, heavy_key):
    with temporary_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = Lookup.stored(make_labels_df(spark)).join(
            make_skewed_facts_df(spark, heavy_key), ["key"], "left"
        )
        partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("id"), F.count("label")
        )
        assert max(row[1] for row in partition_counts_df.collect()) < 6000 / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("method", ["join", "join_balanced"])
def test_sparse_join_above_broadcast_limit_prefilters_facts(spark, method, how):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 != 0 THEN md5(string(id)) END AS key"
    facts_df = spark.range(100_000).selectExpr(key_expr, "id")
    lookup_df = spark.range(1, 100_000, 100).selectExpr(
        "md5(string(id)) AS key", "id AS label"
    )
    with temporary_conf(spark, {BROADCAST_BYTES: 0}), capture_task_metrics(
        spark
    ) as metrics:
        joined_rows = collect_rows(
            getattr(Lookup.computed(lookup_df), method)(
                facts_df, ["key"], how, sparse=True
            )
        )
    assert 1_000 < metrics["shuffled"] < 4_000
    assert_same_rows(joined_rows, facts_df.join(lookup_df, "key", how))


def test_large_lookup_is_prefiltered_when_fact_table_is_small(spark):
    lookup_df = spark.range(100_000).selectExpr("id AS key", "-id AS label")
    with temporary_conf(spark, {BROADCAST_BYTES: 0}), capture_task_metrics(
        spark
    ) as metrics:
        facts_df = make_df(spark, "key int", [(5,), (-1,)])
        assert_same_rows(
            Lookup.computed(lookup_df).join(facts_df, ["key"], "left"),
            [(5, -5), (-1, None)],
        )
    assert metrics["shuffled"] < 100


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(("method", "limit"), [("join", 0), ("join_balanced", 100_000)])
def test_lookup_exceeding_key_filter_capacity_is_prefiltered(spark, method, limit, how):
    unmatched_key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 7 != 0 THEN -1 - id % 300 END"
    )
    facts_df = spark.range(60_000).selectExpr(
        f"int(IF(id % 100 = 0, id, {unmatched_key_expr})) AS key", "id"
    )
    lookup_df = spark.range(200_000).selectExpr("id AS key", "-id AS label")
    limits = {BROADCAST_BYTES: limit, KEY_FILTER_BYTES: 20_000}
    with temporary_conf(spark, limits):
        assert KeyFilter.of(lookup_df, ["key"], most_keys=200_000) is None
        with capture_task_metrics(spark) as metrics:
            join = getattr(Lookup.computed(lookup_df), method)
            joined_rows = collect_rows(join(facts_df, ["key"], how, sparse=True))
    assert metrics["shuffled"] < (500 if limit else 3_000)
    assert_same_rows(joined_rows, facts_df.join(lookup_df, "key", how))


def test_join_is_correct_when_both_sides_exceed_key_filter_capacity(spark):
    facts_df = spark.range(0, 30_000, 2)
    lookup_df = spark.range(0, 30_000, 3)
    with temporary_conf(spark, {BROADCAST_BYTES: 0, KEY_FILTER_BYTES: 1_000}):
        assert_same_rows(
            Lookup.computed(lookup_df).join(facts_df, ["id"]), zip(range(0, 30_000, 6))
        )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("7", "7L"),
        ("'07'", "7"),
        ("0D", "-0D"),
        ("double('nan')", "double('nan')"),
        ("1.5", "1.50"),
        ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE"),
        ("named_struct('x', 1, 'y', 'a')", "named_struct('x', 1, 'y', 'a')"),
    ],
)
def test_key_filter_keeps_equal_keys_with_different_representations(
    spark, as_if_huge, one, other
):
    facts_df, lookup_df = (
        spark.range(2).selectExpr("id", f"{value} AS key") for value in (one, other)
    )
    assert (
        Lookup.computed(lookup_df).join_balanced(facts_df, ["key", "id"]).count() == 2
    )


def test_key_filter_respects_size_limit_and_is_skipped_when_saturated(spark):
    keys_df = spark.range(20_000)
    other_keys_df = spark.range(20_000, 120_000)
    with temporary_conf(spark, {KEY_FILTER_BYTES: 40_000}):
        key_filter = KeyFilter.of(keys_df, ["id"], most_keys=10**9)
        assert KeyFilter.of(other_keys_df, ["id"], most_keys=10**9) is None
    assert Lookup.computed(key_filter.blocks).size <= 40_000
    assert (
        key_filter.failing(keys_df).isEmpty()
        and key_filter.passing(other_keys_df).count() < 1_000
    )


def test_nested_values_count_towards_broadcast_limit(spark):
    long_texts_expr = (
        "array_repeat(named_struct('text', repeat('x', 1000)), 100) AS texts"
    )
    lookup = Lookup.computed(spark.range(10).selectExpr("id", long_texts_expr))
    assert lookup.is_small
    with temporary_conf(spark, {BROADCAST_BYTES: 1_000_000}):
        assert not lookup.is_small


@pytest.mark.parametrize(
    ("excluded", "kept"), [([2], [1]), ([2, None], []), ([], [1, 2, None])], ids=str
)
def test_exclude_keys_treats_nulls_like_not_in(spark, either_way, excluded, kept):
    keys_df, excluded_df = (
        make_df(spark, "key int", zip(values)) for values in ([1, 2, None], excluded)
    )
    assert_same_rows(exclude_keys(keys_df, "key", excluded_df), zip(kept))


def test_add_state_code_keeps_unmatched_rows_with_null_code(spark):
    states_df = make_df(spark, "state string", zip(["Ohio", "ohio", "Puerto Rico"]))
    result_df = add_state_code(states_df, "state", us_state_codes(spark))
    assert_same_rows(result_df, [("Ohio", "OH"), ("ohio", None), ("Puerto Rico", None)])
    assert us_state_codes(spark).select("state_code").distinct().count() == 51


def test_map_entries_count_towards_lookup_size(spark):
    df = spark.range(10).selectExpr(
        "map(repeat('k', 500), array(repeat('v', 500))) AS words"
    )
    assert Lookup.computed(df).size > 10 * 1000
