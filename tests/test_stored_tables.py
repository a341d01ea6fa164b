"""Test that stored tables are plain Parquet, registered in the catalog and updated atomically."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from fleetlens.plans import trips
from fleetlens.plans.trips import sql as trips_sql
from fleetlens.settings import TABLE_BUCKETS
from fleetlens.sources.sinks import OutputFolder, create_table_as_select
from tests.support import (
    assert_same_rows,
    temporary_conf,
    make_df,
    create_test_database,
    sql,
    list_table_versions,
)

KEY_VALUE_SCHEMA = "key string, value bigint"


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "it's 100% out"


@pytest.fixture
def results(spark, folder):
    return OutputFolder(spark, str(folder))


def pairs(spark, **values):
    return make_df(spark, KEY_VALUE_SCHEMA, values.items())


def failing(df):
    return df.repartition(2).withColumn("value", F.raise_error("key").cast("long"))


def assert_all_readers_match(results, name, expected):
    other_session = results.spark.newSession()
    assert_same_rows(results.spark.table(name), expected)
    assert_same_rows(other_session.table(f"{results.database}.{name}"), expected)
    assert_same_rows(
        OutputFolder(other_session, results.path).published(name), expected
    )
    assert_same_rows(
        other_session.read.parquet(results.location(name)).select("key", "value"),
        expected,
    )


def test_rate_table_is_readable_from_catalog_and_as_parquet(
    spark, awkward_source, folder
):
    expected = sql(awkward_source, trips_sql.CANCELLATION_RATE_TABLE)
    for output in (None, None, str(folder)):
        trips.cancellation_rate_table(spark, awkward_source, output)
        assert spark.catalog.getTable("cancellation_rate").tableType == "EXTERNAL"
        assert_same_rows(spark.table("cancellation_rate"), expected)
    assert_same_rows(spark.read.parquet(str(folder / "cancellation_rate")), expected)

    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        trips.cancellation_rate_table(spark, awkward_source, str(folder / "other"))
    spark.sql("DROP TABLE cancellation_rate")
    with pytest.raises(FileExistsError):
        trips.cancellation_rate_table(spark, awkward_source, str(folder))
    assert len(pd.read_parquet(folder / "cancellation_rate")) == expected.num_rows


def test_failed_create_can_be_retried(spark, results):
    with pytest.raises(PySparkException):
        results.create("pairs", failing(pairs(spark, a=1)))
    assert not spark.catalog.tableExists("pairs")
    results.create("pairs", pairs(spark, a=1))
    assert_all_readers_match(results, "pairs", [("a", 1)])


def test_republish_supersedes_old_versions_and_preserves_other_files(
    spark, results, folder
):
    results.publish("pairs", spark.range(3))
    results.publish("pairs", pairs(spark, a=1))
    (folder / "pairs" / "notes.txt").write_text("keep me")
    assert_same_rows(results.publish("pairs", pairs(spark, b=2)), [("b", 2)])
    assert_all_readers_match(results, "pairs", [("b", 2)])
    assert (folder / "pairs" / "notes.txt").exists()
    superseded_versions = [Path(path).name for path in results.superseded("pairs")]
    assert superseded_versions == [
        version.name for version in list_table_versions(folder, "pairs")[:2]
    ]
    with pytest.raises(FileNotFoundError):
        results.published("other")


def test_publish_does_not_replace_unrelated_table_with_same_name(spark, results):
    create_table_as_select(pairs(spark, theirs=1), "pairs")
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        results.publish("pairs", pairs(spark, ours=2))
    assert results.location("pairs") is None
    results.publish("kept", pairs(spark, kept=3))
    for name, expected in {"pairs": [("theirs", 1)], "kept": [("kept", 3)]}.items():
        assert_same_rows(
            OutputFolder(spark).publish(name, pairs(spark, trial=4)), [("trial", 4)]
        )
        assert_same_rows(spark.table(name), expected)


@pytest.mark.parametrize("kind", ["whole", "partitioned"])
def test_failed_or_replayed_write_leaves_table_and_state_unchanged(
    spark, results, folder, kind
):
    table = getattr(results, kind)("pairs", KEY_VALUE_SCHEMA)
    write_kwargs = (
        {"partition": F.col("key"), "touched": ["a"]} if kind == "partitioned" else {}
    )
    assert (
        table.version(),
        table.read().count(),
        table.state("note", KEY_VALUE_SCHEMA).count(),
    ) == (-1, 0, 0)
    table.write(pairs(spark, a=1), number=0, note=pairs(spark, first=1), **write_kwargs)
    with pytest.raises(PySparkException):
        table.write(
            failing(pairs(spark, a=2)),
            number=7,
            note=pairs(spark, failed=2),
            **write_kwargs,
        )
    # Simulate an interrupted write, which leaves data files without a success marker.
    pairs(spark, a=3).write.parquet(
        str(folder / "pairs" / "00000007-stopped" / "part=a")
    )
    assert_all_readers_match(results, "pairs", [("a", 1)])
    assert_same_rows(table.state("note", KEY_VALUE_SCHEMA), [("first", 1)])
    for value in (4, 99):
        table.write(
            pairs(spark, a=value),
            number=7,
            note=pairs(spark, last=value),
            **write_kwargs,
        )
    assert_all_readers_match(results, "pairs", [("a", 4)])
    assert_same_rows(table.state("note", KEY_VALUE_SCHEMA), [("last", 4)])


def test_write_overwrites_only_affected_partitions(spark, results):
    table = results.partitioned("pairs", f"{KEY_VALUE_SCHEMA}, _note int")
    key = F.col("key")

    def write(rows, touched=()):
        table.write(
            make_df(spark, KEY_VALUE_SCHEMA, rows).withColumn("_note", F.lit(0)),
            key,
            touched,
        )

    write([])
    assert_all_readers_match(results, "pairs", [])
    write([("a", 1), ("a", 2), ("b", 3), ("d", 6)])
    (unchanged_file,) = table.stored(["b"]).inputFiles()
    write([("a", 4), ("c", 5)], touched=["d"])
    assert_all_readers_match(results, "pairs", [("a", 4), ("b", 3), ("c", 5)])
    assert unchanged_file in spark.table("pairs").inputFiles()
    assert [Path(path).name for path in results.superseded("pairs")][1:] == [
        "part=a",
        "part=d",
    ]


def test_upsert_rewrites_only_partitions_containing_its_keys(spark, results, folder):
    table = results.keyed("pairs", KEY_VALUE_SCHEMA, ["key"])
    with temporary_conf(spark, {TABLE_BUCKETS: 5}):
        table.upsert(spark.range(1000).selectExpr("string(id) AS key", "0L AS value"))
    table.upsert(pairs(spark, **{"7": 1}))
    assert_all_readers_match(
        results, "pairs", [(str(n), int(n == 7)) for n in range(1000)]
    )
    assert 150 < len(pd.read_parquet(list_table_versions(folder, "pairs")[-1])) < 250
    assert_same_rows(table.matching(pairs(spark, **{"7": 5, "new": 5})), [("7", 1)])


def test_register_adds_stored_tables_to_another_database(spark, results):
    results.create("created", pairs(spark, a=1))
    results.publish("published", pairs(spark, a=1))
    results.keyed("upserted", KEY_VALUE_SCHEMA, ["key"]).upsert(pairs(spark, a=1))
    database = create_test_database(spark)
    names = OutputFolder(spark, results.path, database).register()
    assert names == ["created", "published", "upserted"]
    for name in names:
        assert_same_rows(spark.table(f"{database}.{name}"), [("a", 1)])


@pytest.mark.parametrize("folder", ["run[1]", "{a,b}", "all*"])
def test_path_with_glob_characters_is_rejected_before_writing(spark, tmp_path, folder):
    with pytest.raises(ValueError, match="wildcard"):
        OutputFolder(spark, str(tmp_path / folder))
    with pytest.raises(ValueError, match="wildcard"):
        create_table_as_select(spark.range(3), "numbers", str(tmp_path / folder))
    assert not list(tmp_path.iterdir())


def test_missing_database_is_rejected_before_creating_table_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="SCHEMA_NOT_FOUND"):
        OutputFolder(spark, str(tmp_path), "absent").create("numbers", spark.range(3))
    assert not list(tmp_path.iterdir())


def test_preserves_nested_field_names_that_need_quoting(spark, tmp_path):
    nested_expr = "map('k', array(named_struct('a b', id, 'c:d', 1.5))) AS `x y`"
    df = spark.range(0, 2, 1, 1).selectExpr(nested_expr)
    OutputFolder(spark, str(tmp_path)).create("nested", df)
    assert spark.table("nested").dtypes == df.dtypes
    assert spark.table("nested").collect() == df.collect()
