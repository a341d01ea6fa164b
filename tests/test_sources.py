from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fleetlens.plans import trips
from fleetlens.plans.deliveries import WIDGET_CSV
from fleetlens.settings import LARGE_UPLOAD_BYTES
from fleetlens.sources import csv_files
from fleetlens.sources.csv_files import csv_scan, file_records, upload_records
from fleetlens.sources.sinks import create_table_as_select, write_csv_report
from fleetlens.sources.tables import SCHEMAS, read_table
from fleetlens.sources.workspace import materialize, get_shared_folder, scratch_scope
from tests.support import (
    assert_same_rows,
    temporary_conf,
    make_df,
    create_test_database,
    collect_rows,
)

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_file_records_match_upload_records_for_any_split_size(spark, tmp_path):
    # Synthetic files with deliberately malformed lines.
    lines = [
        "1,2,3",
        "1,1,1,234",
        "1,2",
        '1,2,"3',
        "",
        '"4",5e0, 6\r',
        "\r",
        "7,8\r9,nan",
    ]
    bodies = {
        "a+b %.csv": "\N{BYTE ORDER MARK}lat,lng,widgets\n" + "\n".join(lines * 40),
        "é.csv": "\n" * 70 + 'widgets,note,"lat",lng\r\n9,"x,y",1,2\r\n',
        "header.csv": "lat,lng,widgets",
        "blank.csv": "\r\n",
    }
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body.encode())
    rows = [
        (upload_id, "widgets", *file) for upload_id, file in enumerate(bodies.items())
    ]
    uploaded_df = upload_records(
        make_df(spark, SCHEMAS["csv_uploads"], rows), WIDGET_CSV
    )
    assert_same_rows(
        uploaded_df.groupBy("malformed").count(), [(False, 121), (True, 120)]
    )
    for split_bytes in (64, 1 << 20):
        with temporary_conf(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            records = file_records(spark, str(tmp_path), WIDGET_CSV)
            assert_same_rows(records, uploaded_df.drop("upload_id"))


def test_large_upload_in_large_table_is_parsed_across_partitions(spark, monkeypatch):
    sizes = enumerate([20_000, 1_000, 0])
    rows = [
        (n, "widgets", f"{n}.csv", "lat,lng,widgets\n" + "1,2,3\n4,5\n" * k)
        for n, k in sizes
    ]
    uploads = make_df(spark, SCHEMAS["csv_uploads"], rows)
    expected = collect_rows(upload_records(uploads, WIDGET_CSV))
    monkeypatch.setattr(csv_files, "is_small_scan", lambda df: False)
    with temporary_conf(spark, {LARGE_UPLOAD_BYTES: 100_000}):
        records = upload_records(uploads, WIDGET_CSV)
    assert_same_rows(records, expected)
    upload_partitions = records.select("upload_id", F.spark_partition_id()).distinct()
    assert_same_rows(
        upload_partitions.groupBy("upload_id").agg(F.count("*") > 4),
        [(0, True), (1, False)],
    )


def test_csv_report_is_single_file_sorted_by_code_point_and_round_trips(
    spark, tmp_path
):
    path = tmp_path / "report.csv"
    rows = [
        ("É", 1),
        ("a", 2),
        ('B, "the" ', 3),
        (" two\nlines", 4),
        ("back\\slash", None),
    ]
    write_csv_report(
        make_df(spark, KEY_VALUE_SCHEMA, [("earlier", 0)] * 50), str(path), ["key"]
    )
    write_csv_report(make_df(spark, KEY_VALUE_SCHEMA, rows), str(path), ["key"])
    expected = 'key,value\n" two\nlines",4\n"B, ""the"" ",3\na,2\nback\\slash,\nÉ,1\n'
    assert path.read_text() == expected
    assert_same_rows(
        csv_scan(spark, str(path), KEY_VALUE_SCHEMA, multi_line=True), rows
    )


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "reports.csv").write_text('Miles,Accidents,Rate\n"1,200",3,2.5\n')
    inferred = csv_scan(spark, str(tmp_path)).dtypes
    assert inferred == [("Miles", "string"), ("Accidents", "int"), ("Rate", "double")]


def test_jobs_read_catalog_tables_and_fail_if_target_exists(spark, awkward_source):
    database = create_test_database(spark)
    for name in ("trips", "driver"):
        create_table_as_select(
            read_table(spark, awkward_source, name), f"{database}.{name}"
        )
    rates = trips.cancellation_rate_table(
        spark, f"catalog:{database}", database=database
    )
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        trips.cancellation_rate_table(spark, awkward_source, database=database)
    assert spark.table(f"{database}.cancellation_rate").count() == rates.count() > 0


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files_on_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
        assert Path(urlsplit(file).path).exists()
    assert not Path(urlsplit(file).path).exists() and unscoped_df.count() == 3


def make_session_without_shared_folder(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(
        get_shared_folder(make_session_without_shared_folder("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_without_shared_folder("yarn"))
