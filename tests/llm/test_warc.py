import base64
import gzip
import hashlib
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import EqualTo, IsNotNull, Not

from fleetlens.llm.queries import archived_pages
from fleetlens.llm.warc_sink import write_warc
from fleetlens.llm.warc_source import WarcReader, open_file_system, read_warc
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_sample_rows,
    make_dirty_df,
)
from tests.support import make_arrow_table, assert_same_rows, make_df, get_physical_plan

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic test inputs: a page that tries to inject a WARC record and a URL that tries to inject a header.
RECORD_INJECTION_HTML = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)
HEADER_INJECTION_URL = "http://a.test/\r\nWARC-Type: revisit"

THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nX-Note: one\r\n two\r\ncontent-length: 4\r\n"
    b"\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: 29\r\n"
    b"\r\nHTTP/1.1 200 OK\r\nA: b\r\n\r\nbody\r\n\r\n",
]


def read_warc_locally(path, *filters, payloads=True, verify=False) -> list[dict]:
    reader = WarcReader(str(path), payloads, verify, 1 << 20)
    assert reader.pushFilters(list(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [row for batch in batches for row in batch.to_pylist()]


def test_pages_round_trip_as_response_and_revisit_records(
    spark, sample_source, tmp_path, either_way
):
    htmls = [row["html"] for row in read_sample_rows(sample_source, "pages")]
    htmls += [*EDGE_CASE_TEXTS, RECORD_INJECTION_HTML] * 2 + htmls[:1] * 100
    rows = [
        (index - 5, [HEADER_INJECTION_URL, None][index % 2], html)
        for index, html in enumerate(htmls)
    ]
    pq.write_table(make_arrow_table(PAGES_SCHEMA, rows), tmp_path / "pages.parquet")
    last_id_by_html = {html or "": page_id for page_id, _, html in rows}
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = last_id_by_html[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_reference))
    assert_same_rows(archived_pages(spark, str(tmp_path)), expected)


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path):
    rows = [
        (n, f"http://a.test/{n}" if n % 4 else None, generate_text(n % 6, n % 6))
        for n in range(12)
    ]
    write_warc(
        make_df(spark, PAGES_SCHEMA, rows),
        f"file:{tmp_path}/a b",
        min_revisit_bytes=1,
        file_bytes=1,
    )
    unfiltered_df = spark.createDataFrame(read_warc(spark, str(tmp_path)).toArrow())
    assert unfiltered_df.filter("record_type = 'revisit'").count() == 5
    for condition in (
        "record_type = 'response' AND content_length > 85",
        "NOT (target_uri LIKE '%/1%') AND length(payload) > 0",
        "refers_to NOT IN ('<urn:page:7>', '<urn:page:8>')",
        "target_uri IS NULL",
    ):
        pushdown_df = read_warc(spark, str(tmp_path), condition).select(
            "record_id", "payload"
        )
        assert_same_rows(
            pushdown_df, unfiltered_df.filter(condition).select("record_id", "payload")
        )
    assert "Filter " not in get_physical_plan(pushdown_df)


def test_scan_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records_df = read_warc(spark, str(tmp_path))
    warcinfo_df, response_df = (
        records_df.filter(records_df.record_type == record_type)
        for record_type in ("warcinfo", "response")
    )
    assert_same_rows(
        warcinfo_df.union(response_df).select("payload"), [(b"info",), (b"body",)]
    )
    assert records_df.count() == 2


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    rows = [
        (0, "http://a.test/", generate_text(0, 50_000)),
        (1, "http://b.test/", "wanted"),
    ]
    write_warc(make_df(spark, PAGES_SCHEMA, rows).coalesce(1), str(tmp_path))
    [archive_path] = tmp_path.glob("*.gz")
    archive_bytes = archive_path.read_bytes()
    assert gzip.decompress(archive_bytes).count(b"WARC/1.1\r\n") == 2
    # Deliberately corrupt the first payload so that decompressing it fails.
    archive_path.write_bytes(
        archive_bytes[:60_000] + b"\xff" * 1000 + archive_bytes[61_000:]
    )
    [matching_record] = read_warc_locally(
        archive_path, Not(EqualTo(("target_uri",), "http://a.test/"))
    )
    assert matching_record["payload"] == b"wanted"
    assert [
        row["payload"] for row in read_warc_locally(archive_path, payloads=False)
    ] == [None, None]
    with pytest.raises(Exception, match="decompressing|one gzip member"):
        read_warc_locally(archive_path)


def test_splits_large_archive_and_ignores_failed_task_output(spark, tmp_path):
    rows = [(n, None, generate_text(n, 5_000)) for n in range(150)]
    write_warc(make_df(spark, PAGES_SCHEMA, rows).coalesce(1), str(tmp_path))
    [archive_path] = tmp_path.glob("*.gz")
    (tmp_path / "pages-failed.warc.gz").write_bytes(archive_path.read_bytes()[:50_000])
    records_df = read_warc(spark, str(tmp_path), partition_bytes=300_000)
    assert_same_rows(
        records_df.selectExpr("string(payload)"), [(html,) for *_, html in rows]
    )
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_converts_hadoop_s3a_scheme_to_s3(monkeypatch):
    fs_stub = SimpleNamespace(FileSystem=SimpleNamespace(from_uri=lambda uri: uri))
    monkeypatch.setattr("fleetlens.llm.warc_source.fs", fs_stub)
    assert open_file_system("s3a://made-up/a b") == "s3://made-up/a%20b"


def test_reads_third_party_warc_files(tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "c.warc.gz.open").write_bytes(b"unfinished")
    records = read_warc_locally(tmp_path)
    assert [row["payload"] for row in records] == [b"info", b"body"] * 2
    assert dict(records[0]["headers"])["x-note"] == "one two"
    responses = read_warc_locally(tmp_path, IsNotNull(("content_type",)))
    assert [row["http_headers"] for row in responses] == [[("a", "b")]] * 2
    assert len(WarcReader(str(tmp_path), True, False, 1).partitions()) == 2


@pytest.mark.parametrize(
    "name, content",
    [
        ("cut.warc", THIRD_PARTY_RECORDS[1][:-6]),
        ("cut.warc.gz", gzip.compress(THIRD_PARTY_RECORDS[1])[:-12]),
        ("one_member.warc.gz", gzip.compress(b"".join(THIRD_PARTY_RECORDS))),
        ("text.warc", b"not an archive"),
        (
            "digest.warc",
            THIRD_PARTY_RECORDS[0].replace(b"X-Note:", b"WARC-Payload-Digest: sha1:"),
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_malformed_files_raise_value_error(tmp_path, name, content):
    (tmp_path / name).write_bytes(content)
    with pytest.raises(ValueError):
        read_warc_locally(tmp_path, verify=True)


def test_handles_dirty_and_empty_input(spark, tmp_path):
    pages_df = make_dirty_df(
        make_df(spark, PAGES_SCHEMA, [(0, None, "same"), (1, None, "same")]), "page_id"
    )
    write_warc(pages_df, str(tmp_path / "pages"))
    record_types = sorted(row["record_type"] for row in read_warc_locally(tmp_path))
    assert record_types == ["response", "response", "revisit", "revisit"]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path / "pages"))
    write_warc(make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "empty"))
    assert read_warc(spark, str(tmp_path / "empty")).count() == 0
