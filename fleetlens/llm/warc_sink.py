"""Write web pages to WARC files with payload deduplication."""

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import split_text_batches
from fleetlens.llm.warc_source import (
    ARCHIVE_PREFIX,
    INDEX_FOLDER,
    MEMBER_HEADER,
    MEMBER_PREFIX,
    open_file_system,
    format_sha1_digest,
)
from fleetlens.operators.joins import Lookup

# The WARC 1.1 profile for a revisit record whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Approximate interval between indexed record offsets, which readers use as split points.
_INDEX_STEP_BYTES = 256 * 1024


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    file_bytes: int = 256 * 1024 * 1024,
    level: int = 1,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new or empty folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes a response record, and the others become revisit records that reference it and keep
    only the HTTP headers. Record ids have the form `<urn:page:ID>`. Files roll over at about
    `file_bytes` and are never moved. The `_index` folder lists the files written by successful
    tasks, and `read_warc` skips the output of other task attempts.

    A null html is written as an empty payload, and a null url omits the target URI header.
    Duplicate rows each produce a record, and rows with a null id are dropped. Other columns are
    ignored, and empty input produces no archive.
    """
    filesystem, root = open_file_system(folder)
    if filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.create_dir(root)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_fs, _ = open_file_system(folder)
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_text_batches(batches, "payload")
        )
        members = (_gzip_member(_serialize_record(date, **row), level) for row in rows)
        for first_member in members:
            name = f"{ARCHIVE_PREFIX}{uuid.uuid4().hex}.warc.gz"
            split_offsets = [0]
            with worker_fs.open_output_stream(
                f"{root}/{name}", None, 1024 * 1024
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < file_bytes and (member := next(members, None)):
                    if bytes_written >= split_offsets[-1] + _INDEX_STEP_BYTES:
                        split_offsets.append(bytes_written)
                    bytes_written += file.write(member)
            yield pa.record_batch({"name": [name], "starts": [split_offsets]})

    records = _with_revisit_targets(pages, min_revisit_bytes)
    archives = records.mapInArrow(write_partition, "name string, starts array<long>")
    archives.write.json(f"{folder}/{INDEX_FOLDER}", compression="none")


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the page id that each revisit references. Finding it shuffles digests, not payloads."""
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    df = pages.filter(F.col("page_id").isNotNull()).select("page_id", "url", payload)
    df = df.withColumns(
        {"digest": F.unhex(F.sha1("payload")), "size": F.length("payload")}
    )
    duplicate_payloads = Lookup.computed(
        df.filter(F.col("size") >= min_bytes)
        .groupBy("digest", "size")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    joined = duplicate_payloads.join(df, ["digest", "size"], "left")
    original = F.nullif("original", "page_id").alias("original")
    return joined.select("page_id", "url", "payload", "digest", original)


def _serialize_record(
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original: int | None,
) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if original is None else b""
    )
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": format_sha1_digest(digest),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url
        )
    if original is not None:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{original}>",
        }
    return _serialize_headers("WARC/1.1", headers) + block + b"\r\n\r\n"


def _serialize_headers(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _gzip_member(record: bytes, level: int) -> bytes:
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    body = zlib.compress(record, level, wbits=-15) + trailer
    member_bytes = struct.calcsize(MEMBER_HEADER) + len(body)
    return struct.pack(MEMBER_HEADER, MEMBER_PREFIX, member_bytes, len(record)) + body
