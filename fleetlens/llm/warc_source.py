"""A Spark data source for WARC files, plain or with one gzip member per record."""

import base64
import hashlib
import io
import json
import operator
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.functions.evaluation import evaluate_once

# Maps output column names to WARC header names.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}

# A gzip header whose extra field `sl` stores the member and record lengths, so that a reader can
# skip the member without decompressing it.
MEMBER_HEADER = "<16sII"
MEMBER_PREFIX = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"

# Sidecar directory that lists the committed archives and their record offsets.
INDEX_FOLDER = "_index"
ARCHIVE_PREFIX = "pages-"

# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_HEADER_FIELD_TYPES = {
    **dict.fromkeys(HEADER_COLUMNS, pa.string()),
    "content_length": pa.int64(),
}
_HEADER_MAP_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        **_HEADER_FIELD_TYPES,
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": _HEADER_MAP_TYPE,
        "http_headers": _HEADER_MAP_TYPE,
        "payload": pa.binary(),
    }
)
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, values: value in values
    or (None if None in values else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_SUFFIXES = (".warc", ".warc.gz")
_READ_BYTES = 16 * 1024
_HEADER_BYTES = 512
_BATCH_BYTES = 8 * 1024 * 1024


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", **options: object
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files at or under `path`, one row per record.

    Predicates in `where` on the `HEADER_COLUMNS` or `content_length` are pushed down to the
    reader, which skips non-matching records without decoding them. `headers` and `http_headers`
    have lowercase keys, and `payload` is the content block without its HTTP headers. A corrupt
    file raises an error. Options:

    - `payloads=False` skips block decoding and leaves `payload` and `http_headers` null.
    - `verify=True` raises an error if a payload does not match its declared SHA-1 digest.
    - `partition_bytes` is the target input size per task. Files written by `write_warc` are split
      at indexed record offsets. Other files are not split.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    records = (
        spark.read.format(WarcDataSource.name())
        .options(**options)
        .load(path)
        .where(where)
    )
    # Spark 4.1 caches one reader per loaded Python source, with the filters last pushed to it.
    # Block further pushdown, or two queries on the result would get each other's rows.
    return records.select(evaluate_once(F.struct("*")).alias("record")).select(
        "record.*"
    )


def open_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and the path within it."""
    scheme, separator, rest = path.partition(":/")
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return fs.FileSystem.from_uri(
        f"{scheme}:/{quote(rest, safe='/:@')}" if separator else path
    )


def format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


class _FileSplit(NamedTuple):
    """A byte range of a file, covering the records whose offsets are in [`start`, `end`)."""

    path: str
    start: int
    end: int


class WarcDataSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(_RECORD_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            payloads=self.options.get("payloads", "true").lower() == "true",
            verify=self.options.get("verify", "false").lower() == "true",
            partition_bytes=int(self.options.get("partition_bytes", 32 * 1024 * 1024)),
        )


@dataclass
class WarcReader(datasource.DataSourceReader):
    path: str
    payloads: bool
    verify: bool
    partition_bytes: int
    conditions: tuple[datasource.Filter, ...] = ()

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self.conditions = tuple(filter(_is_header_filter, filters))
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack file splits into partitions, largest first. Large splits get their own."""
        filesystem, root = open_file_system(self.path)
        file_infos = [filesystem.get_file_info(root)]
        if not file_infos[0].is_file:
            file_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        splits = _plan_file_splits(filesystem, file_infos, self.partition_bytes)
        groups = []
        remaining_bytes = -1
        for split in sorted(splits, key=lambda s: (s.start - s.end, s)):
            if (split_bytes := split.end - split.start) > remaining_bytes:
                groups.append([])
                remaining_bytes = self.partition_bytes
            groups[-1].append(tuple(split))
            remaining_bytes -= split_bytes
        return [datasource.InputPartition(group) for group in groups or [[]]]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for split in partition.value:
            for row in self._rows(*split):
                rows.append(row)
                batch_bytes += _HEADER_BYTES + len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    def _rows(self, path: str, start: int, end: int) -> Iterator[dict]:
        filesystem, _ = open_file_system(self.path)
        with io.BufferedReader(
            filesystem.open_input_file(path), 64 * _READ_BYTES
        ) as file:
            file.seek(start)
            for offset, headers, block in (
                _iter_gzip_records if path.endswith(".gz") else _iter_plain_records
            )(file):
                if offset >= end:
                    return
                row = {
                    column: headers.get(name) for column, name in HEADER_COLUMNS.items()
                }
                row["content_length"] = int(headers["content-length"])
                if all(
                    _evaluate_filter(condition, row) for condition in self.conditions
                ):
                    decoded = self._decode(row, block) if self.payloads else {}
                    yield {
                        **row,
                        "file": path,
                        "offset": offset,
                        "headers": headers,
                        **decoded,
                    }

    def _decode(self, row: dict, stream: BinaryIO) -> dict:
        block = stream.read(row["content_length"])
        if len(block) < row["content_length"]:
            raise ValueError(f"WARC record {row['record_id']} is cut off")
        content, http_headers = io.BytesIO(block), None
        if (row["content_type"] or "").startswith("application/http"):
            content.readline()
            http_headers = _read_fields(content)
        payload = content.read()
        expected_digest = row["payload_digest"] or ""
        should_verify = (
            self.verify
            and row["record_type"] != "revisit"
            and expected_digest.startswith("sha1:")
        )
        if (
            should_verify
            and format_sha1_digest(hashlib.sha1(payload).digest()) != expected_digest
        ):
            raise ValueError(
                f"WARC record {row['record_id']} does not have its stated digest"
            )
        return {"http_headers": http_headers, "payload": payload}


def _plan_file_splits(
    filesystem: fs.FileSystem, file_infos: list[fs.FileInfo], split_bytes: int
) -> Iterator[_FileSplit]:
    """Yield splits of about `split_bytes`, skipping unindexed archives left by failed attempts."""
    paths, indexed_folders, offsets_by_path = (
        {file.path for file in file_infos},
        set(),
        {},
    )
    for file in file_infos:
        folder, is_index, name = file.path.rpartition(f"/{INDEX_FOLDER}")
        if is_index:
            indexed_folders.add(folder)
        if name.startswith("/part-") and f"{folder}/{INDEX_FOLDER}/_SUCCESS" in paths:
            with filesystem.open_input_stream(file.path) as stream:
                entries = map(json.loads, stream.read().splitlines())
            offsets_by_path |= {
                f"{folder}/{entry['name']}": entry["starts"] for entry in entries
            }
    for file in file_infos:
        folder, _, name = file.path.rpartition("/")
        is_orphan = (
            folder in indexed_folders
            and name.startswith(ARCHIVE_PREFIX)
            and file.path not in offsets_by_path
        )
        if file.is_file and name.endswith(_SUFFIXES) and not is_orphan:
            split_starts = {
                start // split_bytes: start
                for start in reversed(offsets_by_path.get(file.path, [0]))
            }
            for start, end in pairwise([*sorted(split_starts.values()), file.size]):
                yield _FileSplit(file.path, start, end)


def _is_header_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(
        condition, (*_COMPARISONS, datasource.IsNull, datasource.IsNotNull)
    )
    return is_supported and ".".join(condition.attribute) in _HEADER_FIELD_TYPES


def _evaluate_filter(condition: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter with SQL null semantics: a comparison with null is None, even negated."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(condition, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


def _iter_plain_records(
    file: BinaryIO,
) -> Iterator[tuple[int, dict[str, str], BinaryIO]]:
    """Yield each uncompressed record's offset, headers and a stream positioned at its block."""
    while True:
        offset, line = file.tell(), file.readline()
        if not line:
            return
        if line.strip():
            headers = _read_warc_headers(line, file)
            end = file.tell() + int(headers["content-length"])
            yield offset, headers, file
            file.seek(end)


def _iter_gzip_records(
    file: BinaryIO,
) -> Iterator[tuple[int, dict[str, str], BinaryIO]]:
    """Like `_iter_plain_records`, for gzip. Unread blocks of known length are not decompressed."""
    while gzip_header := file.read(struct.calcsize(MEMBER_HEADER)):
        offset = file.seek(-len(gzip_header), io.SEEK_CUR)
        member = io.BufferedReader(_GzipMember(file), _HEADER_BYTES)
        headers = _read_warc_headers(member.readline(), member)
        block_start = member.tell()
        yield offset, headers, member
        if gzip_header.startswith(MEMBER_PREFIX) and member.tell() == block_start:
            file.seek(offset + struct.unpack(MEMBER_HEADER, gzip_header)[1])
            continue
        while member.read(_READ_BYTES):
            pass
        if member.tell() > block_start + int(headers["content-length"]) + len(
            b"\r\n\r\n"
        ):
            raise ValueError(
                "A compressed WARC file must have one gzip member per record"
            )


class _GzipMember(io.RawIOBase):
    """Lazily decompresses one gzip member. At EOF, the file is positioned at the next member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(wbits=31)
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
            if not compressed:
                raise ValueError("A compressed WARC record is cut off")
            data = self._inflater.decompress(compressed, len(buffer))
            self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def _read_warc_headers(first_line: bytes, stream: BinaryIO) -> dict[str, str]:
    headers = _read_fields(stream) if first_line.startswith(b"WARC/") else {}
    if not headers.get("content-length", "").isdigit():
        raise ValueError(f"Not the start of a WARC record: {first_line[:40]!r}")
    return headers


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the first empty line, joining folded lines and repeated fields."""
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
