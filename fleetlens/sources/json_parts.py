"""Split JSON documents of any size and formatting into the items of their top-level members.

Files are read as text in input splits. A character's meaning depends on the parser state: whether
it is inside a string, and its nesting depth. Each block therefore first reports how it changes that
state, a prefix sum gives each block's initial state, and all blocks are then split in parallel.
"""

import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.joins import Lookup
from fleetlens.operators.skew import task_count
from fleetlens.sources.tables import with_file_metadata
from fleetlens.sources.workspace import materialize

_BLOCK_KEY = ["file_name", "split", "block"]
_BLOCK_BYTES = 1024 * 1024

_BLOCKS_SCHEMA = "file_name string, split long, block long, quotes long, steps array<long>, text binary"
_PARTS_SCHEMA = (
    "file_name string, split long, block long, place long, mark binary, begun long, "
    "is_item boolean, is_whole boolean, text binary"
)

_QUOTE = ord('"')
_DEPTH_DELTAS = np.zeros(256, np.int8)
_DEPTH_DELTAS[list(b"[{")], _DEPTH_DELTAS[list(b"]}")] = 1, -1


def read_file_chunks(
    spark: SparkSession, path: str | list[str], levels: int = 1
) -> DataFrame:
    """Read files as chunks delimited by opening braces, which no escape sequence can span."""
    return with_file_metadata(spark.read.text(path, lineSep="{"), levels)


def split_bodies_into_chunks(files: DataFrame, chunk_size: int) -> DataFrame:
    """Like `read_file_chunks`, but for rows of `file_name` and `body`.

    Chunks are roughly `chunk_size` long and are repartitioned across tasks.
    """
    chunk_pattern = F.lit(rf"(?s)\{{(.{{0,{min(chunk_size, _BLOCK_BYTES)}}}+[^{{]*+)")
    chunks = F.regexp_extract_all(F.concat(F.lit("{"), "body"), chunk_pattern)
    exploded_df = files.select(
        "file_name", F.posexplode(chunks).alias("split", "value")
    )
    return exploded_df.repartition(task_count(files.sparkSession), "file_name", "split")


def json_parts(chunks: DataFrame) -> DataFrame:
    """Split documents at the brackets of their members and at the commas between their items.

    Each part has its leading delimiter (`mark`) and the `text` up to the next one. If `is_item` is
    true, it belongs to item `item_no` of the file, and is either the complete item (`is_whole`) or
    a fragment at a block boundary.
    """
    chunks = chunks.withColumn("value", F.col("value").cast("binary"))
    blocks = materialize(chunks.mapInArrow(_gather_blocks, _BLOCKS_SCHEMA))
    initial_states = (
        blocks.drop("text")
        .withColumns(
            {
                "is_first": _sum_preceding(F.lit(1)) == 0,
                "in_string": _sum_preceding("quotes") % 2,
            }
        )
        .withColumn(
            "depth", _sum_preceding(F.col("steps")[F.col("in_string").cast("int")])
        )
        .drop("quotes", "steps")
    )
    blocks_with_state = Lookup.computed(initial_states).join_balanced(
        blocks, _BLOCK_KEY
    )
    parts = materialize(blocks_with_state.mapInArrow(_cut_blocks, _PARTS_SCHEMA))
    item_counts = parts.groupBy(*_BLOCK_KEY).agg(F.max("begun").alias("items"))
    item_offsets = Lookup.computed(
        item_counts.select(*_BLOCK_KEY, _sum_preceding("items").alias("earlier"))
    )
    return item_offsets.join_balanced(parts, _BLOCK_KEY).selectExpr(
        "file_name",
        "struct(split, block, place) AS position",
        "earlier + begun AS item_no",
        "is_item",
        "is_whole",
        "string(mark) AS mark",
        "string(text) AS text",
    )


def concat_parts(text: Column) -> Column:
    """Return an aggregate that concatenates the `text` of a group of parts in file order."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("position", text.alias("text")))
    )
    return F.array_join(sorted_parts["text"], "")


def _sum_preceding(value: Column | str) -> Column:
    file_window = Window.partitionBy("file_name").orderBy("split", "block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))


def _gather_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge chunks into blocks, each with its quote count and net depth change.

    `steps` holds the depth change for both initial states: outside a string, then inside one.
    """
    block_ids = count()
    for batch in batches:
        file_ids = batch["file_name"].dictionary_encode().indices.to_numpy()
        size_buckets = (
            np.cumsum(pc.binary_length(batch["value"]).to_numpy()) // _BLOCK_BYTES
        )
        keys = np.stack([file_ids, batch["split"].to_numpy(), size_buckets])
        bounds = np.flatnonzero(np.diff(keys, prepend=-1, append=-1).any(axis=0))
        for start, stop in zip(bounds, bounds[1:]):
            text = b"{".join([b"", *batch["value"][start:stop].to_pylist()])
            _, deltas, is_quoted, quote_count = _marks(text)
            net_deltas = [int(deltas[~is_quoted].sum()), int(deltas[is_quoted].sum())]
            split_key = {
                name: batch[name][start].as_py() for name in ("file_name", "split")
            }
            block = {
                "block": next(block_ids),
                "quotes": quote_count,
                "steps": net_deltas,
                "text": text,
            }
            yield pa.RecordBatch.from_pylist([split_key | block])


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield _cut_block(batch.slice(row_index, 1).to_pylist()[0])


def _cut_block(block: dict) -> pa.RecordBatch:
    # The brace delimiter was prepended to every chunk, but a file's first chunk never had one.
    text = block["text"][1:] if block["is_first"] else block["text"]
    initial_depth = 0 if block["is_first"] else block["depth"] - 1
    offsets, deltas, is_quoted, _ = _marks(text)
    is_structural = is_quoted == block["in_string"]
    offsets = offsets[is_structural]
    deltas = deltas[is_structural]
    depths = initial_depth + np.cumsum(deltas)
    is_boundary = depths == np.where(deltas < 0, 1, 2)
    bounds = [-1, *offsets[is_boundary].tolist(), len(text)]
    starts_item = deltas[is_boundary] >= 0
    part_indices = np.arange(len(bounds) - 1)
    return pa.record_batch(
        {
            **{name: pa.repeat(block[name], len(part_indices)) for name in _BLOCK_KEY},
            "place": part_indices,
            "mark": [text[max(start, 0) : start + 1] for start in bounds[:-1]],
            "begun": np.cumsum(np.append(0, starts_item)),
            "is_item": np.append(initial_depth > 1, starts_item),
            "is_whole": (part_indices > 0) & (part_indices < len(part_indices) - 1),
            "text": [text[start + 1 : stop] for start, stop in zip(bounds, bounds[1:])],
        }
    )


def _marks(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return each bracket or comma's offset, depth delta and quote parity, and the quote count."""
    data = np.frombuffer(re.sub(rb"(?s)\\.", b"..", text), np.uint8)
    quote_offsets = np.flatnonzero(data == _QUOTE)
    offsets = np.flatnonzero((_DEPTH_DELTAS[data] != 0) | (data == ord(",")))
    return (
        offsets,
        _DEPTH_DELTAS[data[offsets]],
        np.searchsorted(quote_offsets, offsets) % 2 == 1,
        len(quote_offsets),
    )
