"""Pack tokenised documents into training sequences using online, bounded-space bin packing."""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, count, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from fleetlens.llm.batches import (
    WordCache,
    build_list_array,
    lengths_to_offsets,
    cache_per_worker,
    split_words,
    split_text_batches,
)
from fleetlens.llm.corpus import select_texts, resolve_tokenizer_path
from fleetlens.sources.workspace import materialize

ID_TYPE = np.dtype("<u4")

_PIECE_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens", "offset"), pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "pieces": pa.list_(_PIECE_TYPE),
        "input_ids": pa.binary(),
    }
)

# A sequence id stores its index within the partition in these low bits, and the partition id above.
_SEQUENCE_NUMBER_BITS = 32
_PARTITIONS_PER_MERGE = 8
_SEQUENCES_PER_BATCH = 128
_STRINGS_PER_CALL = 256


class _Piece(NamedTuple):
    doc_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["_Piece", "_Piece"]:
        tail = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), tail


@dataclass(eq=False)
class _Window:
    free: int
    pieces: list[_Piece] = field(default_factory=list)

    def add(self, piece: _Piece) -> None:
        self.pieces.append(piece)
        self.free -= len(piece.ids)


def pack_documents(
    docs_df: DataFrame,
    tokenizer: str = "word_bpe_49k.json",
    *,
    length: int = 2048,
    open_windows: int = 32,
    max_padding: int = 16,
    end_id: int = 1,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenise documents, append `end_id` to each, and pack them into sequences of `length` tokens.

    Each task keeps up to `open_windows` sequences open and places documents by best fit. If a
    document fits in none, the fullest sequence is closed. If that sequence has more than
    `max_padding` free slots, it is first filled with the start of the document. Sequences left
    underfilled at the end are merged across tasks and are the only data shuffled. Which documents
    share a sequence depends on the input partitioning.

    Returns `sequence_id`, `n_tokens`, `pieces` (`doc_id`, `start` in the document, `length`,
    `doc_tokens`, `offset` in the sequence) and `input_ids`, serialised as `ID_TYPE` bytes and
    padded with `pad_id`. A sequence whose `n_tokens` is a power of two is not padded.

    Null or empty texts encode to just `end_id`, long texts span multiple sequences, and duplicate
    rows are each packed. Rows with a null id are dropped, other columns are ignored, and empty
    input produces no rows.
    """
    definition = Path(resolve_tokenizer_path(tokenizer)).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs_df.sparkSession, definition, _build_text_encoder
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _tokenize_documents(batches, get_encoder(), end_id)
        windows = _pack_best_fit(pieces, length, open_windows, max_padding)
        return _build_sequence_batches(
            windows,
            count(TaskContext.get().partitionId() << _SEQUENCE_NUMBER_BITS),
            pad_id,
        )

    def merge_underfilled(underfilled: pa.Table) -> pa.Table:
        underfilled = underfilled.sort_by("sequence_id")
        windows = _pack_best_fit(_unpack_pieces(underfilled), length, 1, max_padding)
        sequence_ids = underfilled["sequence_id"].to_pylist()
        return pa.Table.from_batches(
            _build_sequence_batches(windows, sequence_ids, pad_id), _SEQUENCE_SCHEMA
        )

    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    packed_df = materialize(select_texts(docs_df).mapInArrow(pack_partition, schema))
    is_full = F.col("n_tokens") >= length - max_padding
    merge_group = F.expr(
        f"sequence_id div {_PARTITIONS_PER_MERGE << _SEQUENCE_NUMBER_BITS}"
    )
    merged_df = (
        packed_df.where(~is_full)
        .groupBy(merge_group)
        .applyInArrow(merge_underfilled, schema)
    )
    return packed_df.where(is_full).unionByName(merged_df)


def _pack_best_fit(
    pieces: Iterable[_Piece], length: int, open_windows: int, max_padding: int
) -> Iterator[_Window]:
    windows: list[_Window] = []
    for piece in pieces:
        while len(piece.ids) > length:
            head, piece = piece.cut(length)
            yield _Window(0, [head])
        windows.sort(key=lambda window: window.free)
        if len(windows) == open_windows and windows[-1].free < len(piece.ids):
            fullest = windows.pop(0)
            if fullest.free > max_padding:
                head, piece = piece.cut(fullest.free)
                fullest.add(head)
            yield fullest
        best_fit = next(
            (window for window in windows if window.free >= len(piece.ids)), None
        )
        if best_fit is None:
            windows.append(best_fit := _Window(length))
        best_fit.add(piece)
    yield from windows


def _build_text_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts as lists of token ids.

    If the tokenizer discards whitespace, words are cached so each distinct word is encoded once.
    """
    # Each task has one core. A thread pool would compete with other tasks for CPU and allocate
    # a cache per thread.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(strings: list[str]) -> pa.ListArray:
        token_ids = [
            encoding.ids
            for start in range(0, len(strings), _STRINGS_PER_CALL)
            for encoding in tokenizer.encode_batch_fast(
                strings[start : start + _STRINGS_PER_CALL], add_special_tokens=False
            )
        ]
        return build_list_array(
            np.fromiter(chain.from_iterable(token_ids), ID_TYPE),
            list(map(len, token_ids)),
        )

    probe_text = " One word,\tor\n\ntwo  's 3 4 "
    if encode([probe_text]).flatten() != encode(probe_text.split()).flatten():
        return lambda texts: encode(texts.to_pylist())
    encode_words = WordCache(encode)

    def encode_by_word(texts: pa.Array) -> pa.ListArray:
        words, word_counts = split_words(texts)
        token_ids = encode_words(words)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(lengths_to_offsets(word_counts)), token_ids.values
        )

    return encode_by_word


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.ListArray],
    end_id: int,
) -> Iterator[_Piece]:
    for batch in split_text_batches(batches):
        encoded = encode(batch["text"])
        token_ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
        )
        offsets = lengths_to_offsets(encoded.value_lengths().to_numpy() + 1).tolist()
        for doc_id, start, stop in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            yield _Piece(doc_id, stop - start, 0, token_ids[start:stop].copy())


def _unpack_pieces(sequences: pa.Table) -> Iterator[_Piece]:
    for sequence in sequences.to_pylist():
        token_ids = np.frombuffer(sequence["input_ids"], ID_TYPE)
        for piece in sequence["pieces"]:
            piece_token_ids = token_ids[piece["offset"] :][: piece["length"]]
            yield _Piece(
                piece["doc_id"], piece["doc_tokens"], piece["start"], piece_token_ids
            )


def _build_sequence_batches(
    windows: Iterable[_Window], sequence_ids: Iterable[int], pad_id: int
) -> Iterator[pa.RecordBatch]:
    def build_row(window: _Window, sequence_id: int) -> tuple:
        pieces, n_tokens = [], 0
        for piece in window.pieces:
            pieces.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
            )
            n_tokens += len(piece.ids)
        padding = np.full(
            0 if n_tokens.bit_count() == 1 else window.free, pad_id, ID_TYPE
        )
        input_ids = np.concatenate([*(piece.ids for piece in window.pieces), padding])
        return sequence_id, n_tokens, pieces, input_ids.tobytes()

    rows = map(build_row, windows, sequence_ids)
    while batch := list(islice(rows, _SEQUENCES_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch)), _SEQUENCE_SCHEMA)
