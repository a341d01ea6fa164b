"""Token-level chat templating with a loss mask, and decoding back to turns.

A turn is `<|im_start|>role\\ntext<|im_end|>\\n`. The two special tokens have reserved ids that the
encoder never emits for ordinary text, so content cannot open or close a turn. Literal special tokens
in content are also escaped, which keeps the decoded text safe to re-tokenize.
"""

import base64
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, cycle, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlens.llm.batches import (
    lengths_to_offsets,
    find_run_bounds,
    split_text_batches,
)
from fleetlens.llm.corpus import resolve_tokenizer_path

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Pre-tokenization pattern for the byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Detect long matches of `\s+(?!\S)`, which can overflow the stack of the encoder's regex engine.
# Unlike Python, the encoder does not treat U+001C to U+001F as whitespace.
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_WHITESPACE_PATTERN})({_WHITESPACE_PATTERN}{{4096,}})(?={_WHITESPACE_PATTERN}|\Z)"
)
_TOKENS_PER_BATCH = 1 << 20
_SECTION_TURNS = 256
_LAST_SECTION = (1 << 63) - 1

_PART_KEY_FIELDS = {"conv_id": pa.int64(), "section": pa.int64(), "part": pa.int64()}
_FORMATTED_SCHEMA = pa.schema(
    {
        **_PART_KEY_FIELDS,
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_PARSED_SCHEMA = pa.schema(
    {
        **_PART_KEY_FIELDS,
        "turns": pa.list_(_TURN_TYPE),
        "loss_text": pa.string(),
        "formatted": pa.string(),
    }
)


def escape(text: str) -> str:
    """Add a backslash between each `<` and `|` separated by zero or more backslashes."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_conversations(
    turns_df: DataFrame,
    ranks_file: str = "byte_bpe_50k.tiktoken",
    *,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
    section_turns: int = _SECTION_TURNS,
    part_tokens: int = 1 << 20,
) -> DataFrame:
    """Tokenize rows of `conv_id`, `turn`, `role` and `text` into `input_ids` and a `loss_mask`.

    The mask is true for the content of `trained_roles`, plus their end tokens with `train_on_end`.
    A conversation usually produces one row. To distribute very long ones across tasks, turns are
    partitioned by `section` (`turn div section_turns`), and each section starts a new `part` after
    the turn that reaches `part_tokens`. Sort by section and part to reconstruct the conversation.

    Rows with a null `turn` go last, in a separate section. Ties are broken by role and text, and
    duplicate rows are kept. A null role or text is treated as empty, and rows with a null `conv_id`
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    vocabulary = _broadcast_vocabulary(turns_df.sparkSession, ranks_file)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = ChatTemplate(vocabulary.value)

        def iter_parts() -> Iterator[tuple[tuple, int]]:
            rows = chain.from_iterable(
                batch.to_pylist() for batch in split_text_batches(batches)
            )
            for section_key, section in groupby(
                rows, lambda row: (row["conv_id"], row["section"])
            ):
                encoded_turns = (
                    template.encode_turn(row["role"], row["text"]) for row in section
                )
                sized_turns = ((turn, turn.size) for turn in encoded_turns)
                for part_index, part in enumerate(
                    _batch_by_size(sized_turns, part_tokens)
                ):
                    ids, mask = template.splice(part, trained_roles, train_on_end)
                    yield (*section_key, part_index, ids, mask), len(ids)

        for batch in _batch_by_size(iter_parts(), _TOKENS_PER_BATCH):
            yield pa.record_batch(list(zip(*batch)), _FORMATTED_SCHEMA)

    sectioned_df = turns_df.select(
        F.col("conv_id").cast("long"),
        turn_section_index(section_turns).alias("section"),
        "turn",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )
    sort_cols = ("conv_id", "section", "turn", "role", "text")
    sectioned_df = sectioned_df.repartition("conv_id", "section").sortWithinPartitions(
        *sort_cols
    )
    return sectioned_df.mapInArrow(
        format_partition, from_arrow_schema(_FORMATTED_SCHEMA)
    )


def turn_section_index(section_turns: int = _SECTION_TURNS) -> Column:
    return F.coalesce(F.expr(f"turn div {section_turns}"), F.lit(_LAST_SECTION))


def parse_conversations(
    formatted_df: DataFrame, ranks_file: str = "byte_bpe_50k.tiktoken"
) -> DataFrame:
    """Decode the output of `format_conversations` using only its token ids and loss masks.

    Each row has `conv_id`, `section`, `part`, the decoded `turns`, the unescaped `loss_text`
    selected by the mask, and the `formatted` text including special tokens and escapes.
    """
    vocabulary = _broadcast_vocabulary(formatted_df.sparkSession, ranks_file)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = ChatTemplate(vocabulary.value)

        def iter_parsed_rows() -> Iterator[tuple[tuple, int]]:
            for batch in batches:
                for *part_keys, ids, mask in zip(*batch.columns):
                    arrays = (
                        ids.values.to_numpy(),
                        mask.values.to_numpy(zero_copy_only=False),
                    )
                    yield (
                        *(key.as_py() for key in part_keys),
                        *template.parse(*arrays),
                    ), len(ids)

        for batch in _batch_by_size(iter_parsed_rows(), _TOKENS_PER_BATCH):
            yield pa.record_batch(list(zip(*batch)), _PARSED_SCHEMA)

    return formatted_df.select(*_FORMATTED_SCHEMA.names).mapInArrow(
        parse_partition, from_arrow_schema(_PARSED_SCHEMA)
    )


class EncodedTurn:
    """The five separately encoded segments of a turn: start, header, content, end, line break."""

    def __init__(self, role: str, segments: list[list[int]]):
        self.role, self.segments = role, segments
        self.size = sum(map(len, segments))


class ChatTemplate:
    """A byte-level BPE encoder with two special tokens appended to its vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.start_id = max(ranks.values()) + 1
        self.end_id = self.start_id + 1
        special_tokens = {TURN_START: self.start_id, TURN_END: self.end_id}
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._unsplit = tiktoken.Encoding(
            "unsplit", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._line_break = self._encode("\n")

    def encode_turn(self, role: str, text: str) -> EncodedTurn:
        escaped_role = role.replace("%", "%25").replace("\n", "%0A")
        header = self._encode(f"{escaped_role}\n")
        content = self._encode(text)
        segments = [[self.start_id], header, content, [self.end_id], self._line_break]
        return EncodedTurn(role, segments)

    def splice(
        self, turns: list[EncodedTurn], trained_roles: Sequence[str], train_on_end: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate segments into token ids, using prefix sums for offsets and the loss mask."""
        segments = [segment for turn in turns for segment in turn.segments]
        offsets = lengths_to_offsets([len(segment) for segment in segments])
        is_trained = [turn.role in trained_roles for turn in turns]
        _, _, content_pos, end_pos, newline_pos = (
            offsets[:-1].reshape(len(turns), -1)[is_trained].T
        )
        mask_deltas = np.zeros(offsets[-1], np.int8)
        mask_deltas[content_pos] += 1
        mask_deltas[newline_pos if train_on_end else end_pos] -= 1
        return (
            np.fromiter(chain.from_iterable(segments), np.int32),
            mask_deltas.cumsum() > 0,
        )

    def parse(
        self, ids: np.ndarray, mask: np.ndarray
    ) -> tuple[list[tuple[str, str]], str, str]:
        starts = np.flatnonzero(ids == self.start_id)
        ends = np.flatnonzero(ids == self.end_id)
        turns = []
        for start, end in zip(starts, ends):
            role, _, text = unescape(self._decode(ids[start + 1 : end])).partition("\n")
            turns.append((role.replace("%0A", "\n").replace("%25", "%"), text))
        is_loss_text = mask & (ids < self.start_id)
        runs = [
            ids[start:stop]
            for start, stop in zip(*find_run_bounds(is_loss_text))
            if is_loss_text[start]
        ]
        return (
            turns,
            "".join(unescape(self._decode(run)) for run in runs),
            self._decode(ids),
        )

    def _encode(self, text: str) -> list[int]:
        """Escape and encode text as ordinary ids. Long whitespace pre-tokens are encoded unsplit."""
        chunks = zip(
            cycle([self._encoding, self._unsplit]),
            _LONG_WHITESPACE_PATTERN.split(escape(text)),
        )
        return list(
            chain.from_iterable(
                encoder.encode_ordinary(chunk) for encoder, chunk in chunks
            )
        )

    def _decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode(ids.tolist(), errors="strict")


def _broadcast_vocabulary(spark: SparkSession, ranks_file: str) -> Broadcast:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(ranks_file)).read_bytes().splitlines()
    )
    return spark.sparkContext.broadcast(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def _batch_by_size(
    sized_items: Iterable[tuple[object, int]], target_size: int
) -> Iterator[list]:
    """Batch consecutive items, flushing once the total size reaches or exceeds `target_size`."""
    batch, batch_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        batch_size += size
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
