import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlens.llm.corpus import resolve_tokenizer_path
from fleetlens.llm.packing import ID_TYPE, pack_documents
from fleetlens.llm.queries import packed_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    make_dirty_df,
)


def encode_texts(
    texts: list[str | None], tokenizer_name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_round_trips_every_document(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|>a <| \u0301",
        *(generate_text(n, n) for n in range(60)),
    ]
    sequences = pack_documents(
        make_documents_df(spark, texts),
        tokenizer,
        length=96,
        open_windows=4,
        max_padding=2,
        pad_id=7,
    ).collect()
    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.input_ids, ID_TYPE).tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            offset += piece.length
            pieces_by_doc[piece.doc_id][piece.start] = token_ids[piece.offset : offset]
        assert offset == sequence.n_tokens
        assert token_ids[offset:] == [7] * (
            0 if offset.bit_count() == 1 else 96 - offset
        )
    reassembled = [
        sum((ids for _, ids in sorted(pieces_by_doc[n].items())), [])
        for n in range(len(texts))
    ]
    assert reassembled == encode_texts(texts, tokenizer)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens < 94 for sequence in sequences) <= 1


def test_packing_uses_best_fit_and_closes_fullest_window(spark):
    texts = ["a " * (n_tokens - 1) for n_tokens in (6, 7, 3, 5, 8)]
    packed_df = pack_documents(
        make_documents_df(spark, texts).coalesce(1),
        length=10,
        open_windows=2,
        max_padding=0,
    )
    assert [
        [(piece.doc_id, piece.length) for piece in sequence.pieces]
        for sequence in packed_df.orderBy("sequence_id").collect()
    ] == [[(1, 7), (2, 3)], [(0, 6), (4, 4)], [(3, 5), (4, 4)]]


def test_sample_packing_preserves_all_tokens_with_little_padding(spark, sample_source):
    rows = read_sample_rows(sample_source, "documents")
    tokens_by_doc = dict(
        zip(
            (row["doc_id"] for row in rows), encode_texts([row["text"] for row in rows])
        )
    )
    pieces = packed_pieces(spark, sample_source).orderBy("doc_id", "start").collect()
    doc_offsets = defaultdict(int)
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        expected_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start : doc_offsets[piece.doc_id]], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids)
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert sum(doc_offsets.values()) > 0.99 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_handles_dirty_and_empty_input(spark):
    [sequence] = pack_documents(
        make_dirty_df(make_documents_df(spark, [None, "a b"]))
    ).collect()
    assert sorted(piece.doc_id for piece in sequence.pieces) == [0, 0, 1, 1]
    assert len(sequence.input_ids) == 8 * ID_TYPE.itemsize
    assert pack_documents(make_documents_df(spark, [])).count() == 0
