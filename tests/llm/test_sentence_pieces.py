"""Tests for chunk-table SentencePiece encoding against the reference library run on whole texts."""

from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from fieldstrata.llm import queries, sentence_pieces
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    cells,
    documents,
    sort_rows,
    with_colliding_columns,
)
from tests.llm.plain import sha256


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return f"{tokenizer_dir}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def test_edge_case_token_ids_match_reference(spark, model_path, library):
    rng = Random(2)
    fragments = [" ", " ", "  ", " " * 17, "▁", "\n", "\r", ";", "the", "é", "🌧", "7"]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 + i, "".join(rng.choices(fragments, k=rng.randrange(9))))
            for i in range(600)
        ),
    ]
    result_df = sentence_pieces.encode(
        with_colliding_columns(documents(spark, rows)), model_path, round_trip=True
    )
    encoded = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert cells(result_df, "doc_id", "ids", "decoded") == sort_rows(
        (*row, library.decode(row[1])) for row in encoded
    )


def test_sample_digests_match_reference(spark, sample_dir, sample_texts, library):
    encoded = {doc_id: library.encode(text) for doc_id, text in sample_texts.items()}
    assert cells(
        queries.sentence_piece_round_trip(spark, sample_dir), "*"
    ) == sort_rows(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in encoded.items()
    )


def test_stored_ids_decode_to_original_text(spark, model_path, library):
    rows = [
        (1, library.encode(" two  spaces 🌧"), "old"),
        (2, [], "old"),
        (3, None, "old"),
    ]
    result_df = sentence_pieces.decode(
        spark.createDataFrame(rows, "n int, ids array<bigint>, decoded string"),
        model_path,
    )
    assert cells(result_df, "n", "decoded") == [(1, " two  spaces 🌧"), (2, ""), (3, "")]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_chunks_returns_empty_ids(spark, model_path, rows):
    result_df = sentence_pieces.encode(documents(spark, rows), model_path)
    assert cells(result_df, "doc_id", "ids") == [(doc_id, []) for doc_id, _ in rows]


def test_rejects_model_with_piece_spanning_words(no_docs, model_path, tmp_path):
    piece = "of▁the".encode()
    serialized_piece = bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    (tmp_path / "phrases.model").write_bytes(
        Path(model_path).read_bytes() + serialized_piece
    )
    with pytest.raises(ValueError, match="span words"):
        sentence_pieces.encode(no_docs, f"{tmp_path}/phrases.model")
