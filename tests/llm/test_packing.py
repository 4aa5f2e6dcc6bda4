"""Tests for the packing plan against exhaustive search, and for packed documents against the tokenizer output."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldstrata.llm import packing, queries
from fieldstrata.llm.packing_plan import (
    best_fit_decreasing,
    plan_packing,
    reduce_by_dominance,
)
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, cells, sort_rows, with_colliding_columns
from tests.plain import group_rows
from tests.support import collect_rows

CAPACITY = 30


@pytest.fixture(scope="module")
def tokenizer_path(tokenizer_dir):
    return f"{tokenizer_dir}/word_bpe_49k.json"


def expected_pieces(tokenizer_path: str, rows, capacity: int):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, piece in enumerate(
            np.split(ids, range(capacity, len(ids), capacity))
        ):
            yield doc_id, piece_index, piece_index * capacity, len(
                piece
            ), piece.tobytes()


def expand_bin_patterns(patterns) -> list[list[int]]:
    return [
        list(Counter(dict(contents)).elements())
        for contents, repeats, _ in patterns
        for _ in range(repeats)
    ]


def check_contiguous_sequences(
    rows: list[dict], capacity: int
) -> dict[int, list[dict]]:
    sequences = group_rows(sorted(rows, key=lambda row: row["offset"]), "sequence_id")
    for pieces in sequences.values():
        end_offsets = np.cumsum([piece["length"] for piece in pieces]).tolist()
        assert [piece["offset"] for piece in pieces] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= capacity
    return {sequence_id: pieces for (sequence_id,), pieces in sequences.items()}


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(3, CAPACITY) | st.integers(7, 14), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_patterns, counts = reduce_by_dominance(
        np.bincount(lengths, minlength=CAPACITY + 1)
    )
    bins = expand_bin_patterns(fixed_patterns)
    remaining = np.repeat(np.arange(CAPACITY + 1), counts).tolist()
    assert sorted(sum(bins, remaining)) == sorted(lengths) and all(
        sum(contents) <= CAPACITY for contents in bins
    )
    assert len(bins) + plain.optimal_bin_count(
        remaining, CAPACITY
    ) == plain.optimal_bin_count(lengths, CAPACITY)


@given(st.lists(st.integers(1, CAPACITY) | st.integers(1, 5), max_size=120))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    bins = expand_bin_patterns(
        best_fit_decreasing(np.bincount(lengths, minlength=CAPACITY + 1))
    )
    assert sorted(map(sum, bins)) == plain.best_fit_loads(lengths, CAPACITY)
    assert sorted(sum(bins, [])) == sorted(lengths)


def test_single_pair_and_triple_patterns_are_fixed_regardless_of_count():
    large_count = 10**12
    assert plan_packing(
        {99: large_count, 60: large_count, 40: large_count, 41: 1, 30: 1, 25: 1}, 100
    ) == [
        (((99, 1),), large_count, True),
        (((60, 1), (40, 1)), large_count, True),
        (((41, 1), (30, 1), (25, 1)), 1, True),
    ]


def test_edge_case_documents_are_packed_losslessly_and_assembled(
    odd_docs, tokenizer_path
):
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(odd_docs, tokenizer_path, 64, 1), 64
    )
    columns = "doc_id", "piece", "start", "length", "ids"
    assert cells(packed_df, *columns) == sort_rows(
        expected_pieces(tokenizer_path, EDGE_CASE_ROWS, 64)
    )
    assert cells(packing.assemble_sequences(packed_df), "*") == sort_rows(
        (
            sequence_id,
            b"".join(piece["ids"] for piece in pieces),
            [piece["offset"] for piece in pieces],
        )
        for sequence_id, pieces in check_contiguous_sequences(
            collect_rows(packed_df), 64
        ).items()
    )


def test_sample_packs_within_one_sequence_of_lower_bound(
    spark, sample_dir, sample_texts, tokenizer_path
):
    packed_df = queries.packed_pieces(spark, sample_dir)
    texts = sample_texts.items()
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(tokenizer_path, texts, 4096)
    ]
    assert cells(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    assert (
        len(check_contiguous_sequences(collect_rows(packed_df), 4096))
        <= math.ceil(sum(piece[3] for piece in expected) / 4096) + 1
    )


def test_duplicate_rows_are_packed_and_invalid_lengths_are_unassigned(spark):
    lengths = [(3,)] * 200 + [(4,)] * 100 + [(None,), (0,), (11,)]
    rows = collect_rows(
        packing.pack_pieces(
            with_colliding_columns(
                spark.createDataFrame(lengths, "length int"), "length"
            ),
            10,
        )
    )
    assert sort_rows(row["length"] for row in rows if row["sequence_id"] is None) == [
        0,
        11,
        None,
    ]
    assert (
        len(
            check_contiguous_sequences(
                [row for row in rows if row["sequence_id"] is not None], 10
            )
        )
        == 100
    )
    assert len(rows) == len(lengths) and {row["a.b"] for row in rows} == {"clash"}


def test_empty_input_returns_no_pieces(no_docs, tokenizer_path):
    assert (
        packing.pack_pieces(
            packing.tokenize_into_pieces(no_docs, tokenizer_path, 64, 1), 64
        ).count()
        == 0
    )


def test_rejects_tokenizer_that_encodes_whitespace(no_docs, tokenizer_dir):
    with pytest.raises(ValueError, match="white space"):
        packing.tokenize_into_pieces(
            no_docs, f"{tokenizer_dir}/byte_bpe_50k.json", 64, 1
        )
