"""Tests for the context-tree weighting (CTW) and unigram language models against reference implementations."""

import zlib
from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from fieldstrata.llm import queries
from fieldstrata.llm.context_tree import score_bytes
from fieldstrata.llm.word_frequencies import score_words
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, cells, documents, sort_rows, random_text
from tests.support import collect_rows


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_ctw_code_lengths_match_reference(spark, depth):
    random = Random(12)
    texts = [
        *(
            random_text(random, 25, random.choice(["north", "south"]))
            for _ in range(24)
        ),
        "",
        "a",
        "never seen 🌧\x00",
    ]
    scores_df = score_bytes(
        documents(spark, list(enumerate(texts))), F.col("doc_id") < 20, depth
    )
    expected = plain.context_tree_bits(texts[:20], texts, depth)
    assert [
        bits for _, bits in sorted(cells(scores_df, "doc_id", "bits"))
    ] == pytest.approx(expected, rel=1e-5)


def test_ctw_scores_full_text_of_each_edge_case_row(odd_docs):
    actual = cells(
        score_bytes(odd_docs, F.col("doc_id") < 6), "doc_id", "n_bytes", "bits_per_byte"
    )
    assert [row[:2] for row in actual] == sort_rows(
        (key, len((text or "").encode()) + 1) for key, text in EDGE_CASE_ROWS
    )
    bits_per_byte = {doc_id: rate for doc_id, _, rate in actual}
    assert bits_per_byte[-8] < 2 < bits_per_byte[2**62]


def test_untrained_models_give_eight_bits_per_byte_and_zero_word_score(spark):
    docs_df = documents(spark, [(1, " Two \n words "), (2, None)])
    assert cells(
        score_bytes(docs_df, F.lit(False), as_words=True), "doc_id", "bits"
    ) == [(1, 80), (2, 8)]
    assert cells(score_words(docs_df, F.lit(False)).drop("text_hash"), "*") == [
        (1, 3, 0, 0, 0),
        (2, 1, 0, 0, 0),
    ]


def test_unigram_scores_match_reference_on_edge_cases(odd_docs):
    train_texts = [
        text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None and doc_id < 5
    ]
    scores = plain.unigram_scores(train_texts, [text for _, text in EDGE_CASE_ROWS])
    expected = sort_rows(
        (doc_id, *score) for (doc_id, _), score in zip(EDGE_CASE_ROWS, scores)
    )
    actual = cells(score_words(odd_docs, F.col("doc_id") < 5).drop("text_hash"), "*")
    assert actual == [pytest.approx(row) for row in expected]


def test_scores_sample_with_both_models(spark, sample_dir, sample_texts):
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in sample_texts}
    train_texts = [
        text for doc_id, text in sample_texts.items() if not held_out[doc_id]
    ]
    expected = dict(
        zip(
            sample_texts, plain.unigram_scores(train_texts, list(sample_texts.values()))
        )
    )
    actual = collect_rows(queries.language_model_scores(spark, sample_dir))
    assert len(actual) == len(expected)
    for row in actual:
        unigram_stats = (
            row["n_tokens"],
            row["n_known"],
            row["train_tokens"],
            row["base_score"],
        )
        assert unigram_stats == pytest.approx(expected[row["doc_id"]], rel=1e-12)
        assert row["held_out"] == held_out[row["doc_id"]] and row["score"] < 0
    assert mean(row["bits_per_byte"] for row in actual if row["held_out"]) < 2.6


@pytest.mark.parametrize("score", [score_bytes, score_words])
def test_empty_input_returns_no_rows(no_docs, score):
    assert score(no_docs, F.lit(True)).collect() == []
