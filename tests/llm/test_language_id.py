"""Tests for language identification, measured by accuracy on held-out texts."""

import zlib
from random import Random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldstrata.llm import language_id, queries
from fieldstrata.llm.corpus import stratified_sample, deterministic_uniform
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    cells,
    documents,
    sort_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import read_rows, collect_rows


@pytest.fixture(scope="module")
def lessons():
    random = Random(9)
    return [
        (n, random_text(random, 60, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 60 + ["north"] * 300)
    ] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def model(spark, lessons):
    return language_id.train(
        with_colliding_columns(
            documents(spark, [*lessons, (0, None, "none"), (0, "42", "digits")])
        )
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    predictions = collect_rows(queries.predicted_languages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in predictions
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert (
        mean(
            row["lang_pred"] == labels[row["doc_id"]]
            for row in predictions
            if row["held_out"]
        )
        >= 0.98
    )
    assert mean(row["rejected"] for row in predictions) <= 0.01


def test_classifies_short_texts_and_rejects_unknown_scripts(model):
    random = Random(10)
    assert model.languages == sorted(SYLLABLES)
    assert (
        mean(
            model.predict(random_text(random, 3, lang))[::2] == (lang, False)
            for lang in [*SYLLABLES] * 50
        )
        >= 0.98
    )
    assert model.predict("これは知らない文字です")[2]


def test_prediction_reflects_whole_text_not_just_prefix(model):
    random = Random(11)
    assert (
        model.predict(
            f"{random_text(random, 5_000, 'north')} {random_text(random, 40_000, 'south')}"
        )[0]
        == "south"
    )


def test_training_is_independent_of_row_order(spark, lessons):
    first, second = (
        language_id.train(documents(spark, rows), 90)
        for rows in (lessons, lessons[::-1])
    )
    assert np.array_equal(first.embeddings, second.embeddings) and np.array_equal(
        first.weights, second.weights
    )


def test_stratified_sample_is_bounded_and_balanced(spark):
    df = spark.range(5_000).selectExpr(
        "id", "IF(id < 10, 'rare', IF(id < 500, 'some', 'most')) AS lang"
    )
    sample_df = stratified_sample(df, F.col("lang"), deterministic_uniform("id"), 150)
    assert dict(sample_df.groupBy("lang").count().collect()) == {
        "rare": 10,
        "some": 50,
        "most": 50,
    }


def test_only_texts_without_letters_are_undetermined(odd_docs, model):
    result_df = language_id.identify_languages(odd_docs, model)
    assert cells(result_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    undetermined = cells(
        result_df.filter("lang_pred = 'und'"), "doc_id", "score", "rejected", "`a.b`"
    )
    assert undetermined == sort_rows(
        (doc_id, 0.0, True, "clash") for doc_id in (1, 2, 3, None, 2**62)
    )


def test_model_trained_without_labels_rejects_only_texts_without_letters(
    spark, no_docs
):
    model = language_id.train(no_docs)
    assert language_id.identify_languages(no_docs, model).collect() == []
    result_df = language_id.identify_languages(
        documents(spark, [(1, "word"), (2, "1")]), model
    )
    assert cells(result_df, "doc_id", "lang_pred", "rejected") == [
        (1, "und", False),
        (2, "und", True),
    ]
