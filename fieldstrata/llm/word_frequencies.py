"""A word unigram model with add-one (Laplace) smoothing, used as a baseline for other language models."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from fieldstrata.llm.arrays import segment_sums, words_of
from fieldstrata.llm.key_table import Columns, KeyExtractor, summarize_shards, translate

# Uppercase, so it cannot collide with a word in the lowercased text.
_END_TOKEN = "END"


def score_words(docs: DataFrame, training: Column) -> DataFrame:
    """Score each document with a unigram model fitted on the rows where ``training`` is true.

    Text is ASCII-lowercased and split into words, and one end token is appended. Returns ``n_tokens``,
    ``n_known`` (seen in training), ``train_tokens`` and ``log10_probability``. Out-of-vocabulary words share
    one extra vocabulary entry. Null text is treated as empty, and a null ``training`` value as false.
    """
    tokenizer = KeyExtractor(
        lambda texts: words_of(
            pc.binary_join_element_wise(pc.ascii_lower(texts), _END_TOKEN, " ")
        )
    )
    shard_totals = summarize_shards(
        docs, tokenizer, training, _compute_totals, "n_tokens bigint, n_distinct bigint"
    )
    n_tokens, n_distinct = (
        total or 0 for total in shard_totals.groupBy().sum().first()
    )

    def compute_scores(counts_by_token: pa.ListArray) -> Columns:
        counts = counts_by_token.values.to_numpy()
        offsets = counts_by_token.offsets.to_numpy()
        return {
            "n_tokens": np.diff(offsets).astype(np.int64),
            "n_known": segment_sums(counts > 0, offsets),
            "train_tokens": np.full(len(counts_by_token), n_tokens),
            "log10_probability": segment_sums(
                np.log10(counts + 1) - math.log10(n_tokens + n_distinct + 1), offsets
            ),
        }

    schema = (
        "n_tokens bigint, n_known bigint, train_tokens bigint, log10_probability double"
    )
    return translate(
        docs,
        tokenizer,
        lambda _, counts: pa.array(counts),
        compute_scores,
        schema,
        training,
    )


def _compute_totals(words: pa.Array, counts: np.ndarray) -> Columns:
    return {"n_tokens": pa.array([counts.sum()]), "n_distinct": pa.array([len(words)])}
