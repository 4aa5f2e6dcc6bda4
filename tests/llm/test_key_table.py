"""Tests for the distinct-key lookup table and its message serialization."""

from collections import Counter
from random import Random
from uuid import uuid4

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldstrata.llm.arrays import iter_blocks, pack, unpack, words_of
from fieldstrata.llm.corpus import read_corpus
from fieldstrata.llm.key_table import KeyExtractor, translate
from tests.llm import plain
from tests.llm.corpora import cells, documents, random_text
from tests.support import get_query_plan

ARRAYS = st.one_of(
    st.lists(st.binary()).map(lambda items: pa.array(items, pa.binary())),
    st.lists(st.integers(-(2**63), 2**63 - 1)).map(
        lambda items: pa.array(items, pa.int64())
    ),
    st.lists(st.lists(st.integers(0, 2**31 - 1))).map(
        lambda items: pa.array(items, pa.list_(pa.int32()))
    ),
)


@given(ARRAYS, st.integers(0, 3))
def test_pack_unpack_round_trips_array_slices(array, start):
    assert unpack(pack(array[start:])) == array[start:]


@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85 aé")), st.integers(1, 20))
def test_blockwise_word_splitting_matches_reference(texts, block_size):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    actual = [
        words
        for block in iter_blocks([batch], "text", block_size)
        for words in words_of(block["text"]).to_pylist()
    ]
    assert actual == [
        [word.encode() for word in plain.split_words(text)] for text in texts
    ]


def test_each_key_is_evaluated_once_with_its_global_count(spark):
    random = Random(1)
    texts = [f"hot {random_text(random, 40)} hot" for _ in range(200)]
    result_df = translate(
        documents(spark, list(enumerate(texts))),
        KeyExtractor(words_of, block_bytes=2_000),
        lambda keys, counts: pa.array(
            [
                f"{k.as_py().decode()} {n} {uuid4()}".encode()
                for k, n in zip(keys, counts)
            ]
        ),
        lambda values: {"values": values},
        "values array<binary>",
        F.col("doc_id") < 150,
    )
    counts = Counter(word for text in texts[:150] for word in text.split())
    evaluations = set()
    for doc_id, values in cells(result_df, "doc_id", "values"):
        assert [value.decode().split()[:2] for value in values] == [
            [w, str(counts[w])] for w in texts[doc_id].split()
        ]
        evaluations.update(values)
    assert len(evaluations) == len({word for text in texts for word in text.split()})


def test_scans_corpus_once_without_broadcast(spark, sample_dir):
    docs_df = read_corpus(spark, sample_dir)
    result_df = translate(
        docs_df,
        KeyExtractor(words_of),
        lambda keys, _: keys,
        lambda words: {"n": words.value_lengths()},
        "n int",
    )
    result_df.collect()
    plan = get_query_plan(result_df, "simple").partition("== Initial Plan ==")[0]
    assert (
        plan.count("FileScan") == 1
        and plan.count("- Exchange") == 2
        and "Broadcast" not in plan
    )
