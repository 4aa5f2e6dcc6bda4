"""Per-stage and end-to-end tests for the corpus pipeline. The secret token used here is fake."""

from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fieldstrata.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.corpora import (
    SYLLABLES,
    cells,
    documents,
    apply_random_edits,
    sort_rows,
    random_text,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

STAGES = dict(corpus_pipeline.STAGES)

# IDs of the edge-case rows that each filtering stage retains.
RETAINED_IDS_BY_STAGE = {
    "language_id": [4, 4, 4, None, 5, 6, 7, -8],
    "exact_dedup": [3, 4, 4, None, 5, 6, 7, -8, 2**62],
    "near_dedup": [1, 2, 3, 4, 4, None, None, 6, 7, -8, 2**62],
    "secret_scan": [1, 2, 3, 4, 4, 4, None, None, 5, 6, 7, -8, 2**62],
}


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, tokenizer_dir
):
    rng = Random(18)
    clean_rows = [
        (doc_id, random_text(rng, 150, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    text_with_secret = (
        f"{random_text(rng, 80)} token = made-up-for-this-test {random_text(rng, 80)}"
    )
    dirty_rows = [
        (100, "12345 67890", "north"),
        (101, "これは知らない文字です", None),
        (102, clean_rows[0][1].replace(" ", "", 1), "north"),
        (103, apply_random_edits(rng, clean_rows[3][1], 1), "north"),
        (104, text_with_secret, None),
    ]
    documents(spark, clean_rows + dirty_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    expected_texts = {doc_id: text for doc_id, text, _ in clean_rows}
    expected_texts[104] = text_with_secret.replace(
        "token = made-up-for-this-test", "[REDACTED]"
    )
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    assert cells(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids"
    ) == sort_rows(
        (
            doc_id,
            np.array(
                [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
            ).tobytes(),
        )
        for doc_id, text in expected_texts.items()
    )


@pytest.mark.parametrize("name", RETAINED_IDS_BY_STAGE)
def test_filtering_stages_return_document_schema_and_expected_edge_case_rows(
    spark, odd_docs, name
):
    result_df = STAGES[name](spark, odd_docs, "unused")
    assert result_df.dtypes == odd_docs.select(*DOCUMENT_COLUMNS).dtypes
    assert sort_rows(row[0] for row in cells(result_df, "*")) == sort_rows(
        RETAINED_IDS_BY_STAGE[name]
    )


def test_packing_stage_packs_every_edge_case_row(spark, odd_docs):
    packed_df = STAGES["packing"](spark, odd_docs, "unused")
    assert cells(
        packed_df.filter("piece = 0 AND sequence_id IS NOT NULL"), "doc_id"
    ) == cells(odd_docs, "doc_id")


def test_n_chars_is_recomputed_for_redacted_text(spark):
    docs_df = documents(
        spark,
        [(1, "see 0123456789abcdef", None, None, 20), (2, "plain", None, None, 99)],
    )
    result_df = STAGES["secret_scan"](spark, docs_df, "unused")
    assert cells(result_df, "text", "n_chars") == [
        ("plain", 99),
        ("see [REDACTED]", 14),
    ]


def test_pipeline_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
