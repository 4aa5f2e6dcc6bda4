"""Queries that run each corpus operator on its full table with production settings, given (spark, data_dir).

Tokenizer files are read from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstrata.llm import (
    chat,
    co_training,
    context_tree,
    credentials,
    exact_duplicates,
    language_id,
    near_duplicates,
    packing,
    quality_rules,
    sentence_pieces,
    word_frequencies,
)
from fieldstrata.llm.corpus import read_corpus, row_key

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY content ORDER BY n_chars DESC, doc_id NULLS LAST)
"""


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its ids and decoded text."""
    model_path = _get_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    return sentence_pieces.encode(
        read_corpus(spark, data_dir), model_path, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant as the assistant, with the spans included in the training loss."""
    return chat.render_perspectives(read_corpus(spark, data_dir, "conversations"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position and a checksum of its ids."""
    pieces = build_training_pieces(read_corpus(spark, data_dir), tokenizer_dir)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise documents with the word tokenizer and split them into pieces no longer than one sequence."""
    tokenizer_path = _get_tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    return packing.tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality based on content, page metadata and both combined."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    return co_training.classify_quality(
        docs, labels, co_training.page_metadata_features()
    ).scores.drop("label", "text_hash")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking documents with word-bigram Jaccard similarity >= 0.8."""
    config = near_duplicates.MinHashConfig(shingle_words=2, threshold=0.8)
    return near_duplicates.mark_near_duplicates(
        read_corpus(spark, data_dir), config
    ).drop("text_hash")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the strong (standalone) kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return credentials.find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in credentials.STRONG_KINDS
        ),
        F.sha2(format_spans(filter_spans(*credentials.STRONG_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and its rule and per-cohort outlier check results."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    screened = quality_rules.screen_documents(read_corpus(spark, data_dir))
    return screened.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical ignoring whitespace, and identify the one to keep in each group."""
    return exact_duplicates.mark_exact_duplicates(read_corpus(spark, data_dir)).drop(
        "text_hash"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but a held-out quarter of the documents."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", _is_held_out(4))
    model = language_id.train(docs.filter(~F.col("held_out")))
    predictions = language_id.identify_languages(
        docs.select("doc_id", "held_out", "text"), model
    )
    return predictions.drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log10 probability of each document's words under a context tree model and a unigram baseline.

    Both models are trained on all but a held-out seventh of the documents.
    """
    docs = read_corpus(spark, data_dir)
    held_out = _is_held_out(7)
    word_scores = word_frequencies.score_words(docs, ~held_out).withColumnRenamed(
        "log10_probability", "base_score"
    )
    byte_scores = context_tree.score_bytes(
        docs, ~held_out, as_words=True
    ).withColumnRenamed("log10_probability", "score")
    byte_scores = byte_scores.select(
        row_key(), "score", "bits_per_byte"
    ).dropDuplicates(["row_key"])
    joined = word_scores.withColumn("row_key", row_key()).join(byte_scores, "row_key")
    score_columns = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    return joined.select("doc_id", held_out.alias("held_out"), *score_columns)


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out(n_folds: int) -> Column:
    """Select one fold by the CRC32 of the id, so other tools can reproduce the split. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)
