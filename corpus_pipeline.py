"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
the columns of the documents table. Every stage drops extra columns regardless of their names, processes texts of
any length without truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstrata.llm import (
    credentials,
    exact_duplicates,
    language_id,
    near_duplicates,
    packing,
)
from fieldstrata.llm.corpus import DOCUMENT_COLUMNS, filter_kept_documents, read_corpus
from fieldstrata.llm.queries import SEQUENCE_TOKENS, build_training_pieces
from fieldstrata.sources.store import set_down


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on the documents' own labels and drop those it cannot classify confidently.

    Null texts and texts without letters are dropped. A null ``lang`` gets the prediction; duplicate rows are kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    accepted = language_id.identify_languages(docs, language_id.train(docs)).filter(
        ~F.col("rejected")
    )
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id (nulls last).

    Null and blank texts count as duplicates of each other. Identical rows are also deduplicated.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_kept_documents(docs, exact_duplicates.mark_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id (nulls last) in each connected component of near-duplicate documents.

    Documents are near duplicates if they share 80 percent of their five-word shingles. Texts without words
    match nothing and are kept. Identical rows are deduplicated.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    minhash_config = near_duplicates.MinHashConfig(shingle_words=5, threshold=0.8)
    return filter_kept_documents(
        docs, near_duplicates.mark_near_duplicates(docs, minhash_config)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their associated credential parts, and update ``n_chars`` for modified texts.

    No rows are dropped. Rows without findings, including those with null text, are unchanged.
    """
    redacted = credentials.redact(docs.select(*DOCUMENT_COLUMNS))
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence.

    Every row is packed regardless of its id. A null or empty text yields only the end-of-document token.
    """
    chunks = build_training_pieces(docs)
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared checkpoint directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = set_down(stage(spark, docs, sf_dir)).rows
    return docs
