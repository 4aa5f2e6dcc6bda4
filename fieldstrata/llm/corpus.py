"""Corpus table schemas and DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldstrata.llm.arrays import BLOCK_BYTES

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def select_with_text_hash(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text_hash``, ``text`` (null as empty) and ``extra_cols``, to avoid name collisions."""
    doc_id = F.col("doc_id").cast("bigint")
    text_hash = F.xxhash64("text")
    return docs.select(
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size limit to ``BLOCK_BYTES`` unless already set, and return ``df`` unchanged.

    Spark's default batches are eight times larger, and both the JVM and the Python worker keep buffers of that size.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_BYTES_KEY, str(BLOCK_BYTES))
    return df


def row_key(text_hash: Column | str = "text_hash") -> Column:
    """Build the join key between a result and its document. The key is a struct, so null ids still match."""
    # Keys that differ in nullability would be cast inside the join, preventing reuse of its partitioning.
    return (
        F.struct("doc_id", text_hash)
        .cast("struct<doc_id: bigint, text_hash: bigint>")
        .alias("row_key")
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``row_key`` and a ``row`` struct holding all of its columns."""
    return docs.select(row_key(F.xxhash64("text")), F.struct("*").alias("row"))


def filter_kept_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``results``, deduplicated by id and text (keeping the smallest row)."""
    kept_df = to_keyed_rows(docs).join(
        results.filter("kept").select(row_key()), "row_key", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row"))
    return kept_df.withColumn("place", row_number).filter("place = 1").select("row.*")


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / 2.0**53


def stratified_sample(
    df: DataFrame, stratum: Column, sampling_key: Column, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows by lowest key, with an equal quota (at least one) for each of a few strata."""
    stratum_counts = df.groupBy(stratum.alias("stratum")).count().collect()
    if not stratum_counts:
        return df
    quota = max(1, max_rows // len(stratum_counts))
    # Pre-filter so that only roughly the required number of rows is shuffled.
    fractions = F.create_map(
        *(
            F.lit(item)
            for name, count in stratum_counts
            for item in (name, (1.2 * quota + 20) / count)
        )
    )
    row_number = F.row_number().over(Window.partitionBy(stratum).orderBy(sampling_key))
    ranked_df = df.filter(sampling_key < fractions[stratum]).withColumn(
        "place_in_sample", row_number
    )
    return ranked_df.filter(F.col("place_in_sample") <= quota).drop("place_in_sample")
