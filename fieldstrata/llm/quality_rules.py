"""Flag documents that fail either of two fixed quality rules or are statistical outliers for their language and source."""

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstrata.llm import robust_covariance
from fieldstrata.llm.arrays import to_bytes_array, iter_blocks
from fieldstrata.llm.corpus import limit_arrow_batch_size, select_with_text_hash
from fieldstrata.operators.sizing import lookup
from fieldstrata.sources.store import set_down

COUNT_COLUMNS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_lines", "n_distinct_words", "n_capitals", "n_digits"),
)
_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 5


def screen_documents(
    docs: DataFrame,
    min_words: int = 10,
    max_repeated_percent: int = 20,
    outlier_quantile: float = 0.9999,
    min_cohort_size: int = 30,
) -> DataFrame:
    """Compute text statistics and flag documents by the fixed rules and by robust Mahalanobis ``distance``.

    Returns the ``COUNT_COLUMNS``, ``base_failed`` (too few words, or too many words in repeated 5-grams),
    ``distance``, ``is_outlier`` (beyond the chi-square ``outlier_quantile``) and ``kept`` (neither flag is set).

    Documents are compared within cohorts of the same ``lang`` and ``source``, with null treated as a regular value.
    Within a language, sources with fewer than ``min_cohort_size`` documents are pooled. If the pool is also too
    small, its distances are null and only the rules apply.

    A null or empty text has zero counts and a null distance. Long texts are not truncated. Rows with null or
    duplicate ids are counted and scored like any other. Empty input gives empty output. Other columns are ignored.
    """
    texts = select_with_text_hash(
        docs, *(F.col(name).cast("string").alias(name) for name in ("lang", "source"))
    )
    schema = f"{texts.drop('text').schema.toDDL()}, {', '.join(f'{name} bigint' for name in COUNT_COLUMNS)}"
    text_stats = set_down(
        limit_arrow_batch_size(texts).mapInArrow(_measure_batches, schema)
    ).rows

    features = _build_quality_features()
    points = _assign_cohorts(text_stats, min_cohort_size).withColumn(
        "point", F.array(*features)
    )
    cohort_points = points.select("doc_id", "cohort", "point").dropna(subset="cohort")
    estimates = robust_covariance.estimate(cohort_points, len(features))
    scored = robust_covariance.with_mahalanobis_distances(
        points, estimates, len(features)
    )

    is_repetitive = 100 * F.col("n_repeat_words") > max_repeated_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | is_repetitive
    distance = F.sqrt("squared_distance")
    is_outlier = (
        distance
        > math.sqrt(
            robust_covariance.chi_square_quantile(outlier_quantile, len(features))
        )
    ).eqNullSafe(True)
    return scored.select(
        *("doc_id", *COUNT_COLUMNS),
        base_failed.alias("base_failed"),
        distance.alias("distance"),
        is_outlier.alias("is_outlier"),
        (~base_failed & ~is_outlier).alias("kept"),
        "text_hash",
    )


def _build_quality_features() -> list[Column]:
    """Return ratio features, each made roughly normal by a root or log and scaled by its minimum standard deviation."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return [
        F.log1p(ratio("word_chars", "n_words")) / 0.1,
        F.sqrt(ratio("n_symbols", "word_chars")) / 0.04,
        F.sqrt(ratio("n_capitals", "word_chars")) / 0.08,
        F.sqrt(ratio("n_digits", "word_chars")) / 0.14,
        F.sqrt(ratio("n_dup_lines", "n_lines")) / 0.2,
        F.sqrt(ratio("n_repeat_words", "n_words")) / 0.15,
        F.log(F.col("n_distinct_words") + 2) / F.log(F.col("n_words") + 2) / 0.04,
    ]


def _assign_cohorts(text_stats: DataFrame, min_cohort_size: int) -> DataFrame:
    """Add each row's ``cohort`` key, which is null if the row has no words or its cohort is too small after pooling."""
    source_key = F.to_json(F.array("lang", "source"))
    pool_key = F.to_json(F.array("lang"))
    keyed = text_stats.withColumn("own", F.when(F.col("n_words") > 0, source_key))
    source_sizes = (
        keyed.dropna(subset="own").groupBy("own", pool_key.alias("pool")).count()
    )
    is_large = F.col("count") >= min_cohort_size
    valid_pools = (
        source_sizes.filter(~is_large)
        .groupBy("pool")
        .agg(F.sum("count").alias("count"))
        .filter(is_large)
    )
    pooled_sources = (
        source_sizes.filter(~is_large)
        .join(valid_pools, "pool", "left_semi")
        .select("own", "pool")
    )
    cohorts = (
        source_sizes.filter(is_large)
        .select("own", F.col("own").alias("cohort"))
        .union(pooled_sources)
    )
    return lookup(keyed, set_down(cohorts).rows, "own")


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "text"):
        counts = np.array(
            list(map(_measure_text, to_bytes_array(block["text"]))), np.int64
        )
        result = block.drop_columns("text")
        for name, column in zip(COUNT_COLUMNS, counts.T):
            result = result.append_column(name, pa.array(column))
        yield result


def _measure_text(text: bytes) -> tuple[int, ...]:
    def count_chars(characters: str) -> int:
        return len(text) - len(text.translate(None, characters.encode()))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.decode()) - count_chars(string.whitespace)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        *(
            len(words),
            word_chars,
            count_chars(_SYMBOLS),
            n_dup_lines,
            _count_repeated_words(words),
        ),
        *(
            len(lines),
            len(set(words)),
            count_chars(string.ascii_uppercase),
            count_chars(string.digits),
        ),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram that occurs more than once in the text."""
    ngrams = list(zip(*(words[shift:] for shift in range(_WINDOW_WORDS))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return _WINDOW_WORDS + int(np.minimum(np.diff(starts), _WINDOW_WORDS).sum())
