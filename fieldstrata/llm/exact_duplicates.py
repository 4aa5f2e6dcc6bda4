"""Find exact duplicates by sorting the content, so hash collisions cannot affect results. Runs entirely in the JVM.

Sampled range bounds split the normalised texts into partitions of roughly equal size. Each range is sorted,
spilling to disk if needed, and every text is compared in full with the previous one. The texts are shuffled once.

Range keys are salted with a hash of the id, so a bound can fall inside a large duplicate group and spread it over
many ranges. The first rows of the runs that touch a bound are compared afterwards to merge the group again.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstrata.llm.corpus import select_with_text_hash, deterministic_uniform
from fieldstrata.operators.sizing import tasks_for
from fieldstrata.sources.store import set_down

MAX_RANGES = 2**15
_SAMPLES_PER_RANGE = 32

# A range key has a fixed width: a content prefix, a hash of the full content, and a hash of the id.
_LEADING_BYTES = 16
_CONTENT_BYTES = 24
_KEY_BYTES = 32


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def mark_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    n_ranges: int | None = None,
) -> DataFrame:
    """Group documents with equal normalised text and choose one to keep from each group.

    Returns ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text) for every row. The
    longest original text is kept, with ties broken by smallest id. ``n_ranges`` scales with the input size by
    default and does not affect the result.

    A null text is treated as empty, and long texts are not truncated. Null ids sort last in ties. Duplicate rows all
    count towards the group size and only one is kept. Empty input gives empty output; other columns are ignored.
    """
    texts = select_with_text_hash(docs)
    range_bounds = _sample_range_bounds(
        texts, normalize, min(n_ranges or 4 * tasks_for(docs), MAX_RANGES)
    )
    runs = set_down(
        _compute_run_stats(
            _assign_ranges(_with_sort_keys(texts, normalize), range_bounds),
            len(range_bounds) + 1,
        )
    ).rows

    # Each range has at most one boundary run at either end, which limits the broadcast size.
    content_window = Window.partitionBy("edge_content")
    merged_runs = runs.filter(F.col("edge_content").isNotNull()).select(
        "range",
        "run",
        F.min("best").over(content_window).alias("best_of_all"),
        F.sum("size").over(content_window).alias("size_of_all"),
    )
    best = F.coalesce("best_of_all", "best")
    return runs.join(F.broadcast(merged_runs), ["range", "run"], "left").select(
        "doc_id",
        best["doc_id"].alias("keep_id"),
        F.coalesce("size_of_all", "size").alias("group_size"),
        (F.col("is_first") & (best["range"] == F.col("range"))).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def _with_sort_keys(
    texts: DataFrame, normalize: Callable[[Column], Column]
) -> DataFrame:
    def hash_bytes(*columns: str) -> Column:
        return F.unhex(F.lpad(F.hex(F.xxhash64(*columns)), 16, "0"))

    content = F.coalesce(normalize(F.col("text")), F.lit("")).alias("content")
    prefix = F.rpad(F.col("content").cast("binary"), _LEADING_BYTES, F.lit(b"\x00"))
    normalized = texts.select(
        "doc_id", "text_hash", (-F.length("text")).alias("shortness"), content
    )
    return normalized.withColumn(
        "key",
        F.concat(prefix, hash_bytes("content"), hash_bytes("doc_id", "text_hash")),
    )


def _sample_range_bounds(
    texts: DataFrame, normalize: Callable[[Column], Column], n_ranges: int
) -> list[bytes]:
    """Return fewer than ``n_ranges`` evenly spaced keys from a sample whose size does not depend on the corpus."""
    sample_fraction = _SAMPLES_PER_RANGE * n_ranges / max(texts.count(), 1)
    sample = _with_sort_keys(
        texts.filter(deterministic_uniform("text_hash", "doc_id") < sample_fraction),
        normalize,
    )
    keys = sample.agg(F.sort_array(F.collect_set("key")).alias("keys"))
    stride = F.ceil(F.size("keys") / n_ranges)
    return keys.select(
        F.filter("keys", lambda _, i: (i > 0) & (i % stride == 0))
    ).first()[0]


def _assign_ranges(df: DataFrame, range_bounds: list[bytes]) -> DataFrame:
    """Assign each row's ``range`` by binary search, and flag content that may also occur in an adjacent range."""
    depth = len(range_bounds).bit_length()
    padded_bounds = b"".join([bytes(_KEY_BYTES), *range_bounds]).ljust(
        (2**depth + 1) * _KEY_BYTES, b"\xff"
    )

    def lower_bound(range_id: Column, width: int = _KEY_BYTES) -> Column:
        return F.substring(F.lit(padded_bounds), range_id * _KEY_BYTES + 1, width)

    def advance_search(range_id: Column, step: Column) -> Column:
        return F.when(
            lower_bound(range_id + step) <= F.col("key"), range_id + step
        ).otherwise(range_id)

    steps = F.lit([2**power for power in reversed(range(depth))]).cast("array<int>")
    bound_prefixes = [
        lower_bound(F.col("range") + offset, _CONTENT_BYTES) for offset in (0, 1)
    ]
    with_range = df.withColumn("range", F.aggregate(steps, F.lit(0), advance_search))
    return with_range.withColumn(
        "at_edge", F.substring("key", 1, _CONTENT_BYTES).isin(*bound_prefixes)
    ).drop("key")


def _compute_run_stats(df: DataFrame, n_ranges: int) -> DataFrame:
    """Sort each range and annotate every row with the size and top-ranked row of its run of equal texts."""
    rank_key = F.struct(
        "shortness",
        F.col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        "text_hash",
        "range",
    )
    content_window = Window.partitionBy("range").orderBy("content", "merit")
    with_previous = (
        df.repartitionById(n_ranges, "range")
        .withColumn("merit", rank_key)
        .withColumns(
            {
                "place": F.row_number().over(content_window),
                "neighbour": F.lag("content").over(content_window),
            }
        )
    )
    is_first = ~F.col("content").eqNullSafe(F.col("neighbour"))
    projected = with_previous.select(
        *("doc_id", "text_hash", "range", "place", "merit"),
        is_first.alias("is_first"),
        F.when(is_first & F.col("at_edge"), F.col("content")).alias("edge_content"),
        F.sha2("content", 256).alias("text_sha256"),
    )
    cumulative_window = Window.partitionBy("range").orderBy("place")
    run_window = Window.partitionBy("range", "run")
    with_run_id = projected.withColumn(
        "run", F.count_if("is_first").over(cumulative_window)
    )
    run_stats = {
        "best": F.min("merit").over(run_window),
        "size": F.count("*").over(run_window),
    }
    return with_run_id.withColumns(run_stats).drop("place", "merit")
