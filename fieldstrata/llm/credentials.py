"""Detect secrets and credential parts that are only sensitive in combination. Runs entirely in the JVM.

Three kinds of span are always reported: ``assign`` (a long value assigned to a password, token or key),
``access`` (an access key id) and ``hex`` (a long hexadecimal string). The weak kinds are common in harmless
text: a ``short_secret``, an ``opaque`` string, an ``account`` name or an ``endpoint``. They are reported only
when an interval join finds a complementary part nearby in the same scope: a secret for an identifier or
endpoint, and either of those for a secret. Blank lines and section headers end a scope.
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstrata.functions.evaluation_order import evaluate_once
from fieldstrata.llm.corpus import select_with_text_hash, to_keyed_rows, row_key
from fieldstrata.sources.store import set_down

STRONG_KINDS = ("assign", "access", "hex")
KINDS = (*STRONG_KINDS, "short_secret", "opaque", "account", "endpoint")
_SECRET_KINDS = ("assign", "hex", "short_secret", "opaque")
_SCOPE_END = "scope_end"

# Regex patterns for credential parts. Group 2 of an assignment captures its value.
_ASSIGN_OPERATOR_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGN_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)"
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = r"[0-9a-f]{16,}"
_OPAQUE_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
_MIXED_CHARS_PATTERN = r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"
_ACCOUNT_LABEL_PATTERN = (
    r"user_?(?:name|id)?|login|account_?(?:name|s?id)?|(?:client|app|key)_?id"
)
_ACCOUNT_PATTERN = (
    rf"(?i)(?:{_ACCOUNT_LABEL_PATTERN}){_ASSIGN_OPERATOR_PATTERN}[A-Za-z0-9@+_.-]{{3,}}"
)
_ENDPOINT_PATTERN = rf"""(?i)\b[a-z][a-z0-9+]{{1,15}}://[^\s"'<>]+|(?:host(?:name)?|server){_ASSIGN_OPERATOR_PATTERN}[a-z0-9-]+\.[a-z0-9.:-]+"""
_SCOPE_BREAK_PATTERN = r"\n[\x20\t\r]*(?=\n)|\n\[[^\[\]\n]{1,80}\]"

# Use a fixed-width encoding: indexing into UTF-8 scans from the start, which is quadratic for a text full of findings.
_WIDE, _WIDE_BYTES = "UTF-32", 4

_MATCHES_TYPE = "array<struct<scan: int, kind: string, gap: int, length: int>>"
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, linked: boolean>>"


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Add or replace ``spans``: each finding's ``kind``, ``start``, ``end`` and whether it is ``linked``.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then in ``KINDS`` order.
    Two parts are linked if they do not overlap and are at most ``reach`` characters apart.

    A null or empty text has no spans, and long texts are not truncated. Every row gets the spans of its own
    text, even if its id is null or duplicated. Empty input gives empty output; other columns pass through.
    """
    parts = set_down(_extract_candidate_parts(docs)).rows
    strong_parts = parts.filter(F.col("kind").isin(*STRONG_KINDS)).withColumn(
        "linked", F.lit(False)
    )
    reported = strong_parts.unionByName(
        _find_paired_parts(parts, reach).withColumn("linked", F.lit(True))
    )
    findings = (
        reported.repartition("row_key")
        .groupBy(*parts.columns)
        .agg(F.max("linked").alias("linked"))
    )

    span = F.struct("kind", "start", "end", "linked").alias("span")
    precedence = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", precedence, span)))
    spans_by_doc = findings.groupBy("row_key").agg(sorted_spans["span"].alias("spans"))
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans")
    return (
        to_keyed_rows(docs.drop("spans"))
        .join(spans_by_doc, "row_key", "left")
        .select("row.*", spans)
    )


def redact(
    docs: DataFrame, placeholder: str = "[REDACTED]", reach: int = 200
) -> DataFrame:
    """Run :func:`find_secrets` and replace each contiguous range of findings in ``text`` with one placeholder.

    Span offsets refer to the original text. Null texts and texts without findings are unchanged.
    """
    scanned = find_secrets(docs, reach).select(F.struct("*").alias("row"))
    text = F.col("row.text")
    spans = F.col("row.spans")
    # With starts and ends sorted separately, no span covers the gap between the nth end and a later (n+1)th start.
    ends = F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("bigint"))
    starts = F.array_append(spans["start"], F.lit(None))

    def replace_spans(encoded_text: Column) -> Column:
        def build_segment(end: Column, start: Column) -> Column:
            segment = F.concat(
                _decode_substring(encoded_text, end, start), F.lit(placeholder)
            )
            tail = _decode_substring(
                encoded_text, end, F.length(encoded_text) / _WIDE_BYTES
            )
            return F.when(start.isNull(), tail).when(
                (start > end) | (end == 0), segment
            )

        return F.array_join(F.zip_with(ends, starts, build_segment), "")

    # Pass the text as a lambda argument so that it is encoded once and not copied for each finding.
    redacted = F.when(
        F.size(spans) > 0, F.transform(F.array(F.encode(text, _WIDE)), replace_spans)[0]
    ).otherwise(text)
    return scanned.select(F.col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def _decode_substring(encoded_text: Column, start: Column, end: Column) -> Column:
    """Decode a substring of UTF-32 text. A byte order mark is prepended so that a leading one in the data survives."""
    byte_slice = F.substring(
        encoded_text,
        (start * _WIDE_BYTES + 1).cast("int"),
        ((end - start) * _WIDE_BYTES).cast("int"),
    )
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), _WIDE)


def _classify_assignment(match: Column) -> Column:
    length = F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
    return F.when(length >= 12, "assign").when(length >= 4, "short_secret")


def _find_matches(
    scan_id: int,
    pattern: str,
    kind: str | Callable[[Column], Column],
    prefilter: Column | bool = True,
) -> Column:
    """Return the kind, length and preceding gap of each match of a pattern. A null kind marks a failed match."""
    text = F.col("text")

    def to_match_struct(gap: Column, match: Column) -> Column:
        match_kind = F.when(match.isNotNull(), kind(match) if callable(kind) else kind)
        return F.struct(F.lit(scan_id), match_kind, F.length(gap), F.length(match))

    matches = F.zip_with(
        F.split(text, pattern),
        F.regexp_extract_all(text, F.lit(pattern), 0),
        to_match_struct,
    )
    return F.when(
        F.lit(prefilter) & text.rlike(pattern), matches.cast(_MATCHES_TYPE)
    ).otherwise(F.array().cast(_MATCHES_TYPE))


def _extract_candidate_parts(docs: DataFrame) -> DataFrame:
    """Return one row per candidate part of each distinct document, with its scope. No text is shuffled."""
    has_assign_operator = F.col("text").contains(":") | F.col("text").contains("=")
    scans = [
        (_ASSIGNMENT_PATTERN, _classify_assignment, has_assign_operator),
        (_ACCESS_KEY_PATTERN, "access"),
        (_HEX_PATTERN, "hex"),
        (
            _OPAQUE_TOKEN_PATTERN,
            lambda match: F.when(match.rlike(_MIXED_CHARS_PATTERN), "opaque"),
        ),
        (_ACCOUNT_PATTERN, "account", has_assign_operator),
        (_ENDPOINT_PATTERN, "endpoint", has_assign_operator),
    ]
    candidates = F.concat(
        *(_find_matches(scan_id, *scan) for scan_id, scan in enumerate(scans))
    )
    scope_breaks = _find_matches(
        len(scans), _SCOPE_BREAK_PATTERN, _SCOPE_END, F.size("found") > 1
    )
    matches = (
        select_with_text_hash(docs)
        .select(row_key(), "text", evaluate_once(candidates).alias("found"))
        .select(
            "row_key",
            F.posexplode(F.concat("found", scope_breaks)).alias("place", "match"),
        )
        .select("row_key", "place", "match.*")
        .distinct()
        .repartition("row_key")
    )
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("row_key", "scan").orderBy("place")
    )
    scope = F.count_if(F.col("kind") == _SCOPE_END).over(
        Window.partitionBy("row_key").orderBy("start")
    )
    with_offsets = matches.withColumn("end", end).withColumn(
        "start", F.col("end") - F.col("length")
    )
    return with_offsets.select(
        "row_key", scope.alias("scope"), "kind", "start", "end"
    ).filter(F.col("kind") != _SCOPE_END)


def _find_paired_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Return the parts that have a complementary part within ``reach`` characters. A part may appear twice.

    The range join is binned by offset, so a part is compared only with nearby parts, however many the text has.
    """

    def explode_bins(bin_offsets: range) -> DataFrame:
        bins = [
            F.floor(F.col(bound) / (reach + 1)) + offset
            for bound in ("start", "end")
            for offset in bin_offsets
        ]
        return parts.withColumn("cell", F.explode(F.array_distinct(F.array(*bins))))

    neighbors = explode_bins(range(-1, 2)).select(
        "row_key", "scope", "cell", F.struct("kind", "start", "end").alias("other")
    )
    binned_parts = explode_bins(range(1)).alias("own")
    other = F.col("other")
    gap = F.greatest(other["start"] - F.col("end"), F.col("start") - other["end"])
    is_complementary = F.col("kind").isin(*_SECRET_KINDS) != other["kind"].isin(
        *_SECRET_KINDS
    )
    same_bin = [
        F.col(f"own.{key}") == F.col(f"near.{key}")
        for key in ("row_key", "scope", "cell")
    ]
    return binned_parts.join(
        neighbors.alias("near"),
        [*same_bin, is_complementary, gap.between(0, reach)],
        "left_semi",
    ).drop("cell")
