"""Strict parsing of ids, numbers and timestamps from raw text, and normalization of missing answers to null.

Text must match in full, without trimming. Spark's casts are more lenient (they accept ``' 7'``, ``'1e3'``
or ``'2024-1-1'``), so each cast here is guarded by a regex. Text that does not match yields null.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType, StringType

from fieldstrata.functions.names import quoted

ID = r"[0-9]{1,18}"
NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
INTEGER_PATTERN = r"-?[0-9]+(?:\.0+)?"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike a ``$`` anchor, this rejects a trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def as_id(text: Column) -> Column:
    return F.when(matches_fully(text, ID), text.try_cast("bigint"))


def as_number(text: Column) -> Column:
    return F.when(matches_fully(text, NUMBER_PATTERN), text.try_cast("double"))


def as_time(text: Column) -> Column:
    return F.when(
        matches_fully(text, TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the session and system time zones."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def non_blank(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty or contains only spaces."""
    return F.when(F.trim(text) != "", text)


def get_answer_column(table: DataFrame, variable: str) -> Column:
    """Return a column of ``table`` in its original type, with NaN and blank strings converted to null."""
    data_type = table.schema[variable].dataType
    value = F.col(quoted(variable))
    if isinstance(data_type, FractionalType):
        return F.nanvl(value, F.lit(None).cast(data_type))
    return non_blank(value) if isinstance(data_type, StringType) else value


def is_numeric(table: DataFrame, variable: str) -> bool:
    return isinstance(table.schema[variable].dataType, NumericType)


def number_of(table: DataFrame, variable: str) -> Column:
    """Return an answer as a double, whether it is stored as a number or a string."""
    if is_numeric(table, variable):
        return get_answer_column(table, variable).cast("double")
    return as_number(F.col(quoted(variable)).cast("string"))


def level_of(table: DataFrame, variable: str) -> Column:
    """Return an answer as its exact string value. Booleans become ``true`` and ``false``."""
    return get_answer_column(table, variable).cast("string")


def parse_selected_codes(text: Column) -> Column:
    """Split a space-separated multiple-choice answer into its distinct codes."""
    return F.array_distinct(F.array_remove(F.split(text, " "), ""))
