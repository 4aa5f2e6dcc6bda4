"""Column name helpers: build database-safe slugs and map duplicated questions to their base variable.

Each rule has two implementations: Python for names in a schema, and a column expression for headers stored as data.
"""

import re
import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for characters not allowed in a slug, and for valid table names.
NON_SLUG_PATTERN = "[^a-z0-9_]+"
TABLE_NAME = "[a-z_][a-z0-9_]*"

# The Angstrom sign is the highest code point that decomposes into an ASCII letter or digit.
MAX_FOLDABLE_CODE_POINT = 0x212B


def _fold_character(character: str) -> str:
    """Lowercase a character and strip its accents. A combining accent yields an empty string."""
    if character.isascii():
        return character.lower()
    decomposed = unicodedata.normalize("NFD", character)
    return "".join(
        char.lower() for char in decomposed if unicodedata.category(char) != "Mn"
    )


@cache
def _build_ascii_fold_map() -> dict[str, str]:
    """Map uppercase and accented characters to the lowercase ASCII letter they fold to, where there is one."""
    pairs = (
        (chr(code_point), _fold_character(chr(code_point)))
        for code_point in range(MAX_FOLDABLE_CODE_POINT + 1)
    )
    return {
        source: folded
        for source, folded in pairs
        if folded != source and re.fullmatch("[a-z]", folded)
    }


def slug_of_name(name: str) -> str:
    """``Date de création`` becomes ``date_de_creation``. Letters such as ``œ`` become ``_``."""
    return "_".join(
        re.split(NON_SLUG_PATTERN, "".join(map(_fold_character, name)))
    ).strip("_")


def slug(header: Column) -> Column:
    """Column expression equivalent of :func:`slug_of_name`."""
    fold_map = _build_ascii_fold_map()
    folded = F.translate(
        F.regexp_replace(header, r"\p{Mn}", ""),
        "".join(fold_map),
        "".join(fold_map.values()),
    )
    return F.btrim(F.regexp_replace(folded, NON_SLUG_PATTERN, "_"), F.lit("_"))


def base_of_name(name: str) -> str:
    """Return the text before the last underscore, or an empty string if none: ``hh_size_t5b3`` gives ``hh_size``."""
    return name.rpartition("_")[0]


def base(name: Column | str) -> Column:
    """Column expression equivalent of :func:`base_of_name`."""
    return F.regexp_extract(name, r"(?s)\A(.*)_", 1)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that it can contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape text as a SQL string literal, including ``$`` to prevent Spark's ``${...}`` variable substitution."""
    return (
        "'"
        + text.replace("\\", r"\\").replace("'", r"\'").replace("$", r"\u0024")
        + "'"
    )


def string_array_sql(values: Iterable[str]) -> str:
    """Build the SQL for a possibly empty array of string literals."""
    return f"CAST(array({', '.join(map(text_literal, values))}) AS array<string>)"


def validate_table_name(name: str) -> str:
    """Return the name if it is safe as an unquoted SQL identifier and directory name, else raise ``ValueError``."""
    if not re.fullmatch(TABLE_NAME, name):
        raise ValueError(f"table name {name!r} does not match {TABLE_NAME}")
    return name
