"""Column expressions for parsing CSV stored in a string column.

Spark's CSV reader applies one schema to all files and cannot number records, whereas every export has
its own header. The patterns use possessive quantifiers, so matching runs in linear time and constant stack space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_PATTERN = r'"[^"]*+"?+'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|{_QUOTED_PATTERN}|\r(?!\n))++'
_CELL_PATTERN = rf'((?:[^",]++|{_QUOTED_PATTERN})*+),'


def strip_byte_order_mark(text: Column | str) -> Column:
    return F.regexp_replace(text, "\\A\ufeff", "")


def first_record(text: Column) -> Column:
    """Return the first CSV record, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD_PATTERN))


def split_records(text: Column | str) -> Column:
    """Split CSV text into records without line terminators, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def split_blocks(text: Column, block_size: int) -> Column:
    """Split CSV text at record boundaries into blocks of ``block_size`` records. The last block may be shorter."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?:{_RECORD_PATTERN}(?:\r?\n)*+){{1,{block_size}}}+"), 0
    )


def split_cells(record: Column, empty: str | None = None) -> Column:
    """Split a record into unquoted cells. Empty cells, quoted or not, are replaced with ``empty``."""

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        is_empty = cell.isin("", '""')
        return (
            F.when(is_empty, F.lit(empty))
            .when(cell.startswith('"'), unescaped)
            .otherwise(cell)
        )

    quote_aware_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CELL_PATTERN), 1
    )
    return F.transform(
        F.when(record.contains('"'), quote_aware_cells).otherwise(F.split(record, ",")),
        unquote,
    )
