"""Small test corpora. All text is synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstrata.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS

SYLLABLES = {
    "north": "ka ru sk ol ve tt un gr".split(),
    "south": "mi lé za po ña di bo qu".split(),
    "east": "жи на ко ру ст ве ли да".split(),
}

# Output and intermediate column names used by the operators, plus one name that needs quoting.
COLLIDING_COLUMNS = """
    kept score text_hash row row_key key range run node group item place length sequence_id offset rank lane ids
    spans content label counted cohort point prediction stretch speaker a.b
""".split()

_ARROW_SCHEMA = pa.schema(
    zip(
        DOCUMENT_COLUMNS,
        (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()),
    )
)


def random_text(random: Random, n_words: int, lang: str = "north") -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    words = [
        "".join(random.choices(SYLLABLES[lang], k=random.randint(1, 4)))
        for _ in range(n_words)
    ]
    return (
        "".join(
            word + random.choices([" ", ". ", ".\n"], [30, 2, 1])[0] for word in words
        ).rstrip(".\n ")
        + "."
    )


def apply_random_edits(random: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in random.sample(range(len(words)), n_edits):
        words[index] = f"x{random.randrange(10**9)}"
    return " ".join(words)


LONG_TEXT = random_text(Random(0), 60_000)

# Null and duplicate IDs, duplicate rows, and texts that are null, empty, blank, very long or contain unusual characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One  two\nTHREE "),
    (4, "One  two\nTHREE "),
    (4, "another text under the same id"),
    (None, "a row without an id"),
    (None, None),
    (5, "one two three"),
    (
        6,
        "  ▁marks ▁▁and\x00nul   \x1c\x85 é É ΟΔΟΣ İ 🌧𝔘 <s> <|endoftext|> ^ a^b it's 2024 ",
    ),
    (7, "x" * 20_000),
    (-8, LONG_TEXT),
    (2**62, "123 456 !?"),
]


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from tuples of leading column values; the remaining columns are null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_COLUMNS, row)) for row in rows], _ARROW_SCHEMA
    )
    return spark.createDataFrame(table, SCHEMAS["documents"]).repartition(n_partitions)


def with_colliding_columns(df: DataFrame, *exclude: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in COLLIDING_COLUMNS if name not in exclude}
    )


def cells(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic row order."""
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
