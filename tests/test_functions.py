"""Tests for scalar functions. The malformed values are synthetic."""

import unicodedata
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldstrata.functions import csv_text, names, node_ids, values
from tests import plain


def apply(spark, column_fn, inputs: list) -> list:
    df = spark.createDataFrame(pa.table({"value": inputs}))
    return (
        df.select(column_fn(F.col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


@pytest.mark.parametrize(
    ("read", "good", "bad"),
    [
        (
            values.as_id,
            {"007": 7, "9" * 18: 10**18 - 1},
            ["", " 7", "7\n", "-7", "+7", "7.0", "9" * 19, "٣"],
        ),
        (
            values.as_number,
            {"-01.50": -1.5, "4": 4.0},
            ["1,5", "1e3", ".5", "5.", "NaN", "Infinity", "4 ", "4d"],
        ),
        (
            values.as_time,
            {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)},
            [
                "2023-02-29 10:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01 10:00:60",
                "2024-01-01T10:00:00",
            ]
            + [
                "2024-01-01",
                "2024-01-01 10:00:00.5",
                "0000-01-01 00:00:00",
                "2024-1-1 10:00:00",
            ],
        ),
    ],
)
def test_parsers_return_null_unless_entire_string_is_valid(spark, read, good, bad):
    assert apply(spark, read, [*good, *bad, None]) == [
        *good.values(),
        *[None] * (len(bad) + 1),
    ]


def test_only_spaces_count_as_blank(spark):
    assert apply(spark, values.non_blank, ["", "  ", " a ", "\t", "\u00a0"]) == [
        None,
        None,
        " a ",
        "\t",
        "\u00a0",
    ]


@pytest.mark.parametrize(
    ("header", "expected"),
    [
        ("Date de création", "date_de_creation"),
        ("Cœur", "c_ur"),
        ("a _b", "a__b"),
        ("%", ""),
        ("_İ_", "i"),
    ],
)
def test_slug_examples(header, expected):
    assert names.slug_of_name(header) == expected


@given(st.text())
@settings(database=None, deadline=None)
def test_slug_matches_reference_and_is_idempotent(header):
    slug = names.slug_of_name(header)
    assert slug == plain.slug(header)
    assert names.slug_of_name(slug) == slug


def test_slug_expression_matches_reference_on_stable_unicode_characters(spark):
    def has_stable_category(character: str) -> bool:
        return (
            unicodedata.ucd_3_2_0.category(character)
            == unicodedata.category(character)
            not in ("Cs", "Cn")
        )

    characters = list(filter(has_stable_category, map(chr, range(0x10000))))
    headers = [
        "x".join(characters[start : start + 50])
        for start in range(0, len(characters), 50)
    ]
    assert apply(spark, names.slug, headers) == [
        plain.slug(header) for header in headers
    ]


def test_base_name_is_prefix_before_last_underscore(spark):
    cases = {
        "hh_size_t5b3": "hh_size",
        "age": "",
        "_x": "",
        "a_": "a",
        "a\nb_c\n": "a\nb",
    }
    assert (
        apply(spark, names.base, list(cases))
        == [names.base_of_name(name) for name in cases]
        == [*cases.values()]
    )


def test_string_literals_round_trip_through_sql_escaping(spark):
    strings = ["l'été", "back\\slash", "${spark.master}", "two\nlines", '"', "{}"]
    assert (
        spark.range(1).selectExpr(names.string_array_sql(strings)).first()[0] == strings
    )


@pytest.mark.parametrize(
    "name", ["Submissions", "1st", "a-b", "a; DROP TABLE b", "name\n", ""]
)
def test_rejects_unsafe_table_names(name):
    with pytest.raises(ValueError, match="table name"):
        names.validate_table_name(name)


def test_csv_splitting_handles_long_cells_without_stack_overflow(spark):
    cell = '"",\n' * 100_000
    record = f'a,"{cell}",'
    assert apply(spark, csv_text.split_records, [f"{record}\r\n\r\nb"]) == [
        [record, "b"]
    ]
    assert apply(spark, csv_text.split_cells, [record]) == [
        ["a", cell.replace('""', '"'), None]
    ]


def test_derives_path_and_parent_from_node_id(spark):
    max_node_id = 2**31 - 1
    assert apply(spark, node_ids.path_to, [1, 5, max_node_id]) == [
        [1],
        [1, 2, 5],
        plain.path_to(max_node_id),
    ]
    assert apply(spark, node_ids.parent_of, [1, 5]) == [None, 2]
