"""Test helpers for building small input tables and comparing results."""

import io
import json
import math
from contextlib import redirect_stdout
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from fieldstrata.operators.forest import Forest
from fieldstrata.sources import tables

# Columns that the sample forms add to the declared schema, in export order.
FORM_COLUMNS = """
    location_w4k2 age_q7d1 livelihood_m2x8 hh_size_t5b3 spend_z9c4 education_x1k5 water_source_h1v7
    has_phone_r8j5 children_y3p6 savings_u0g9 clinic_km_s2e4 spend_a6t2 age_c4m8 education_f6n0
    livelihood_b7r3 hh_size_d9w1 water_source_e8z0 children_j5a9 has_phone_g3u7 clinic_km_n4q6
    savings_k7h2 livelihood_p0f4 age_v2s5 spend_l8y3 livelihood_old age_old assets_i6o1 occupation_o9l7
    segment_note_d4 notebook_e5 consent remarks
""".split()
INPUT_SCHEMAS = dict(tables.SCHEMAS)
INPUT_SCHEMAS["submissions"] += "".join(f", {name} string" for name in FORM_COLUMNS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_RECODE_TYPE = pa.struct({"old_code": pa.string(), "new_code": pa.string()})
_OPTION_TYPE = pa.struct(
    {
        "src_question": pa.string(),
        "constant": pa.string(),
        "formula": pa.string(),
        "recodes": pa.list_(_RECODE_TYPE),
    }
)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow input table from dicts. Columns missing from a row are null."""
    flat_ddl, _, nested_ddl = INPUT_SCHEMAS[name].partition("config struct")
    columns = (column.split() for column in flat_ddl.split(",") if column.strip())
    fields = {column: _ARROW_TYPES[dtype] for column, dtype in columns} | (
        {"config": _OPTION_TYPE} if nested_ddl else {}
    )
    assert all(row.keys() <= fields.keys() for row in rows)
    return pa.Table.from_pylist(rows, pa.schema(fields))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def write_tables(data_dir, **rows_by_table: list[dict]) -> str:
    """Write all input tables to a directory as Parquet. Unspecified tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def add_sequential_ids(column: str, rows: list[dict]) -> list[dict]:
    return [{column: row_id, **row} for row_id, row in enumerate(rows, start=1)]


def change(seq: int, submission_id, modified_at: str | None, **cells) -> dict:
    """Build a change log row, by default an upsert for form 1."""
    envelope = {
        "seq": seq,
        "form_id": 1,
        "received_at": datetime(2024, 1, 1),
        "is_deleted": False,
    }
    submission_key = None if submission_id is None else str(submission_id)
    return (
        envelope
        | {"id_du_formulaire": submission_key, "date_de_modification": modified_at}
        | cells
    )


def delivery(rows: list[dict]) -> pa.Table:
    """Build a submissions batch with only the answer columns present in the rows, in first-seen order."""
    base_schema = make_arrow_table("submissions", []).drop_columns(FORM_COLUMNS).schema
    answer_columns = dict.fromkeys(
        name for row in rows for name in row if name not in base_schema.names
    )
    return pa.Table.from_pylist(
        rows,
        pa.schema([*base_schema, *((name, pa.string()) for name in answer_columns)]),
    )


def questions(form_id: int, *field_names: str) -> list[dict]:
    """Build form definition rows with one text field per name."""
    return [
        {
            "form_id": form_id,
            "form_version": "1",
            "field_type": "text",
            "field_name": name,
        }
        for name in field_names
    ]


def sheet(columns: str, *rows: tuple) -> list[dict]:
    """Build config rows for form 1 with sequential row IDs. Each tuple may omit trailing columns."""
    return add_sequential_ids(
        "row_id", [{"form_id": 1} | dict(zip(columns.split(), row)) for row in rows]
    )


def make_model_file_row(
    file_id: int,
    file_name: str,
    model,
    form_id: int = 1,
    version: str = "v1",
    day: int = 1,
) -> dict:
    return {
        "file_id": file_id,
        "form_id": form_id,
        "version_name": version,
        "created_at": datetime(2024, 1, day),
        "file_name": file_name,
        "body": json.dumps(model) if isinstance(model, dict) else model,
    }


def make_forest(spark: SparkSession, *models: dict) -> Forest:
    """Build a forest with one unstratified tree per form, numbering the forms from 1."""
    files = [
        make_model_file_row(form_id, "cart.json", model, form_id)
        for form_id, model in enumerate(models, start=1)
    ]
    return Forest.of_dataset(table(spark, "dataset_files", files))


def make_right_skewed_tree(depth: int, variable: str = "age") -> dict:
    """Build a right-skewed tree in which a value of n branches left to a leaf at the depth-n split."""
    nodes = [{"id": 2 ** (depth + 1) - 1, "var": "<leaf>", "counts": [57, 43]}]
    for level in range(depth):
        node_id = 2 ** (level + 1) - 1
        nodes.append(
            {
                "id": node_id,
                "var": variable,
                "ncat": -1,
                "index": level + 1,
                "counts": [1, 1],
            }
        )
        nodes.append({"id": 2 * node_id, "var": "<leaf>", "counts": [44, 56]})
    return {"ylevels": ["a", "b"], "xlevels": {}, "csplit": [], "nodes": nodes}


def parametrize_queries(*queries: str):
    """Parametrize a test over the named built-in queries. The ``found`` fixture provides each query's rows."""
    return pytest.mark.parametrize("query", queries)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""

    def sort_key(row: dict) -> tuple:
        cells = [row[name] for name in sorted(row)]
        exact_keys = [repr(cell) for cell in cells if not isinstance(cell, float)]
        return exact_keys, [
            f"{cell + 0.0:.8g}" for cell in cells if isinstance(cell, float)
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert left.keys() == right.keys()
        assert all(
            values_match(left[name], right[name]) for name in left
        ), f"found {left}, expected {right}"
    assert len(actual) == len(expected)
