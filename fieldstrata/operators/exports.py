"""Parse, clean and upsert raw CSV exports, stored one file per row in ``body``, each with its own header.

Files are split into blocks of records and repartitioned by block, so that one very large export is
parsed by many tasks. Values that depend only on the header are computed once per block. All other
input columns are passed through.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstrata.functions import csv_text
from fieldstrata.functions.evaluation_order import evaluate_once
from fieldstrata.functions.names import base, quoted, slug, string_array_sql
from fieldstrata.operators import cleaning
from fieldstrata.operators.changes import SUBMISSION_KEY
from fieldstrata.operators.keyed import delete_by_keys
from fieldstrata.operators.sizing import collect_distinct_names, lookup, tasks_for
from fieldstrata.sources.tables import STANDARD_COLUMNS

RECORDS_PER_BLOCK = 256

FIXED_COLUMNS = (*STANDARD_COLUMNS, *cleaning.CANONICAL_COLUMNS)
STACK_KEY_COLUMNS = (
    "file_id",
    "record_no",
    "form_id",
    "fetched_at",
    "supplied_columns",
)


def _header_line() -> Column:
    return csv_text.first_record(csv_text.strip_byte_order_mark("body")).alias(
        "header_line"
    )


def _parse_header() -> Column:
    return csv_text.split_cells(F.col("header_line"), empty="")


def _has_duplicates_sql(array_sql: str) -> str:
    return f"size(array_distinct({array_sql})) < size({array_sql})"


def _explode_blocks(files: DataFrame) -> DataFrame:
    """Return one row per ``block`` of lines, with its file's ``header``. An empty file yields one row of nulls."""
    blocks = csv_text.split_blocks(
        csv_text.strip_byte_order_mark("body"), RECORDS_PER_BLOCK
    )
    exploded = files.select("*", _header_line()).select(
        "*", F.posexplode_outer(blocks).alias("block_no", "block")
    )
    repartitioned = exploded.drop("body").repartition(
        tasks_for(files), "file_id", "block_no"
    )
    return repartitioned.withColumn("header", _parse_header()).drop("header_line")


def _explode_lines(blocks: DataFrame) -> DataFrame:
    """Return one row per line with its ``cells``. ``record_no`` 0 is the header, or a placeholder if there is none."""
    return (
        blocks.select(
            "*",
            F.posexplode_outer(csv_text.split_records("block")).alias(
                "place", "record"
            ),
        )
        .withColumn(
            "record_no", F.expr(f"coalesce(block_no * {RECORDS_PER_BLOCK} + place, 0)")
        )
        .withColumn("cells", evaluate_once(csv_text.split_cells(F.col("record"))))
        .selectExpr(
            "* EXCEPT (block_no, block, place)",
            "size(cells) != size(header) AS is_ragged",
        )
    )


def records(files: DataFrame) -> DataFrame:
    """Parse files into data records with a 1-based ``record_no``, raw text, ``header``, ``cells`` and ``is_ragged``."""
    return _explode_lines(_explode_blocks(files)).filter("record_no > 0")


def explode_non_null_cells(parsed_records: DataFrame) -> DataFrame:
    """Explode the output of :func:`records` into one row per non-null cell, skipping ragged records."""
    return (
        parsed_records.filter("NOT is_ragged")
        .selectExpr(
            "file_id",
            "record_no",
            "form_id",
            "header",
            "posexplode(cells) AS (place, cell)",
        )
        .filter("cell IS NOT NULL")
        .selectExpr(
            "file_id",
            "record_no",
            "place + 1 AS column_no",
            "form_id",
            "header[place] header",
            "cell",
        )
    )


def _get_distinct_headers(files: DataFrame) -> DataFrame:
    """Return the distinct headers with their ``slugs`` and file counts."""
    header_counts = files.groupBy(_header_line()).agg(F.count("*").alias("n_files"))
    return header_counts.select("n_files", _parse_header().alias("header")).withColumn(
        "slugs", F.transform("header", slug)
    )


def summarize_header_slugs(files: DataFrame) -> DataFrame:
    """Return each distinct column header with its slug, file count and number of files where the slug collides."""
    columns_sql = """array_distinct(transform(header, (name, place) -> struct(
        name AS header,
        slugs[place] AS slug,
        size(array_remove(slugs, slugs[place])) < size(slugs) - 1 AS clashes)))"""
    return (
        _get_distinct_headers(files)
        .selectExpr("n_files", f"inline({columns_sql})")
        .groupBy("header", "slug")
        .agg(
            F.sum("n_files").alias("n_files"),
            F.expr("sum(IF(clashes, n_files, 0)) AS n_clashes"),
        )
    )


def slug_to_column_name(column_slug: str, reserved_names: Collection[str]) -> str:
    """Append ``_`` to a slug that is a reserved column name. No slug ends in ``_``, so this cannot collide."""
    return f"{column_slug}_" if column_slug in reserved_names else column_slug


def stack_exports(files: DataFrame) -> DataFrame:
    """Union all records by slug into one table of strings, with null where a file lacks a column.

    Ragged records and files with an empty or duplicate slug are dropped. ``supplied_columns`` lists the
    slugs present in each record's source file.
    """
    is_valid_header = (
        f"NOT array_contains(slugs, '') AND NOT {_has_duplicates_sql('slugs')}"
    )
    valid_slugs = _get_distinct_headers(files).selectExpr(
        f"explode(IF({is_valid_header}, slugs, NULL))"
    )
    names = collect_distinct_names(valid_slugs)
    indexes = F.transform(
        _string_array_literal(names),
        lambda name: F.array_position("slugs", name).cast("int") - 1,
    )
    blocks = (
        _explode_blocks(files)
        .withColumn("slugs", evaluate_once(F.transform("header", slug)))
        .filter(is_valid_header)
        .withColumn("places", indexes)
    )
    cells = (
        f"get(cells, places[{i}]) {quoted(slug_to_column_name(name, STACK_KEY_COLUMNS))}"
        for i, name in enumerate(names)
    )
    lines = _explode_lines(blocks).filter("record_no > 0 AND NOT is_ragged")
    return lines.withColumnRenamed("slugs", "supplied_columns").selectExpr(
        *STACK_KEY_COLUMNS, *cells
    )


def compute_column_coverage(stacked: DataFrame) -> DataFrame:
    """Return supplied and non-null counts and the fetch time range per form and column of :func:`stack_exports`."""
    columns = [name for name in stacked.columns if name not in STACK_KEY_COLUMNS]
    slugs = _string_array_literal([name.rstrip("_") for name in columns])
    counts = F.expr(
        f"CAST(array({', '.join(f'count({quoted(name)})' for name in columns)}) AS array<bigint>)"
    )
    stats_by_schema = stacked.groupBy(
        "form_id", F.sort_array("supplied_columns").alias("supplied_columns")
    ).agg(
        F.count("*").alias("n"),
        F.map_from_arrays(slugs, counts).alias("filled"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )
    return (
        stats_by_schema.withColumn(
            "n_records", F.sum("n").over(Window.partitionBy("form_id"))
        )
        .withColumn("column_name", F.explode("supplied_columns"))
        .groupBy("form_id", "column_name", "n_records")
        .agg(
            F.sum("n").alias("n_supplied"),
            F.expr("sum(filled[column_name]) AS n_filled"),
            F.min("first_at").alias("first_fetched_at"),
            F.max("last_at").alias("last_fetched_at"),
        )
    )


def _with_cleaning_rules(blocks: DataFrame, form_fields: DataFrame) -> DataFrame:
    """Add the cleaned columns' ``slugs``, their input column indexes (``sources``) and any ``file_problem``."""
    merge_targets = F.transform(
        F.transform("header", lambda name: base(name)),
        lambda variable: F.when(F.array_contains("expected", variable), variable),
    )
    names_sql = f"""filter(
        array_distinct(zip_with(merges_into, header, (variable, name) -> coalesce(variable, name))),
        name -> NOT contains(name, '{cleaning.NOTE_MARKER}'))"""
    sources_sql = """transform(names, name -> IF(
        array_contains(merges_into, name),
        filter(sequence(0, size(header) - 1), place -> merges_into[place] = name),
        array(int(array_position(header, name)) - 1)))"""
    file_problem_sql = f"""CASE
        WHEN header IS NULL THEN 'empty'
        WHEN {_has_duplicates_sql("header")} THEN 'repeated_header'
        WHEN array_contains(slugs, '') THEN 'empty_slug'
        WHEN {_has_duplicates_sql("slugs")} THEN 'repeated_slug'
        WHEN size(array_except(array{STANDARD_COLUMNS}, slugs)) > 0 THEN 'lacks_standard_column'
    END"""
    return (
        lookup(blocks, cleaning.get_expected_variables(form_fields), "form_id")
        .withColumn("merges_into", merge_targets)
        .withColumn("names", F.expr(names_sql))
        .withColumns(
            {"slugs": F.transform("names", slug), "sources": F.expr(sources_sql)}
        )
        .withColumn("file_problem", F.expr(file_problem_sql))
    )


def clean_export_files(files: DataFrame, form_fields: DataFrame) -> DataFrame:
    """Clean and validate each file against its latest form definition, without dropping any records.

    ``record_no`` 0 represents the file itself, so that files without records still appear. ``file_problem``
    is the reason a whole file is rejected. Each data record has an ``outcome``: ``accepted``, ``ragged``,
    ``invalid`` or ``rejected_file``. Accepted records have typed standard and canonical columns, plus an
    ``answers`` map of their file's other columns, including nulls. Rejected records keep their raw text.
    """
    coalesced_sql = """transform(sources, places ->
        aggregate(places, string(NULL), (found, place) -> coalesce(found, cells[place])))"""
    values_sql = f"IF(record_no > 0 AND file_problem IS NULL AND NOT is_ragged, {coalesced_sql}, NULL)"
    outcome = (
        F.when(F.col("record_no") == 0, None)
        .when(F.col("file_problem").isNotNull(), "rejected_file")
        .when(F.col("is_ragged"), "ragged")
        .when(cleaning.is_valid(), "accepted")
        .otherwise("invalid")
    )
    validated = (
        _explode_lines(_with_cleaning_rules(_explode_blocks(files), form_fields))
        .withColumn("values", evaluate_once(F.expr(values_sql)))
        .selectExpr(
            "*",
            *(
                f"get(values, int(array_position(slugs, '{c}')) - 1) {c}"
                for c in STANDARD_COLUMNS
            ),
        )
        .withColumn("outcome", outcome)
    )

    def if_accepted(value_sql: str, name: str) -> Column:
        return F.expr(f"IF(outcome = 'accepted', {value_sql}, NULL) AS {name}")

    column_types = {
        name: cleaning.STANDARD_TYPES.get(name, "string") for name in STANDARD_COLUMNS
    }
    answers_sql = f"map_filter(map_from_arrays(slugs, values), (name, cell) -> name NOT IN {FIXED_COLUMNS})"
    typed = validated.select(
        *(name for name in files.columns if name != "body"),
        "record_no",
        "file_problem",
        "outcome",
        F.when(F.col("outcome") == "invalid", cleaning.faults()).alias("faults"),
        F.when(F.col("outcome") != "accepted", F.col("record")).alias("record"),
        *(
            if_accepted(f"try_cast({name} AS {data_type})", name)
            for name, data_type in column_types.items()
        ),
        if_accepted(answers_sql, "answers"),
    )
    return cleaning.add_canonical_columns(typed)


def get_accepted_records(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter("outcome = 'accepted'").drop(
        "file_problem", "outcome", "faults", "record"
    )


def get_rejections(cleaned: DataFrame) -> DataFrame:
    """Return the rejected files (``record_no`` 0) and rejected records, each with a ``reason``."""
    return cleaned.filter(
        "file_problem IS NOT NULL OR outcome != 'accepted'"
    ).selectExpr(
        "file_id",
        "record_no",
        "form_id",
        "coalesce(file_problem, outcome) AS reason",
        "faults",
        "record",
    )


def ledger(cleaned: DataFrame) -> DataFrame:
    """Return one row per file with its outcome and its record counts by outcome."""
    outcome_sql = "CASE WHEN file_problem IS NULL THEN 'accepted' WHEN file_problem = 'empty' THEN 'empty'"
    record_outcomes = ("ragged", "invalid", "accepted")
    return (
        cleaned.groupBy("file_id", "form_id", "is_deleted", "file_problem")
        .agg(
            F.expr(f"{outcome_sql} ELSE 'bad_header' END AS outcome"),
            F.expr("count_if(record_no > 0) AS n_records"),
            *(
                F.expr(f"count_if(outcome = '{outcome}') AS n_{outcome}")
                for outcome in record_outcomes
            ),
            F.max("updated_at").alias("max_updated_at"),
        )
        .drop("file_problem")
    )


def upsert_records(target: DataFrame | None, accepted: DataFrame) -> DataFrame:
    """Apply accepted records to the target table as upserts and deletes, in fetch order.

    An upsert overwrites the columns present in its file, even with null, and new columns extend the schema. A
    delete removes the row, so a later upsert inherits no values. Rather than replaying the records one by one,
    a single aggregation finds the last write to each column and keeps it unless a delete followed. Existing
    rows with a matching key are treated as the oldest writes; all other rows bypass the aggregation.
    """
    supplied_slugs = accepted.filter("NOT is_deleted").select(
        F.explode(F.map_keys("answers"))
    )
    slugs = collect_distinct_names(supplied_slugs)
    fixed_columns = [name for name in FIXED_COLUMNS if name not in SUBMISSION_KEY]
    order_sql = "struct(1 AS run, fetched_at, file_id, record_no)"
    writes = accepted.selectExpr(
        *SUBMISSION_KEY,
        "is_deleted",
        f"{order_sql} AS applied",
        f"struct({', '.join(fixed_columns)}) AS fixed",
        "answers",
    )
    batch_keys = accepted.select(*SUBMISSION_KEY).distinct()
    if target is not None:
        column_by_slug = {
            name.rstrip("_"): name
            for name in target.columns
            if name not in (*SUBMISSION_KEY, *fixed_columns)
        }
        slugs = [
            *column_by_slug,
            *(name for name in slugs if name not in column_by_slug),
        ]
        cells = F.array(*map(quoted, column_by_slug.values())).cast("array<string>")
        existing_rows = target.join(
            batch_keys, list(SUBMISSION_KEY), "left_semi"
        ).select(
            *SUBMISSION_KEY,
            F.lit(False).alias("is_deleted"),
            F.expr("struct(0 AS run) AS applied"),
            F.struct(*fixed_columns).alias("fixed"),
            F.map_from_arrays(_string_array_literal(list(column_by_slug)), cells).alias(
                "answers"
            ),
        )
        writes = writes.unionByName(existing_rows, allowMissingColumns=True)

    def last_write_sql(name: str) -> str:
        writes_column = f"NOT is_deleted AND map_contains_key(answers, '{name}')"
        return f"max(struct(applied, answers['{name}'] AS cell)) FILTER (WHERE {writes_column}) AS `_{name}`"

    def final_value_sql(name: str) -> str:
        return f"IF(deleted > `_{name}`.applied, NULL, `_{name}`.cell) AS `{slug_to_column_name(name, SUBMISSION_KEY)}`"

    aggregates = [
        "max(applied) FILTER (WHERE is_deleted) AS deleted",
        "max(struct(applied, is_deleted, fixed)) AS last",
        *map(last_write_sql, slugs),
    ]
    last_writes = writes.groupBy(*SUBMISSION_KEY).agg(*map(F.expr, aggregates))
    upserted = last_writes.filter("NOT last.is_deleted").selectExpr(
        *SUBMISSION_KEY, "last.fixed.*", *map(final_value_sql, slugs)
    )
    return (
        upserted
        if target is None
        else upserted.unionByName(
            delete_by_keys(target, batch_keys), allowMissingColumns=True
        )
    )


def unpivot_answers(table: DataFrame) -> DataFrame:
    """Unpivot a table from :func:`upsert_records` to one row per submission and non-null answer column."""
    columns = [
        name for name in table.columns if name not in (*SUBMISSION_KEY, *FIXED_COLUMNS)
    ]
    cells_sql = ", ".join(
        f"struct('{name.rstrip('_')}' AS column_name, {quoted(name)} AS cell)"
        for name in columns
    )
    cells_sql = (
        f"CAST(array({cells_sql}) AS array<struct<column_name: string, cell: string>>)"
    )
    return table.selectExpr(
        *SUBMISSION_KEY, f"inline({cells_sql})", "updated_at"
    ).filter("cell IS NOT NULL")


def _string_array_literal(names: Sequence[str]) -> Column:
    return F.expr(string_array_sql(names))
