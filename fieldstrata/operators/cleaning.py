"""Clean raw, string-valued submission rows into one typed column per field and variable.

A form asks the same question at several tree nodes, so its export holds several copies of each column, named
``<variable>_<uid>``. All steps here are projections and require no shuffle.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstrata.functions.names import (
    base,
    base_of_name,
    quoted,
    slug_of_name,
    string_array_sql,
    text_literal,
)
from fieldstrata.functions.values import as_id, as_number, as_time
from fieldstrata.operators.sizing import collect_distinct_names, lookup
from fieldstrata.sources.tables import STANDARD_COLUMNS
from fieldstrata.variables import FIELD_VARIABLES

# Form field types that take an answer, in addition to any type that starts with "select".
QUESTION_TYPES = ("calculate", "integer", "text", "decimal")

# Columns whose name contains this substring are display-only notes for the enumerator.
NOTE_MARKER = "note"

# Target types of the non-string standard columns, and which of those columns must not be null.
STANDARD_TYPES = {
    "id_du_formulaire": "bigint",
    "date_de_creation": "timestamp_ntz",
    "date_de_modification": "timestamp_ntz",
    "latitude": "double",
    "longitude": "double",
    "altitude": "double",
    "precision": "double",
}
MANDATORY_COLUMNS = ("id_du_formulaire", "date_de_modification")

# Maps each canonical column to the standard column it is copied from.
CANONICAL_COLUMNS = {
    "id": "id_du_formulaire",
    "form_version": "version_du_formulaire",
    "created_at": "date_de_creation",
    "updated_at": "date_de_modification",
    "created_by": "cree_par",
}

GPS_COLUMNS = ("latitude", "longitude", "altitude", "precision")

_PARSERS = {"bigint": as_id, "timestamp_ntz": as_time, "double": as_number}
_QUESTION_COPIES_TYPE = (
    "array<struct<variable: string, names: array<string>, cells: array<string>>>"
)


def get_expected_variables(form_fields: DataFrame) -> DataFrame:
    """Return one row per form with ``expected``, the base variables of the questions in its latest version."""
    field_type = F.col("field_type")
    return (
        form_fields.withColumn(
            "newest", F.max("form_version").over(Window.partitionBy("form_id"))
        )
        .filter("form_version = newest")
        .filter(field_type.startswith("select") | field_type.isin(*QUESTION_TYPES))
        .groupBy("form_id")
        .agg(F.array_remove(F.collect_set(base("field_name")), "").alias("expected"))
    )


def get_variables_to_merge(raw: DataFrame, form_fields: DataFrame) -> list[str]:
    """Return the variables that are expected by at least one form and have copies in ``raw``."""
    return _find_expected_variables(raw.columns, form_fields)


def _find_expected_variables(
    columns: Iterable[str], form_fields: DataFrame
) -> list[str]:
    variables = get_expected_variables(form_fields).select(
        F.explode("expected").alias("variable")
    )
    return collect_distinct_names(
        variables.filter(F.col("variable").isin(list(map(base_of_name, columns))))
    )


def group_copies_by_variable(
    columns: Iterable[str], variables: Collection[str]
) -> dict[str, list[str]]:
    """Map each variable to its copies in column order, including copies found only in older form versions."""
    columns_by_base = defaultdict(list)
    for name in columns:
        columns_by_base[base_of_name(name)].append(name)
    return {
        variable: columns_by_base[variable]
        for variable in variables
        if variable in columns_by_base
    }


def coalesce_copies(raw: DataFrame, variables: Collection[str]) -> DataFrame:
    """Replace each variable's copies, and any column named after the variable, with the first non-null copy."""
    copies = group_copies_by_variable(raw.columns, variables)
    passthrough_columns = [
        quoted(name)
        for name in raw.columns
        if not {name, base_of_name(name)} & copies.keys()
    ]
    coalesce_exprs = [
        f"coalesce({_join_quoted_names(names)}) AS {quoted(variable)}"
        for variable, names in copies.items()
    ]
    return raw.selectExpr(*passthrough_columns, *coalesce_exprs)


def coalesce_copies_by_form(raw: DataFrame, form_fields: DataFrame) -> DataFrame:
    """Like :func:`coalesce_copies`, but only for the variables each row's form expects. Other copies are unchanged."""
    copies = group_copies_by_variable(
        raw.columns, get_variables_to_merge(raw, form_fields)
    )

    def if_expected(variable: str, value: str, otherwise: str) -> str:
        is_expected = f"array_contains(_expected, {text_literal(variable)})"
        return (
            f"IF({is_expected}, {value}, {otherwise})"
            if variable in copies
            else otherwise
        )

    def build_column_expr(name: str) -> str:
        fallback = (
            if_expected(base_of_name(name), "NULL", quoted(name))
            if name in raw.columns
            else "NULL"
        )
        return f"{if_expected(name, f'coalesce({_join_quoted_names(copies.get(name, ()))})', fallback)} AS {quoted(name)}"

    expected_variables = get_expected_variables(form_fields).withColumnRenamed(
        "expected", "_expected"
    )
    return lookup(raw, expected_variables, "form_id").selectExpr(
        *map(build_column_expr, dict.fromkeys([*raw.columns, *copies]))
    )


def merge_cells(raw: DataFrame, map_column: str, form_fields: DataFrame) -> DataFrame:
    """Expand a map column into columns, coalescing the copies of expected variables in each row's map order."""
    names = collect_distinct_names(raw.select(F.explode(F.map_keys(map_column))))
    copies = group_copies_by_variable(
        names, _find_expected_variables(names, form_fields)
    )
    passthrough_columns = {
        name: [name] for name in names if not {name, base_of_name(name)} & copies.keys()
    }

    def get_first_non_null(source_keys: list[str]) -> Column:
        non_null_entries = F.map_filter(
            map_column, lambda key, value: key.isin(source_keys) & value.isNotNull()
        )
        return (
            F.get(F.map_values(non_null_entries), 0)
            if source_keys[1:]
            else F.col(map_column)[source_keys[0]]
        )

    expanded_columns = (
        get_first_non_null(source_keys).alias(name)
        for name, source_keys in (passthrough_columns | copies).items()
    )
    return raw.select(
        *(quoted(name) for name in raw.columns if name != map_column), *expanded_columns
    )


def has_conflicting_copies(
    raw: DataFrame, variables: Collection[str] = FIELD_VARIABLES
) -> Column:
    """Return a boolean column that is true when two non-null copies of the same variable differ."""
    column_lists = [
        _join_quoted_names(names)
        for names in group_copies_by_variable(raw.columns, variables).values()
        if len(names) > 1
    ]
    return F.expr(
        " OR ".join(
            [
                "false",
                *(
                    f"least({cols}) IS DISTINCT FROM greatest({cols})"
                    for cols in column_lists
                ),
            ]
        )
    )


def drop_notes(df: DataFrame, marker: str = NOTE_MARKER) -> DataFrame:
    return df.drop(*(name for name in df.columns if marker in name))


def slugify_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to their slugs. Raises ``ValueError`` if a slug is empty or duplicated."""
    slugs = [slug_of_name(name) for name in df.columns]
    slug_counts = Counter(slugs)
    invalid_columns = [
        name
        for name, slug in zip(df.columns, slugs)
        if not slug or slug_counts[slug] > 1
    ]
    if invalid_columns:
        raise ValueError(
            f"these columns have an empty or repeated slug: {invalid_columns}"
        )
    return df if slugs == df.columns else df.toDF(*slugs)


def require_standard_columns(df: DataFrame) -> DataFrame:
    missing_columns = [name for name in STANDARD_COLUMNS if name not in df.columns]
    if missing_columns:
        raise ValueError(f"standard columns are lacking: {missing_columns}")
    return df


def find_raw_column_name(raw: DataFrame, standard_column: str) -> str:
    """Return the name a standard column has in ``raw``, before slugifying."""
    names_by_slug = {slug_of_name(name): name for name in raw.columns}
    if standard_column not in names_by_slug:
        raise ValueError(f"standard columns are lacking: {[standard_column]}")
    return names_by_slug[standard_column]


def normalise(
    raw: DataFrame, variables: Collection[str] = FIELD_VARIABLES
) -> DataFrame:
    """Coalesce copies and drop notes by their raw column names, then slugify. Values remain strings."""
    return require_standard_columns(
        slugify_columns(drop_notes(coalesce_copies(raw, variables)))
    )


def _parse_column(name: str) -> Column:
    return _PARSERS[STANDARD_TYPES[name]](F.col(name))


def _is_invalid(name: str) -> Column:
    parses_to_null = _parse_column(name).isNull()
    return (
        parses_to_null
        if name in MANDATORY_COLUMNS
        else F.isnotnull(name) & parses_to_null
    )


def is_valid() -> Column:
    """Return a boolean column that is true when all of a row's standard columns can be cast from strings."""
    has_error = F.lit(False)
    for name in STANDARD_TYPES:
        has_error |= _is_invalid(name)
    return ~has_error


def faults() -> Column:
    """Return an array with a ``column_name``, ``reason`` and ``raw_value`` struct per invalid standard column."""

    def build_error_struct(name: str) -> Column:
        reason = f"IF({name} IS NULL, 'null', 'malformed')"
        return F.expr(
            f"struct('{name}' AS column_name, {reason} AS reason, {name} AS raw_value)"
        )

    return F.array_compact(
        F.array(
            *(
                F.when(_is_invalid(name), build_error_struct(name))
                for name in STANDARD_TYPES
            )
        )
    )


def add_canonical_columns(typed_df: DataFrame) -> DataFrame:
    return typed_df.withColumns(
        {name: F.col(source) for name, source in CANONICAL_COLUMNS.items()}
    )


def clean(raw: DataFrame, variables: Collection[str] = FIELD_VARIABLES) -> DataFrame:
    """Clean all rows without dropping any. A value that fails to cast becomes null and sets ``is_valid`` to false."""
    casts = {name: _parse_column(name) for name in STANDARD_TYPES}
    return add_canonical_columns(
        normalise(raw, variables).withColumns({**casts, "is_valid": is_valid()})
    )


def accepted(raw: DataFrame, variables: Collection[str] = FIELD_VARIABLES) -> DataFrame:
    """Return the cleaned rows that pass validation."""
    casts = {
        name: F.expr(f"try_cast({name} AS {data_type})")
        for name, data_type in STANDARD_TYPES.items()
    }
    return add_canonical_columns(
        normalise(raw, variables).filter(is_valid()).withColumns(casts)
    )


def rejected(raw: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their raw values and a ``faults`` column listing the errors."""
    renamed_df = raw.withColumnsRenamed(
        {find_raw_column_name(raw, name): name for name in STANDARD_COLUMNS}
    )
    return renamed_df.filter(~is_valid()).withColumn("faults", faults())


def build_merge_report(raw: DataFrame, form_fields: DataFrame) -> DataFrame:
    """Report which copy is selected and whether copies conflict, per delivery and variable its form expects."""
    string_columns = [name for name, data_type in raw.dtypes if data_type == "string"]
    copies = group_copies_by_variable(
        string_columns, get_variables_to_merge(raw, form_fields)
    )
    deliveries = raw.select(
        "seq", "form_id", *(quoted(name) for names in copies.values() for name in names)
    )
    question_structs = ", ".join(
        f"struct({text_literal(variable)}, {string_array_sql(names)}, array({_join_quoted_names(names)}))"
        for variable, names in copies.items()
    )
    cell_exprs = [
        f"get(cells, {index})"
        for index in range(max(map(len, copies.values()), default=1))
    ]
    return (
        lookup(
            deliveries.distinct(),
            get_expected_variables(form_fields),
            "form_id",
            "inner",
        )
        .selectExpr(
            "seq",
            "form_id",
            "expected",
            f"inline(CAST(array({question_structs}) AS {_QUESTION_COPIES_TYPE}))",
        )
        .withColumn("answer", F.expr(f"coalesce({', '.join(cell_exprs)})"))
        .filter("answer IS NOT NULL AND array_contains(expected, variable)")
        .selectExpr(
            "seq",
            "variable",
            "form_id",
            "answer",
            "names[array_position(cells, answer) - 1] AS source_column",
            " + ".join(f"int({cell_expr} IS NOT NULL)" for cell_expr in cell_exprs)
            + " AS n_filled",
            "array_min(cells) != array_max(cells) AS disagrees",
        )
    )


def _join_quoted_names(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))
