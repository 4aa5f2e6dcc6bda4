"""Compile trees and configuration into the survey, choices and settings sheets of an XLSForm."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstrata.functions.node_ids import preorder_key
from fieldstrata.functions.values import matches_fully, non_blank
from fieldstrata.operators import form_options, screening, tree_views
from fieldstrata.operators.configuration import (
    QUESTION_KEY,
    REQUIRED_TYPES,
    Configuration,
    localized_label,
)
from fieldstrata.operators.forest import NODE_KEY, Forest
from fieldstrata.operators.form_options import xlsform_literal_sql, field_reference_sql
from fieldstrata.operators.keyed import stacked
from fieldstrata.operators.options import get_hidden_questions
from fieldstrata.operators.sizing import lookup
from fieldstrata.variables import LOCATION, STRATA, Variables

# Sheet label columns, keyed by language code.
LABEL_COLUMNS = {"en": "label::English (en)", "fr": "label::French (fr)"}

# Label settings with this prefix set the question group's labels, overriding the English default.
GROUP_SETTING_PREFIX = "typing_group_"
GROUP_NAME = "typing"
GROUP_DEFAULT_LABEL = "Typing"

# Appended to the label of a low-confidence segment in every language.
LOW_CONFIDENCE_SUFFIX = " (?)"

ANSWERABLE_TYPES = (*REQUIRED_TYPES, "select_multiple")
LEAF_VARIABLE = "segment_note"
LOCATION_FIELD = f"{LOCATION}_m0"

# Distinguishes derived field names so that a sync does not mistake them for copies of the question.
DERIVED_SUFFIX = "_derived"


@dataclass(frozen=True)
class FormSettings:
    """Settings for compiling trees into a questionnaire. ``low_confidence_threshold`` is a percentage."""

    merge_duplicate_questions: bool = True
    skip_unavailable_choices: bool = False
    settle_dead_ends: bool = True
    screening: bool = False
    low_confidence_threshold: float = 0.0


def _labels_with_fallback(fallback: Column | str) -> Column:
    """Map sheet columns to a configuration row's labels, falling back to English and then to ``fallback``."""
    labels = [
        F.coalesce(localized_label(language), fallback) for language in LABEL_COLUMNS
    ]
    return F.map_from_arrays(
        F.lit(list(LABEL_COLUMNS.values())), F.array(*labels)
    ).alias("labels")


def _field_name_sql(variable: str, node_id: str) -> str:
    """Return SQL for a variable's field name at a node, such as ``age_r12`` in the rural tree."""
    return f"concat({variable}, '_', left(tree, 1), {node_id})"


def _first_split_node_sql(variable: str) -> str:
    """Return SQL for the ID of the shallowest node on the path that splits on a variable."""
    return f"get(filter(path, earlier -> earlier.variable = {variable}), 0).node_id"


def _split_field_name_sql(variable: str, node_id: str, is_derived: str) -> str:
    """Return SQL for the name of the field a split tests: the raw answer or the value derived by options."""
    return _field_name_sql(
        f"concat({variable}, IF({is_derived}, '{DERIVED_SUFFIX}', ''))", node_id
    )


def _any_selected_sql(field: str, levels: str) -> str:
    """Return SQL for the XLSForm condition that any of ``levels`` is selected in a field."""
    conditions = f"transform({levels}, level -> concat('selected(', {field_reference_sql(field)}, ', ', {xlsform_literal_sql('level')}, ')'))"
    return f"IF(size({levels}) = 0, 'false()', concat('(', array_join({conditions}, ' or '), ')'))"


def _relevance_condition(merge_duplicates: bool) -> Column:
    """Build a node's XLSForm relevance condition from its stratum and the splits on its path."""
    split, side = "turn.split", "turn.side"
    question_node_id = (
        _first_split_node_sql(f"{split}.variable")
        if merge_duplicates
        else f"{split}.node_id"
    )
    field = _split_field_name_sql(
        f"{split}.variable",
        question_node_id,
        f"map_contains_key(derivations, {split}.variable)",
    )
    operator = f"IF({tree_views.is_below_cut_sql(split, side)}, ' < ', ' >= ')"
    numeric_condition = f"concat({field_reference_sql(field)}, {operator}, {tree_views.format_cut_sql(split)})"
    categorical_condition = _any_selected_sql(
        field, tree_views.side_levels_sql(split, side)
    )
    path_conditions = f"transform(turns, turn -> IF({split}.cut IS NULL, {categorical_condition}, {numeric_condition}))"
    stratum_condition = f"IF(tree = 'single', NULL, {_any_selected_sql('location_field', 'array(tree)')})"
    return F.expr(
        f"IF(tree = 'single' AND depth = 0, NULL, concat_ws(' and ', {stratum_condition}, {path_conditions}))"
    )


def build_node_fields(
    forest: Forest,
    config: Configuration,
    settings: FormSettings = FormSettings(),
    variables: Variables = Variables(),
) -> DataFrame:
    """Build one field per tree node: a question for a split and a note for a leaf.

    Hidden questions become ``calculate`` fields, and questions modified by other options have a ``derivation``.
    ``same_as_node`` is the ancestor whose answer a duplicate question reuses. ``segment`` is set wherever an
    interview can end with an assignment: at leaves, and at splits where a configured choice has no branch.
    """
    # Leaves join on their class and splits on their variable, so both can share one set of label columns.
    questions = config.questions().selectExpr(
        "form_id",
        "false AS is_leaf",
        "variable AS subject",
        "question_type",
        "label_en",
        "label_fr",
    )
    classes = config.segments().selectExpr(
        "form_id", "true is_leaf", "segment subject", "label_en", "label_fr"
    )
    nodes = forest.nodes().selectExpr(
        "*", "variable IS NULL is_leaf", "coalesce(variable, top_class) subject"
    )
    nodes = lookup(
        nodes, questions.unionByName(classes, True), ["form_id", "is_leaf", "subject"]
    )
    nodes = lookup(
        nodes, get_hidden_questions(config.config_options, variables), QUESTION_KEY
    )
    nodes = lookup(
        nodes, form_options.derivations(config.config_options, variables), "form_id"
    )
    location_field = F.lit(LOCATION_FIELD)
    if settings.screening:
        nodes = lookup(nodes, config.setting(screening.LOCATION_SETTING), "form_id")
        location_field = F.coalesce(
            _location_question(F.col(screening.LOCATION_SETTING)), location_field
        )
    nodes = lookup(nodes, config.choice_lists(), QUESTION_KEY).withColumns(
        {
            "field_type": F.expr(
                "IF(is_leaf, 'note', IF(constant IS NULL, question_type, 'calculate'))"
            ),
            "location_field": location_field,
            "first_asked": F.expr(_first_split_node_sql("variable")),
            "dead_end_choices": F.expr(
                "filter(choices, code -> cut IS NULL AND sides[code] IS NULL)"
            ),
        }
    )
    is_duplicate = F.lit(settings.merge_duplicate_questions) & (
        F.col("first_asked") != F.col("node_id")
    )
    can_assign_segment = F.col("is_leaf") | (
        F.lit(settings.settle_dead_ends) & (F.size("dead_end_choices") > 0)
    )
    variable = f"coalesce(variable, '{LEAF_VARIABLE}')"
    return nodes.select(
        *NODE_KEY,
        F.expr(f"{variable} AS variable"),
        F.expr(_field_name_sql(variable, "node_id")).alias("field_name"),
        "field_type",
        F.coalesce(localized_label("en"), "subject").alias("label"),
        F.col("field_type").isin(*REQUIRED_TYPES).eqNullSafe(True).alias("required"),
        F.when(is_duplicate, F.col("first_asked")).alias("same_as_node"),
        F.when(can_assign_segment, F.col("top_class")).alias("segment"),
        _relevance_condition(settings.merge_duplicate_questions).alias("relevant"),
        _labels_with_fallback("subject"),
        "is_leaf",
        "cut",
        "constant",
        F.expr("derivations[variable] AS derivation"),
        F.expr(
            "map_keys(map_filter(sides, (level, side) -> side IS NOT NULL)) AS onward_levels"
        ),
        (
            F.expr("100 * top_count")
            < F.col("n_train") * settings.low_confidence_threshold
        ).alias("is_unsure"),
    )


def build_node_choices(forest: Forest, config: Configuration) -> DataFrame:
    """Build one row per categorical split and configured choice, with its ``next_node`` and ``available`` flag.

    A choice is unavailable if an earlier split on the same variable would have routed it elsewhere.
    """
    splits = forest.nodes().filter("sides IS NOT NULL")
    is_available = "forall(turns, turn -> turn.split.variable != variable OR turn.split.sides[choice] <=> turn.side)"
    return lookup(splits, config.choices(), QUESTION_KEY, "inner").select(
        *NODE_KEY,
        "choice",
        "variable",
        F.coalesce(localized_label("en"), "choice").alias("label"),
        F.expr("2 * node_id + sides[choice] AS next_node"),
        F.expr(is_available).alias("available"),
        _labels_with_fallback("choice"),
        "row_id",
    )


def build_form_overview(forest: Forest, config: Configuration) -> DataFrame:
    """Build one row per form that has trees, with its dataset version, ``stratified`` flag and ``settings``."""
    forms = forest.trees.selectExpr(
        "form_id", "version_name", "tree != 'single' AS stratified"
    ).distinct()
    non_empty_settings = config.settings().filter("setting_value != ''")
    settings_map = F.map_from_entries(
        F.collect_list(F.struct("setting", "setting_value"))
    )
    forms = lookup(
        forms,
        non_empty_settings.groupBy("form_id").agg(settings_map.alias("settings")),
        "form_id",
    )
    return forms.withColumn("settings", F.expr("coalesce(settings, map())"))


def _row_type_sql(field_type: str, list_name: str, fallback: str = "'text'") -> str:
    """Return SQL for a question's XLSForm type, using ``fallback`` if the configured type is not answerable."""
    resolved_type = f"IF({field_type} IN {ANSWERABLE_TYPES}, {field_type}, {fallback})"
    return f"IF(startswith({resolved_type}, 'select'), concat({resolved_type}, ' ', {list_name}), {resolved_type})"


def _location_question(setting: Column) -> Column:
    return F.when(setting.isin(*screening.LOCATION_QUESTIONS), setting)


def _needs_location_question(settings: FormSettings) -> Column:
    """Check whether a form is stratified and has no screening question that determines which tree applies."""
    has_screening_location = _location_question(
        F.col("settings")[screening.LOCATION_SETTING]
    ).isNotNull()
    return F.col("stratified") & ~(F.lit(settings.screening) & has_screening_location)


def _question_columns(
    kind: str, field_name: str, field_type: str, row_type: str
) -> list[Column]:
    """Return the survey columns for ``variable``, with its configured labels. All arguments but ``kind`` are SQL."""
    return [
        F.lit(kind).alias("kind"),
        F.col("variable"),
        F.expr(field_name).alias("field_name"),
        F.expr(field_type).alias("field_type"),
        F.expr(row_type).alias("type"),
        F.coalesce(localized_label("en"), "variable").alias("label"),
        _labels_with_fallback("variable"),
    ]


def _group_row_columns(kind: str) -> list[Column]:
    return [F.lit(kind).alias(name) for name in ("kind", "field_type", "type")]


def _group_start_rows(forms: DataFrame, settings: FormSettings) -> DataFrame:
    configured_labels = f"""transform_keys(
        map_filter(settings, (key, value) -> startswith(key, '{GROUP_SETTING_PREFIX}label')),
        (key, value) -> substring(key, {len(GROUP_SETTING_PREFIX) + 1}))"""
    english_column = LABEL_COLUMNS["en"]
    default_labels = f"IF(map_contains_key({configured_labels}, '{english_column}'), map(), map('{english_column}', '{GROUP_DEFAULT_LABEL}'))"
    rule = non_blank(F.col("settings")[screening.RULE_SETTING])
    # In an XLSForm, an unanswered question satisfies `!=`. Add a non-empty check so that it fails the rule.
    guarded_rule = F.regexp_replace(rule, r"([a-z]+) != ", "$1 != '' and $1 != ")
    condition = F.regexp_replace(guarded_rule, r"(^| and )([a-z]+)", r"$1\${$2}")
    relevant = F.when(matches_fully(rule, screening.CONDITION_PATTERN), condition).when(
        rule.isNotNull(), "false()"
    )
    return forms.select(
        "form_id",
        *_group_row_columns("begin_group"),
        F.lit(GROUP_NAME).alias("field_name"),
        F.coalesce(
            F.col("settings")[GROUP_SETTING_PREFIX + english_column],
            F.lit(GROUP_DEFAULT_LABEL),
        ).alias("label"),
        F.expr(f"map_concat({default_labels}, {configured_labels}) AS labels"),
        F.when(F.lit(settings.screening), relevant).alias("relevant"),
    )


def _location_rows(
    forms: DataFrame, config: Configuration, settings: FormSettings
) -> DataFrame:
    location_forms = forms.filter(_needs_location_question(settings)).withColumn(
        "variable", F.lit(LOCATION)
    )
    columns = _question_columns(
        "location",
        repr(LOCATION_FIELD),
        "'select_one'",
        repr(f"select_one {LOCATION_FIELD}"),
    )
    return lookup(location_forms, config.questions(), QUESTION_KEY).select(
        "form_id", *columns
    )


def _node_order_columns(suffix_sql: str) -> list[Column]:
    """Return the node key columns and a sort key that orders by tree, preorder position and ``suffix_sql``."""
    return [
        *map(F.col, NODE_KEY),
        F.concat_ws(" ", "tree", preorder_key("node_id"), F.expr(suffix_sql)).alias(
            "order"
        ),
    ]


def _append_warning(labels: Column) -> Column:
    warning = F.when(F.col("is_unsure"), LOW_CONFIDENCE_SUFFIX).otherwise("")
    return F.transform_values(labels, lambda _, text: F.concat(text, warning))


def _node_rows(fields: DataFrame) -> DataFrame:
    """Build each node's question or note row. Hidden and duplicate questions become ``calculate`` rows."""
    row_type = _row_type_sql(
        "field_type", "field_name", fallback="IF(cut IS NULL, 'select_one', 'decimal')"
    )
    calculation = f"coalesce({xlsform_literal_sql('constant')}, {field_reference_sql(_field_name_sql('variable', 'same_as_node'))})"
    return fields.select(
        *_node_order_columns("'1'"),
        F.lit("node").alias("kind"),
        *("variable", "field_name", "field_type", "label", "relevant"),
        F.expr(
            f"CASE WHEN is_leaf THEN 'note' WHEN {calculation} IS NULL THEN {row_type} ELSE 'calculate' END AS type"
        ),
        F.when(F.col("is_leaf"), _append_warning(F.col("labels")))
        .otherwise(F.col("labels"))
        .alias("labels"),
        F.expr(calculation).alias("calculation"),
    )


def _option_rows(fields: DataFrame, config: Configuration) -> DataFrame:
    """Build the rows that follow a question modified by options: its other operands, then the derived value."""
    required_variables = (
        "array_append(nvl(array_remove(derivation.operands, target), array()), target)"
    )
    rows = fields.filter("derivation IS NOT NULL").withColumnRenamed(
        "variable", "target"
    )
    rows = lookup(
        rows.withColumn("variable", F.explode(F.expr(required_variables))),
        config.questions(),
        QUESTION_KEY,
    )

    field_name, ancestor_field_name = (
        _field_name_sql("variable", node_id) for node_id in ("node_id", "same_as_node")
    )
    row_type = f"""IF(same_as_node IS NULL, {_row_type_sql("question_type", field_name, "'decimal'")}, 'calculate')"""
    operand_rows = rows.filter("variable != target").select(
        *_node_order_columns("concat('2', variable)"),
        *_question_columns("operand", field_name, "question_type", row_type),
        "relevant",
        F.expr(field_reference_sql(ancestor_field_name)).alias("calculation"),
    )
    derived_rows = rows.filter("variable = target").select(
        *_node_order_columns("'3'"),
        *_question_columns(
            "derived",
            _split_field_name_sql("variable", "node_id", "true"),
            "'calculate'",
            "'calculate'",
        ),
        "relevant",
        form_options.calculation(
            "derivation", "variable", _field_name_sql("''", "node_id")
        ).alias("calculation"),
    )
    return operand_rows.unionByName(derived_rows)


def _dead_end_rows(fields: DataFrame, config: Configuration) -> DataFrame:
    """Build the note rows shown when a split has no branch for the selected level."""
    split_field = _split_field_name_sql(
        "variable", "coalesce(same_as_node, node_id)", "derivation IS NOT NULL"
    )
    dead_end_condition = f"""concat({field_reference_sql(split_field)}, " != '' and not(", {_any_selected_sql(split_field, "onward_levels")}, ')')"""
    dead_ends = lookup(
        fields.filter("NOT is_leaf AND segment IS NOT NULL"),
        config.segments(),
        ["form_id", "segment"],
    )
    return dead_ends.select(
        *_node_order_columns("'4'"),
        F.lit("dead_end").alias("kind"),
        F.lit(LEAF_VARIABLE).alias("variable"),
        F.expr(_field_name_sql(repr(LEAF_VARIABLE), "node_id")).alias("field_name"),
        *(F.lit("note").alias(name) for name in ("field_type", "type")),
        F.coalesce(localized_label("en"), "segment").alias("label"),
        _append_warning(_labels_with_fallback("segment")).alias("labels"),
        F.expr(f"concat_ws(' and ', relevant, {dead_end_condition}) AS relevant"),
    )


def _union_sections(*sections: DataFrame) -> DataFrame:
    """Union sections with differing schemas and number each form's rows by section and then ``order``."""
    indexed_sections = (
        section.withColumn("section", F.lit(index))
        for index, section in enumerate(sections)
    )
    position = F.row_number().over(
        Window.partitionBy("form_id").orderBy("section", "order")
    )
    return (
        stacked(indexed_sections)
        .withColumn("position", position)
        .drop("section", "order")
    )


def _sheet_sort_key() -> Column:
    return F.format_string("%019d", "row_id")


def build_survey_sheet(
    fields: DataFrame, forms: DataFrame, config: Configuration, settings: FormSettings
) -> DataFrame:
    """Build each form's ordered survey rows: screening questions, then a group with the location and nodes.

    ``kind`` identifies a row's purpose. ``field_type`` and ``label`` hold the configured values, whereas
    ``type`` and ``labels`` hold the XLSForm cell values, including choice lists, fallbacks and all languages.
    """
    sections = [
        _group_start_rows(forms, settings),
        _location_rows(forms, config, settings),
        stacked(
            [
                _node_rows(fields),
                _option_rows(fields, config),
                _dead_end_rows(fields, config),
            ]
        ),
        forms.select("form_id", *_group_row_columns("end_group")),
    ]
    if settings.screening:
        questions = lookup(config.questions("screening"), forms, "form_id", "left_semi")
        columns = _question_columns(
            "screening",
            "variable",
            "question_type",
            _row_type_sql("question_type", "variable"),
        )
        sections.insert(
            0, questions.select("form_id", _sheet_sort_key().alias("order"), *columns)
        )
    return _union_sections(*sections).select(
        *(
            "form_id",
            "position",
            "kind",
            "tree",
            "node_id",
            "variable",
            "field_name",
            "field_type",
            "label",
        ),
        F.col("field_type").isin(*REQUIRED_TYPES).eqNullSafe(True).alias("required"),
        *("relevant", "calculation", "type", "labels"),
    )


def build_choices_sheet(
    choices: DataFrame, forms: DataFrame, config: Configuration, settings: FormSettings
) -> DataFrame:
    """Build each form's choice lists for the screening questions, the location and each categorical split."""

    def to_choice_rows(df: DataFrame, list_name: Column, sort_key: Column) -> DataFrame:
        name = F.col("choice").alias("name")
        return df.select(
            "form_id",
            sort_key.alias("order"),
            list_name.alias("list_name"),
            name,
            "labels",
        )

    strata = forms.filter(_needs_location_question(settings)).select(
        "form_id",
        F.lit(LOCATION).alias("variable"),
        F.explode(F.lit(list(STRATA))).alias("choice"),
    )
    strata = lookup(strata, config.choices(), [*QUESTION_KEY, "choice"]).select(
        "*", _labels_with_fallback("choice")
    )
    node_choices = (
        choices.filter("available") if settings.skip_unavailable_choices else choices
    )
    node_sort_key = F.concat_ws(" ", "tree", preorder_key("node_id"), _sheet_sort_key())
    sections = [
        to_choice_rows(strata, F.lit(LOCATION_FIELD), F.col("choice")),
        to_choice_rows(
            node_choices, F.expr(_field_name_sql("variable", "node_id")), node_sort_key
        ),
    ]
    if settings.screening:
        screening_choices = lookup(
            config.choices("screening"), forms, "form_id", "left_semi"
        )
        sections.insert(
            0,
            to_choice_rows(
                screening_choices.select("*", _labels_with_fallback("choice")),
                F.col("variable"),
                _sheet_sort_key(),
            ),
        )
    return _union_sections(*sections).select(
        "form_id", "position", "list_name", "name", "labels"
    )


def build_settings_sheet(forms: DataFrame, tool_version: str) -> DataFrame:
    return forms.select(
        "form_id",
        F.expr("settings['form_title'] AS form_title"),
        F.expr("settings['default_language'] AS default_language"),
        F.lit(tool_version).alias("version"),
        F.col("version_name").alias("dataset_version"),
    )
