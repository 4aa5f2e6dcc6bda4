"""Apply the questionnaire's skip logic to full survey responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldstrata.functions.values import (
    get_answer_column,
    is_numeric,
    non_blank,
    parse_selected_codes,
)
from fieldstrata.operators.configuration import (
    QUESTION_KEY,
    REQUIRED_TYPES,
    Configuration,
)
from fieldstrata.operators.forest import NODE_KEY, Forest
from fieldstrata.operators.options import hide
from fieldstrata.operators.routing import answer_at_final_node, route_respondents
from fieldstrata.operators.sizing import lookup
from fieldstrata.variables import LOCATION


def with_asked_variables(routed: DataFrame, forest: Forest) -> DataFrame:
    """Add ``asked``: the distinct variables on a respondent's path, including the final node."""
    asked_variables = forest.nodes().selectExpr(
        *NODE_KEY, "array_distinct(array_compact(path.variable)) AS asked"
    )
    return lookup(routed, asked_variables, NODE_KEY)


def explode_path_questions(routed: DataFrame, forest: Forest) -> DataFrame:
    """Return one row per respondent and split on their path, with ``step``, ``node_id``, ``variable`` and ``is_repeat``."""
    steps_sql = """transform(filter(path, split -> split.variable IS NOT NULL), (split, place) -> struct(
        place + 1 AS step,
        split.node_id,
        split.variable,
        array_position(path.variable, split.variable) <= place AS is_repeat))"""
    paths = forest.nodes().selectExpr(*NODE_KEY, f"{steps_sql} AS steps")
    return lookup(routed, paths, NODE_KEY, "inner").selectExpr(
        "* EXCEPT (node_id, steps)", "inline(steps)"
    )


def clear_skipped_answers(
    respondents: DataFrame, forest: Forest, variables: Sequence[str]
) -> DataFrame:
    """Null out answers to tree questions that are not on a respondent's path, and list them in ``cleared``.

    NaN is converted to null first. Respondents without a tree keep all their answers.
    """
    respondents = respondents.withColumns(
        {
            name: get_answer_column(respondents, name)
            for name in variables
            if is_numeric(respondents, name)
        }
    )
    split_variables = (
        forest.splits()
        .groupBy("form_id")
        .agg(F.collect_set("variable").alias("in_trees"))
    )
    skipped_variables = lookup(forest.nodes(), split_variables, "form_id").selectExpr(
        *NODE_KEY, "array_except(in_trees, path.variable) AS skipped"
    )

    def is_cleared_sql(name: str) -> str:
        return f"{name} IS NOT NULL AND array_contains(skipped, '{name}')"

    column_exprs = (
        f"IF({is_cleared_sql(c)}, NULL, {c}) AS {c}" if c in variables else c
        for c in respondents.columns
    )
    cleared_sql = ", ".join(
        f"IF({is_cleared_sql(name)}, '{name}', NULL)" for name in sorted(variables)
    )
    return lookup(
        route_respondents(respondents, forest), skipped_variables, NODE_KEY
    ).selectExpr(*column_exprs, f"concat_ws(',', {cleared_sql}) cleared")


def measure_hiding_impact(
    respondents: DataFrame, forest: Forest, options: DataFrame
) -> DataFrame:
    """Route respondents with hidden questions set to their constants, adding ``n_asked`` and ``segment_changed``."""
    baseline = route_respondents(respondents, forest).selectExpr(
        *respondents.columns, "segment AS segment_as_answered"
    )
    return with_asked_variables(
        route_respondents(hide(baseline, options), forest), forest
    ).selectExpr(
        "* EXCEPT (asked, segment_as_answered)",
        "coalesce(array_size(array_except(asked, hidden)), 0) AS n_asked",
        "segment IS DISTINCT FROM segment_as_answered AS segment_changed",
    )


def find_unanswered_required(
    submissions: DataFrame, forest: Forest, config: Configuration
) -> DataFrame:
    """Return the submissions that stop at a required question, with ``problem`` set to ``null`` or ``blank``."""
    incomplete = route_respondents(
        hide(submissions, config.config_options), forest, LOCATION
    ).filter("status = 'missing_answer'")
    required_questions = config.questions().filter(
        F.col("question_type").isin(*REQUIRED_TYPES)
    )
    answer = answer_at_final_node(incomplete, forest)
    problem = F.when(answer.isNull(), "null").when(non_blank(answer).isNull(), "blank")
    return (
        lookup(
            incomplete.selectExpr("*", "node.variable"),
            required_questions.select(*QUESTION_KEY, "question_type"),
            QUESTION_KEY,
            "inner",
        )
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
    )


def build_choice_indicators(
    respondents: DataFrame, config: Configuration, variable: str
) -> DataFrame:
    """Return one row per respondent and configured ``choice`` of a multi-select question.

    ``n_unknown`` counts codes outside the choice list. ``selected``, ``n_codes`` and ``n_unknown`` are null if unanswered.
    """
    choices = (
        config.choice_lists()
        .filter(F.col("variable") == variable)
        .select("form_id", "choices")
    )
    return (
        lookup(respondents, choices, "form_id", "inner")
        .withColumn("codes", parse_selected_codes(non_blank(F.col(variable))))
        .selectExpr(
            "*",
            "array_size(codes) AS n_codes",
            "array_size(array_except(codes, choices)) AS n_unknown",
        )
        .withColumn("choice", F.explode("choices"))
        .selectExpr(
            "* EXCEPT (codes, choices)", "array_contains(codes, choice) AS selected"
        )
    )
