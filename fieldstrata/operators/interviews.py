"""Process interviews recorded as one answer per tree node, possibly out of order or with duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstrata.functions.node_ids import path_to
from fieldstrata.functions.values import as_number, level_of, non_blank, number_of
from fieldstrata.operators import routing
from fieldstrata.operators.forest import NODE_KEY, TREE_KEY, Forest
from fieldstrata.operators.sizing import lookup
from fieldstrata.variables import CATEGORICAL_VARIABLES, NUMERIC_VARIABLES

INTERVIEW_KEY = ("respondent_id", "form_id", "tree")


def standing_answers(answers: DataFrame) -> DataFrame:
    """Deduplicate per interview and node, keeping the highest-ID answer (even if null) and the latest timestamp.

    The output has the same schema as the input, so partial results can be merged by applying this again.
    """
    return answers.groupBy(*INTERVIEW_KEY, "node_no").agg(
        F.max("answer_id").alias("answer_id"),
        F.max_by("answer", "answer_id").alias("answer"),
        F.max("answered_at").alias("answered_at"),
    )


def compute_interview_outcomes(latest_answers: DataFrame, forest: Forest) -> DataFrame:
    """Route each interview through its tree, using at every node only the answer recorded for that node.

    Returns the routing results plus ``next_variable`` for an interview that is awaiting an answer,
    ``n_nodes`` answered, ``n_off_path`` and ``last_answered_at``. Only answers at split nodes are
    collected and the rest are just counted, so each row's size is bounded by the size of its tree.
    """
    splits = forest.splits().selectExpr(
        *TREE_KEY, "node_id AS node_no", "variable", "map_keys(sides) AS levels"
    )
    level_index = F.array_position("levels", non_blank(F.col("answer"))) - 1
    encoded_answer = F.when(F.isnull("levels"), as_number(F.col("answer"))).otherwise(
        level_index
    )
    split_answers = F.collect_list(
        F.when(F.isnotnull("variable"), F.struct("node_no", encoded_answer))
    )
    interviews = (
        lookup(latest_answers, splits, [*TREE_KEY, "node_no"])
        .groupBy(*INTERVIEW_KEY)
        .agg(
            F.map_from_entries(split_answers).alias("given"),
            F.count("*").alias("n_nodes"),
            F.max("answered_at").alias("last_answered_at"),
        )
    )
    with_trees = lookup(interviews, forest.trees.select(*TREE_KEY, "nodes"), TREE_KEY)
    routed = routing.traverse_tree(
        with_trees, forest.depth, answer="given[{split}.node_id]"
    )
    n_on_path = F.array_size(
        F.array_intersect(F.map_keys("given"), path_to(F.col("node.node_id")))
    )
    return routed.withColumn("on_path", n_on_path).selectExpr(
        *INTERVIEW_KEY,
        *routing.outcome_columns_sql(),
        "IF(status = 'missing_answer', node.variable, NULL) AS next_variable",
        "n_nodes",
        "n_nodes - coalesce(on_path, 0) AS n_off_path",
        "last_answered_at",
    )


def find_ruled_out_answers(answers: DataFrame, forest: Forest) -> DataFrame:
    """Return answers that contradict the path to their node; ``ruled_out_at`` is the first split they fail."""
    categorical_splits = (
        forest.nodes()
        .filter("sides IS NOT NULL")
        .selectExpr(
            *NODE_KEY,
            "variable",
            "filter(turns, turn -> turn.split.variable = variable) AS earlier",
        )
    )
    non_blank_answers = answers.filter(non_blank(F.col("answer")).isNotNull())
    non_blank_answers = non_blank_answers.selectExpr(
        "answer_id", *INTERVIEW_KEY, "node_no AS node_id", "answer"
    )
    first_conflict_sql = "get(filter(earlier, turn -> turn.split.sides[answer] IS DISTINCT FROM turn.side), 0)"
    return (
        lookup(
            non_blank_answers,
            categorical_splits.filter("size(earlier) > 0"),
            NODE_KEY,
            "inner",
        )
        .withColumn("ruled_out_at", F.expr(f"{first_conflict_sql}.split.node_id"))
        .filter("ruled_out_at IS NOT NULL")
        .select(
            "answer_id", *INTERVIEW_KEY, "node_id", "variable", "answer", "ruled_out_at"
        )
        .distinct()
    )


def get_shallowest_answers(answers: DataFrame) -> DataFrame:
    """Return the latest answer at the shallowest node per interview and variable, flagging conflicting answers."""
    non_null_answers = answers.filter("answer IS NOT NULL").select(
        "answer_id", *INTERVIEW_KEY, "variable", "node_no", "answer"
    )
    return (
        non_null_answers.distinct()
        .groupBy(*INTERVIEW_KEY, "variable")
        .agg(
            F.min_by("answer", F.struct("node_no", F.bitwise_not("answer_id"))).alias(
                "answer"
            ),
            F.min("node_no").alias("node_id"),
            F.count("*").alias("n_answers"),
            (F.min("answer") != F.max("answer")).alias("disagrees"),
        )
    )


def compute_answer_reliability(
    answers: DataFrame, respondents: DataFrame, forest: Forest
) -> DataFrame:
    """Measure test-retest reliability between the survey and re-interviews, per form and variable.

    Of ``n`` answer pairs, ``n_agree`` are equal, and ``kappa`` is Cohen's kappa. ``n_segment_changed`` counts
    the pairs where substituting the second answer for the first changes the segment. Counts are pre-aggregated
    per distinct value, so neither a large form nor a common answer causes data skew.
    """
    variable = F.col("variable")
    names = NUMERIC_VARIABLES + CATEGORICAL_VARIABLES
    answer_columns = {
        name: (number_of if name in NUMERIC_VARIABLES else level_of)(respondents, name)
        for name in names
    }
    survey_answers = respondents.withColumns(answer_columns).select(
        "respondent_id", "form_id", "strata", *names
    )

    def answer_struct(number: Column, level: Column) -> Column:
        return F.struct(number.alias("number"), level.alias("level"))

    def survey_answer(variable_names: tuple[str, ...]) -> Column:
        return F.coalesce(
            *(F.when(variable == name, F.col(name)) for name in variable_names)
        )

    numeric_answer = F.when(
        variable.isin(*NUMERIC_VARIABLES), as_number(F.col("answer"))
    )
    second_answer = answer_struct(
        numeric_answer,
        F.when(variable.isin(*CATEGORICAL_VARIABLES), non_blank(F.col("answer"))),
    )
    pairs = (
        get_shallowest_answers(answers)
        .select("respondent_id", "form_id", "variable", second_answer.alias("second"))
        .join(survey_answers, ["respondent_id", "form_id"])
        .withColumn(
            "first",
            answer_struct(
                survey_answer(NUMERIC_VARIABLES), survey_answer(CATEGORICAL_VARIABLES)
            ),
        )
        .withColumn(
            "agrees",
            F.expr(
                "coalesce(first.number = second.number, first.level = second.level)"
            ),
        )
        .filter("agrees IS NOT NULL")
    )
    baseline = routing.route_respondents(pairs, forest).selectExpr(
        *pairs.columns, "segment AS first_segment"
    )
    substitutions = {
        name: F.expr(
            f"IF(variable = '{name}', second.{'number' if name in NUMERIC_VARIABLES else 'level'}, {name})"
        )
        for name in names
    }
    counts_by_value = (
        routing.route_respondents(baseline.withColumns(substitutions), forest)
        .selectExpr("*", "segment IS DISTINCT FROM first_segment AS moves")
        .selectExpr("*", "stack(2, true, first, false, second) AS (is_first, value)")
        .groupBy("form_id", "variable", "value")
        .agg(
            F.expr("count_if(is_first) AS n_first"),
            F.expr("count_if(NOT is_first) AS n_second"),
            F.expr("count_if(is_first AND agrees) AS n_agree"),
            F.expr("count_if(is_first AND moves) AS n_moved"),
        )
    )
    # Cast to decimal because the products overflow a bigint at about three billion pairs.
    n = "CAST(sum(n_first) AS decimal(18))"
    chance_agreement = "sum(CAST(n_first AS decimal(18)) * n_second)"
    return counts_by_value.groupBy("form_id", "variable").agg(
        F.sum("n_first").alias("n"),
        F.sum("n_agree").alias("n_agree"),
        F.expr(
            f"try_divide(double({n} * sum(n_agree) - {chance_agreement}), double({n} * {n} - {chance_agreement})) AS kappa"
        ),
        F.sum("n_moved").alias("n_segment_changed"),
    )
