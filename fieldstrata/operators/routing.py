"""Route respondents through classification trees.

Each respondent is joined to the single row that holds their tree, followed by one projection per tree level.
The whole traversal compiles into the scan stage, with no shuffle and no Python UDFs. The size of the query
plan depends on tree depth, not on the number of trees or nodes.

During traversal, every answer is encoded as a double: either the numeric value or the level's index in the
tree's list of levels (-1 for an unknown level). A missing answer is null.
"""

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstrata.functions.evaluation_order import evaluate_once
from fieldstrata.functions.names import quoted, string_array_sql
from fieldstrata.functions.values import level_of, number_of
from fieldstrata.operators.forest import Forest
from fieldstrata.operators.sizing import lookup
from fieldstrata.variables import STRATA

FORM_KEY = ("form_id",)
UNASSIGNED = "unassigned"

# Confidence percentage below which the standard reports flag an assignment as low-confidence.
REPORT_THRESHOLD = 57

_SPLIT_ANSWER_SQL = "get(_answers, {split}.slot)"
_OTHER_STRATUM = ""

# More steps than this would make a generated Java method too large for the JIT compiler.
_STEPS_PER_METHOD = 4


def next_node_index_sql(split: str, answer: str = _SPLIT_ANSWER_SQL) -> str:
    """Return SQL for the next node's index in ``nodes``, or null if the answer is missing or has no branch."""
    answer = answer.format(split=split)
    return (
        f"get({split}.branches, coalesce(int({answer} >= {split}.cut), int({answer})))"
    )


def traverse_tree(
    df: DataFrame, depth: int, answer: str = _SPLIT_ANSWER_SQL
) -> DataFrame:
    """Traverse each row's ``nodes`` from the root, adding the final ``node`` and its ``status``."""
    next_node = F.expr(
        f"coalesce(get(nodes, {next_node_index_sql('node', answer)}), node)"
    )
    df = df.withColumn("node", F.expr("nodes[0]"))
    for remaining_steps in reversed(range(depth)):
        df = df.withColumn(
            "node",
            (
                next_node
                if remaining_steps % _STEPS_PER_METHOD
                else evaluate_once(next_node)
            ),
        )
    status = f"""CASE
        WHEN node IS NULL THEN 'no_model'
        WHEN node.variable IS NULL THEN 'leaf'
        WHEN {answer.format(split="node")} IS NULL THEN 'missing_answer'
        ELSE 'dead_end'
    END"""
    return df.withColumn("status", F.expr(status))


def walk(
    respondents: DataFrame,
    forest: Forest,
    stratum: str,
    match: Sequence[str] = FORM_KEY,
) -> DataFrame:
    """Return respondents with their full tree, final ``node`` and ``status``, for downstream operators.

    An unstratified tree applies to every stratum. Variables missing from ``respondents`` count as unanswered.
    """
    # A variable gets one slot per split type, since it may be numeric in one tree and categorical in another.
    numeric_position = (
        f"array_position({string_array_sql(forest.numeric)}, node.variable)"
    )
    categorical_position = (
        f"array_position({string_array_sql(forest.categorical)}, node.variable)"
    )
    slot = f"int(IF(node.cut IS NULL, {len(forest.numeric)} + {categorical_position}, {numeric_position})) - 1"
    applicable_strata = f"IF(tree = 'single', {string_array_sql([*STRATA, _OTHER_STRATUM])}, array(tree))"
    trees = forest.trees.selectExpr(
        *match,
        "version_name AS model_version",
        "tree",
        "ylevels",
        f"transform({string_array_sql(forest.categorical)}, variable -> xlevels[variable]) AS _levels",
        f"""transform(nodes, node -> struct(
            node.node_id, node.variable, {slot} AS slot, node.cut, node.branches, node.first_child,
            node.counts, node.n_train, node.top_count, node.top_class)) AS nodes""",
    ).withColumn("_stratum", F.explode(F.expr(applicable_strata)))

    def encode_answer(slot: int, variable: str) -> Column:
        if variable not in respondents.columns:
            return F.lit(None)
        if slot < len(forest.numeric):
            return number_of(respondents, variable)
        levels = F.expr(f"_levels[{slot - len(forest.numeric)}]")
        return F.array_position(levels, level_of(respondents, variable)) - 1

    normalized_stratum = F.expr(
        f"IF({stratum} IN {STRATA}, {stratum}, '{_OTHER_STRATUM}')"
    )
    answers = F.array(
        *starmap(encode_answer, enumerate(forest.numeric + forest.categorical))
    ).cast("array<double>")
    joined_df = lookup(
        respondents.withColumn("_stratum", normalized_stratum),
        trees,
        [*match, "_stratum"],
    )
    return traverse_tree(joined_df.withColumn("_answers", answers), forest.depth)


def outcome_columns_sql(settle_dead_ends: bool = True) -> list[str]:
    """Return SQL for the output columns of a traversal, derived from ``node`` and ``status``."""
    is_assigned = (
        "status IN ('leaf', 'dead_end')" if settle_dead_ends else "status = 'leaf'"
    )
    return [
        "node",
        "node.node_id",
        "status",
        f"IF({is_assigned}, node.top_class, NULL) AS segment",
        f"IF({is_assigned}, try_divide(node.top_count, node.n_train), NULL) AS confidence",
    ]


def route_respondents(
    respondents: DataFrame,
    forest: Forest,
    stratum: str = "strata",
    *,
    settle_dead_ends: bool = True,
    match: Sequence[str] = FORM_KEY,
) -> DataFrame:
    """Route each respondent through the tree for their ``form_id`` and stratum.

    Answers may be typed values or strings. Adds ``model_version``, ``tree``, the final ``node`` and its
    ``node_id``, ``status``, ``segment`` and ``confidence``. The status is one of:

    * ``leaf``: the segment is the leaf's top class.
    * ``dead_end``: the split has no branch for the answer. If ``settle_dead_ends`` is true, the segment is
      the top class of that split.
    * ``missing_answer``: the answer is null, NaN or blank, or is non-numeric at a numeric split.
    * ``no_model``: there is no tree for this form and stratum.

    ``match`` lists the join keys between respondents and trees. If the forest holds several versions of a
    form's trees, each respondent gets one row per version unless ``match`` includes ``version_name``.
    """
    output_columns = ["model_version", "tree", *outcome_columns_sql(settle_dead_ends)]
    return walk(respondents, forest, stratum, match).selectExpr(
        *map(quoted, respondents.columns), *output_columns
    )


def is_low_confidence(percent: Column | float) -> Column:
    """Check whether a routed respondent has a segment with a confidence below ``percent``.

    Counts are compared rather than proportions, because ``0.57 * 100 < 57`` holds in floating point.
    """
    return F.col("segment").isNotNull() & (
        F.expr("100 * node.top_count") < F.col("node.n_train") * percent
    )


def segment_or_unassigned() -> Column:
    return F.coalesce("segment", F.lit(UNASSIGNED)).alias("segment")


def answer_at_final_node(routed_df: DataFrame, forest: Forest) -> Column:
    """Return a routed respondent's raw answer to the question at their final node, cast to a string."""
    answer_columns = [
        name
        for name in forest.numeric + forest.categorical
        if name in routed_df.columns
    ]
    answers = (
        F.when(F.col("node.variable") == name, F.col(quoted(name)).cast("string"))
        for name in answer_columns
    )
    return F.coalesce(*answers, F.expr("string(NULL)"))


def find_dead_ends(
    respondents: DataFrame, forest: Forest, stratum: str = "strata"
) -> DataFrame:
    """Return respondents whose answer has no branch, with that ``answer``, the ``cause`` and their segment."""
    cause = f"IF({_SPLIT_ANSWER_SQL.format(split='node')} < 0, 'unknown_level', 'absent_level') AS cause"
    return (
        walk(respondents, forest, stratum)
        .filter("status = 'dead_end'")
        .selectExpr(
            *map(quoted, respondents.columns),
            "tree",
            *outcome_columns_sql(),
            "node.variable",
            cause,
        )
        .withColumn("answer", answer_at_final_node(respondents, forest))
    )


def compute_unfinished_probabilities(
    respondents: DataFrame, forest: Forest, stratum: str = "strata"
) -> DataFrame:
    """Compute a ``probability`` for each ``segment`` of the tree for respondents who stop before a leaf.

    Where an answer is missing or has no branch, the respondent's weight is divided between both children in
    proportion to their training row counts. Their other answers are still used at deeper splits.
    """
    child_index = "nodes[part.place].first_child"
    next_index = next_node_index_sql("nodes[part.place]")
    siblings_total = f"nodes[{child_index}].n_train + nodes[{child_index} + 1].n_train"
    next_weighted_nodes = f"""CASE
        WHEN {child_index} IS NULL THEN array(part)
        WHEN {next_index} IS NOT NULL THEN array(named_struct('place', {next_index}, 'weight', part.weight))
        ELSE transform(array({child_index}, {child_index} + 1), place -> named_struct(
            'place', place, 'weight', part.weight * nodes[place].n_train / ({siblings_total})))
    END"""
    weighted_leaves = f"""aggregate(
        sequence(length(bin(node.node_id)), length(bin(element_at(nodes, -1).node_id)) - 1),
        array(named_struct('place', int(array_position(nodes.node_id, node.node_id)) - 1, 'weight', 1D)),
        (parts, level) -> flatten(transform(parts, part -> {next_weighted_nodes})))"""
    class_probabilities = """transform(ylevels, (segment, class_no) -> named_struct(
        'segment', segment,
        'probability', aggregate(leaves, 0D, (total, leaf) ->
            total + leaf.weight * nodes[leaf.place].counts[class_no] / nodes[leaf.place].n_train)))"""
    return (
        walk(respondents, forest, stratum)
        .filter("node.variable IS NOT NULL")
        .withColumn("leaves", F.expr(weighted_leaves))
        .selectExpr(
            *map(quoted, respondents.columns),
            "tree",
            "bigint(size(leaves)) n_leaves",
            f"inline({class_probabilities})",
        )
    )
