"""Questionnaire diagrams with question and choice labels, and optional respondent counts per branch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldstrata.operators import tree_views
from fieldstrata.operators.forest import NODE_KEY, TREE_KEY, Forest
from fieldstrata.operators.questionnaire import LOW_CONFIDENCE_SUFFIX
from fieldstrata.operators.sizing import lookup

_CLASS_SHARES_SQL = """array_join(
    zip_with(ylevels, counts, (segment, n) -> concat(segment, ': ', int(round(100 * n / n_train)), '%')), chr(10))"""


def build_form_diagram(
    forest: Forest,
    fields: DataFrame,
    choices: DataFrame,
    *,
    detailed: bool = False,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Build each form's merged tree, labelled from its nodes' ``fields`` and ``choices``.

    Low-confidence leaves are marked. The ``detailed`` view adds every class's share to each leaf. If per-node
    ``traffic`` is provided, each edge label also shows the number of respondents who took that branch.
    """
    node_labels = fields.select(*NODE_KEY, "label", "is_unsure")
    ordered_labels = F.expr(
        "array_join(sort_array(collect_list(struct(row_id, label))).label, ', ') AS answers"
    )
    answer_labels = choices.groupBy(*TREE_KEY, F.col("next_node").alias("node_id")).agg(
        ordered_labels
    )
    nodes = lookup(
        lookup(forest.nodes(), node_labels, NODE_KEY), answer_labels, NODE_KEY
    )
    edge_label = F.coalesce("answers", tree_views.edge_label())
    if traffic is not None:
        nodes = nodes.join(traffic.select(*NODE_KEY, "n_reached"), list(NODE_KEY))
        edge_label = F.format_string("%s (%d)", edge_label, "n_reached")
    leaf_lines = [
        f"concat(label, IF(is_unsure, '{LOW_CONFIDENCE_SUFFIX}', ''))",
        *([_CLASS_SHARES_SQL] if detailed else []),
    ]
    caption = F.expr(
        f"IF(variable IS NULL, concat_ws(chr(10), {', '.join(leaf_lines)}), label)"
    )
    return tree_views.merge_trees(nodes, caption, edge_label)
