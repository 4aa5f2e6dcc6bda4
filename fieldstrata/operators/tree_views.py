"""Human-readable views of decision trees: nodes, paths, rules, variables and diagrams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstrata.functions.node_ids import parent_of, path_to, preorder_key
from fieldstrata.operators.versions import VERSION_KEY
from fieldstrata.variables import LOCATION

FILE_NODE_KEY = ("file_id", "node_id")


def side_levels_sql(split: str, side: str) -> str:
    """Return SQL for the levels that a categorical split routes to the given side, in model file order."""
    return f"map_keys(map_filter({split}.sides, (level, goes) -> goes <=> {side}))"


def is_below_cut_sql(split: str, side: str) -> str:
    """Return SQL that tests whether the given side of a numeric split takes the values below the cut point."""
    return f"({split}.below_left = ({side} = 0))"


def format_cut_sql(split: str) -> str:
    """Return SQL that formats a cut point as a plain decimal. Spark prints large and small doubles in scientific notation."""
    return f"format_number({split}.cut, '0.{'#' * 20}')"


def flatten_split_rules(nodes: DataFrame) -> DataFrame:
    """Flatten each node's split into columns, with its training sample size, majority class and confidence."""

    def levels_column_sql(side: str, prefix: str) -> str:
        return f"array_join({side_levels_sql('split', side)}, '|') AS {prefix}_levels"

    return nodes.selectExpr("*", "struct(sides) AS split").selectExpr(
        *FILE_NODE_KEY,
        *VERSION_KEY,
        "tree",
        "variable IS NULL AS is_leaf",
        "variable",
        "CASE WHEN below_left THEN '<' WHEN NOT below_left THEN '>=' WHEN sides IS NOT NULL THEN 'in' END left_test",
        "cut",
        levels_column_sql("0", "left"),
        levels_column_sql("1", "right"),
        levels_column_sql("NULL", "absent"),
        "n_train",
        "top_class AS segment",
        "try_divide(top_count, n_train) AS confidence",
    )


def compute_node_positions(nodes: DataFrame) -> DataFrame:
    """Compute each node's parent, path, ancestor split variables, preorder position and leaf count."""
    leaf_counts = (
        nodes.filter("variable IS NULL")
        .select("file_id", F.explode(path_to(F.col("node_id"))).alias("node_id"))
        .groupBy(*FILE_NODE_KEY)
        .agg(F.count("*").alias("n_leaves"))
    )
    node_paths = nodes.select(
        *FILE_NODE_KEY,
        parent_of(F.col("node_id")).alias("parent_id"),
        "depth",
        F.expr("array_join(CAST(path.node_id AS array<string>), '/') AS path"),
        F.expr("array_join(turns.split.variable, '/') AS asked"),
    )
    preorder_window = Window.partitionBy("file_id").orderBy(preorder_key("node_id"))
    return node_paths.withColumn("position", F.row_number().over(preorder_window)).join(
        leaf_counts, list(FILE_NODE_KEY)
    )


def compute_leaf_conditions(nodes: DataFrame) -> DataFrame:
    """Compute the condition for each leaf and variable on its path: ``at_least <= x < below`` or the allowed ``levels``."""
    is_below_sql = is_below_cut_sql("split", "side")
    common_levels_sql = "aggregate(allowed, get(allowed, 0), (kept, levels) -> array_intersect(kept, levels))"
    return (
        nodes.filter("variable IS NULL")
        .selectExpr(*FILE_NODE_KEY, "top_class AS segment", "inline(turns)")
        .groupBy(*FILE_NODE_KEY, "split.variable", "segment")
        .agg(
            F.expr(f"max(split.cut) FILTER (WHERE NOT {is_below_sql}) AS at_least"),
            F.expr(f"min(split.cut) FILTER (WHERE {is_below_sql}) AS below"),
            F.expr(f"collect_list({side_levels_sql('split', 'side')}) AS allowed"),
        )
        .selectExpr(
            "* EXCEPT (allowed)", f"array_join({common_levels_sql}, '|') AS levels"
        )
    )


def summarize_variable_usage(nodes: DataFrame) -> DataFrame:
    """Summarize each split variable per dataset version: rank by name, split count, tree count and minimum depth."""
    usage = (
        nodes.filter("variable IS NOT NULL")
        .groupBy(*VERSION_KEY, "variable")
        .agg(
            F.count("*").alias("n_splits"),
            F.count_distinct("tree").alias("n_trees"),
            F.min("depth").alias("min_depth"),
        )
    )
    position = F.row_number().over(Window.partitionBy(*VERSION_KEY).orderBy("variable"))
    return usage.select(
        *VERSION_KEY,
        "variable",
        position.alias("position"),
        "n_splits",
        "n_trees",
        "min_depth",
    )


def edge_label() -> Column:
    """Return the split condition on the edge from a node's parent, or null for a root."""
    split = "try_element_at(turns, -1).split"
    side = "try_element_at(turns, -1).side"
    numeric_label_sql = f"concat(IF({is_below_cut_sql(split, side)}, '< ', '>= '), {format_cut_sql(split)})"
    return F.expr(
        f"coalesce({numeric_label_sql}, array_join({side_levels_sql(split, side)}, ', '))"
    )


def merge_trees(
    nodes: DataFrame, caption: Column | None = None, edge: Column | None = None
) -> DataFrame:
    """Merge each version's trees into one, numbered in preorder. Strata become subtrees of a location root, rural first.

    By default a node's caption is its variable or class, and an edge shows its cut point or levels.
    """
    caption = F.coalesce("variable", "top_class") if caption is None else caption
    edge = edge_label() if edge is None else edge
    is_stratified = F.col("tree") != "single"
    labelled_nodes = nodes.select(
        *VERSION_KEY,
        "tree",
        "node_id",
        (F.col("depth") + is_stratified.cast("int")).alias("depth"),
        caption.alias("caption"),
        F.when(F.col("node_id") > 1, edge)
        .when(is_stratified, F.col("tree"))
        .alias("edge_label"),
    )
    root_sql = f"struct('merged' tree, 0L node_id, 0 depth, '{LOCATION}' caption, string(NULL) edge_label)"
    node_sql = "struct(tree, node_id, depth, caption, edge_label)"
    merged_nodes = labelled_nodes.selectExpr(
        *VERSION_KEY,
        f"inline(IF(tree = 'rural' AND node_id = 1, array({root_sql}, {node_sql}), array({node_sql})))",
    )
    # The tree roles sort alphabetically into display order: merged, rural, urban.
    preorder_window = Window.partitionBy(*VERSION_KEY).orderBy(
        "tree", preorder_key("node_id")
    )
    # In preorder, a parent immediately precedes its first child.
    sibling_window = Window.partitionBy(
        *VERSION_KEY, F.expr("IF(node_id = 1, NULL, struct(tree, node_id div 2))")
    )
    return (
        merged_nodes.withColumn("position", F.row_number().over(preorder_window))
        .withColumn(
            "parent_position",
            F.nullif(F.min("position").over(sibling_window) - 1, F.lit(0)),
        )
        .select(
            *VERSION_KEY,
            "tree",
            "node_id",
            "position",
            "parent_position",
            "depth",
            "caption",
            "edge_label",
        )
    )


def render_mermaid(
    merged_nodes: DataFrame, keys: Sequence[str] = VERSION_KEY
) -> DataFrame:
    """Render each tree from :func:`merge_trees` as a Mermaid flowchart in the ``diagram`` column."""

    def escape_label_sql(column: str) -> str:
        return f"""replace(replace(replace({column}, '"', '#quot;'), '<', '#lt;'), chr(10), '<br/>')"""

    node_sql = (
        f"""format_string('  n%d["%s"]', position, {escape_label_sql("caption")})"""
    )
    edge_sql = f"""format_string('  n%d -->|"%s"| n%d', parent_position, {escape_label_sql("edge_label")}, position)"""
    lines_sql = (
        f"concat_ws(chr(10), {node_sql}, IF(parent_position IS NULL, NULL, {edge_sql}))"
    )
    sorted_lines_sql = (
        f"sort_array(collect_list(struct(position, {lines_sql} AS lines))).lines"
    )
    return merged_nodes.groupBy(*keys).agg(
        F.expr(f"concat_ws(chr(10), 'flowchart TD', {sorted_lines_sql}) AS diagram")
    )
