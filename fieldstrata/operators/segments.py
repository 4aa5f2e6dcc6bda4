"""Reports on routed respondents: segment sizes, node traffic and answer profiles.

Each report first aggregates respondents by final node or by segment, so joins, explodes and rankings only
run on a table about the size of the trees.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstrata.functions.node_ids import parent_of, path_to
from fieldstrata.operators.forest import NODE_KEY, TREE_KEY, Forest
from fieldstrata.operators.profiling import long_answers
from fieldstrata.operators.routing import is_low_confidence, segment_or_unassigned

# Standard errors below this are treated as floating-point noise.
ERROR_EPSILON = 1e-9


def share_within_group(*group_columns: str, count: str = "n") -> Column:
    """Divide each row's count by its group total. Intended for pre-aggregated tables."""
    return F.try_divide(count, F.sum(count).over(Window.partitionBy(*group_columns)))


def is_max_within_group(
    *group_columns: str, ties: Column | str, count: str = "n"
) -> Column:
    """Flag the single row with the highest count in each group. Intended for pre-aggregated tables."""
    return (
        F.row_number().over(
            Window.partitionBy(*group_columns).orderBy(F.desc(count), ties)
        )
        == 1
    )


def explode_path_nodes(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``node_id`` on its path; ``stops_here`` flags the final node."""
    exploded_df = df.withColumn("passed", F.explode(path_to(F.col("node_id"))))
    return exploded_df.selectExpr(
        "* EXCEPT (node_id, passed)", "passed = node_id stops_here", "passed node_id"
    )


def summary(routed_df: DataFrame, keys: Sequence[str], threshold: float) -> DataFrame:
    """Count respondents (``n``), dead ends and low-confidence assignments per group and segment."""
    return routed_df.groupBy(*keys, segment_or_unassigned()).agg(
        F.count("*").alias("n"),
        F.expr("count_if(status = 'dead_end') AS n_dead_end"),
        F.count_if(is_low_confidence(threshold)).alias("n_low_confidence"),
    )


def get_tree_classes(forest: Forest) -> DataFrame:
    """Return one row per tree and class, with its ``position`` and the number of leaves that predict it."""
    return forest.trees.selectExpr(
        "*", "posexplode(ylevels) AS (place, segment)"
    ).selectExpr(
        *TREE_KEY,
        "version_name",
        "segment",
        "place + 1 AS position",
        "bigint(size(filter(nodes, node -> node.variable IS NULL AND node.top_class = segment))) AS n_leaves",
    )


def build_segment_catalog(routed_df: DataFrame, forest: Forest) -> DataFrame:
    """Return :func:`get_tree_classes` with the respondent count for each class, including zero counts."""
    segment_counts = routed_df.groupBy(*TREE_KEY, "segment").agg(
        F.count("*").alias("n_respondents")
    )
    classes = get_tree_classes(forest).drop("version_name")
    return classes.join(segment_counts, [*TREE_KEY, "segment"], "left").fillna(
        {"n_respondents": 0}
    )


def compute_node_traffic(routed_df: DataFrame, forest: Forest) -> DataFrame:
    """Count the respondents who reach and stop at each node, and compute its share of its parent's traffic."""
    count_columns = ["n_reached", "n_dead_end", "n_missing_answer"]
    node_counts = (
        explode_path_nodes(
            routed_df.groupBy(*NODE_KEY, "status").agg(F.count("*").alias("n"))
        )
        .groupBy(*NODE_KEY)
        .agg(
            F.expr("sum(n) AS n_reached"),
            F.expr(
                "sum(n) FILTER (WHERE stops_here AND status = 'dead_end') AS n_dead_end"
            ),
            F.expr(
                "sum(n) FILTER (WHERE stops_here AND status = 'missing_answer') AS n_missing_answer"
            ),
        )
    )
    nodes = forest.nodes().select(
        *NODE_KEY, parent_of(F.col("node_id")).alias("parent_id"), "variable"
    )
    node_count_entries = F.collect_list(F.struct("node_id", "n_reached")).over(
        Window.partitionBy(*TREE_KEY)
    )
    parent_count = F.try_element_at(F.map_from_entries(node_count_entries), "parent_id")
    traffic = nodes.join(node_counts, list(NODE_KEY), "left").fillna(0, count_columns)
    return traffic.withColumn(
        "share_of_parent", F.try_divide("n_reached", parent_count)
    )


def compute_question_traffic(routed_df: DataFrame, forest: Forest) -> DataFrame:
    """Per form and split variable, count the respondents who are asked it (once each) and who stop at it."""
    path_variables = "explode(array_distinct(array_compact(path.variable))) AS variable"
    questions = forest.nodes().selectExpr(*NODE_KEY, "variable AS last", path_variables)
    question_counts = questions.join(
        routed_df.groupBy(*NODE_KEY).agg(F.count("*").alias("n")),
        list(NODE_KEY),
        "left",
    ).fillna({"n": 0})
    return question_counts.groupBy("form_id", "variable").agg(
        F.expr("sum(n) AS n_asked"),
        F.expr("sum(IF(variable = last, n, 0)) AS n_stopped"),
    )


def compute_class_distribution(routed_df: DataFrame, forest: Forest) -> DataFrame:
    """Compute each class's probability and expected respondent count at every final node with assignments."""
    final_node_counts = (
        routed_df.filter("segment IS NOT NULL")
        .groupBy(*NODE_KEY)
        .agg(F.count("*").alias("n_respondents"))
    )
    return (
        forest.nodes()
        .join(final_node_counts, list(NODE_KEY))
        .selectExpr("*", "posexplode(ylevels) AS (place, segment)")
        .selectExpr(
            *NODE_KEY,
            "segment",
            "n_respondents",
            "counts[place] / n_train AS probability",
            "counts[place] / n_train * n_respondents AS expected_respondents",
            "segment = top_class AS is_top",
        )
    )


def estimate_weighted_prevalence(
    routed_df: DataFrame, domain: Sequence[str]
) -> DataFrame:
    """Estimate each segment's weighted ``share`` of a domain, with a cluster-robust standard error.

    The standard error is that of a linearised ratio estimator, assuming clusters are sampled with replacement.
    Only respondents with a segment, a ``cluster_id`` and a finite, positive ``weight`` are included. Squared
    residuals are summed directly: expanding the squares would save a join but cause catastrophic cancellation
    when clusters are similar.
    """
    is_valid = "segment IS NOT NULL AND cluster_id IS NOT NULL AND weight > 0 AND weight < double('inf')"
    # Wrap the domain columns in a struct to make the join key null-safe.
    clusters = (
        routed_df.filter(is_valid)
        .groupBy(*domain, "cluster_id", "segment")
        .agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
        .groupBy(F.struct(*domain).alias("domain"), "cluster_id")
        .agg(F.collect_list(F.struct("segment", "n", "weight")).alias("members"))
    )
    totals = (
        clusters.selectExpr("domain", "inline_outer(members)")
        .groupBy("domain", "segment")
        .agg(F.sum("n").alias("n"), F.sum("weight").alias("weight"))
        .withColumn("total", F.sum("weight").over(Window.partitionBy("domain")))
        .selectExpr("domain", "segment", "n", "total", "weight / total AS share")
    )
    residual = """aggregate(members, 0D, (sum, part) ->
        sum + part.weight / total * (double(part.segment = segment) - share))"""
    std_error = "sqrt(try_divide(n_clusters, n_clusters - 1) * squares)"
    return (
        clusters.join(totals, "domain")
        .groupBy("domain", "segment", "n", "share")
        .agg(
            F.count("*").alias("n_clusters"),
            F.expr(f"sum(pow({residual}, 2)) AS squares"),
        )
        .withColumn(
            "std_error", F.expr(f"IF({std_error} < {ERROR_EPSILON}, 0D, {std_error})")
        )
        .select("domain.*", "segment", "n", "n_clusters", "share", "std_error")
    )


def compute_answer_profiles(
    respondents: DataFrame,
    population_column: str,
    group_column: str,
    variables: Sequence[str],
) -> DataFrame:
    """Compute each categorical answer's frequency per group and its ``lift`` over the whole population.

    Totals are joined back rather than computed with a window, since dirty answers may have high cardinality.
    """
    group_keys = [population_column, group_column, "variable"]
    counts = (
        long_answers(respondents, [population_column, group_column], variables)
        .filter("value_text IS NOT NULL")
        .groupBy(*group_keys, F.col("value_text").alias("answer"))
        .agg(F.count("*").alias("n"))
    )
    totals = (
        counts.groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_in_group"),
            F.expr("min(struct(-n, answer)).answer AS mode"),
        )
        .withColumn(
            "n_overall",
            F.sum("n_in_group").over(Window.partitionBy(population_column, "variable")),
        )
    )
    overall_share = F.sum("n").over(
        Window.partitionBy(population_column, "variable", "answer")
    ) / F.col("n_overall")
    share = F.col("n") / F.col("n_in_group")
    return counts.join(totals, group_keys).select(
        *counts.columns,
        share.alias("share"),
        (share / overall_share).alias("lift"),
        F.expr("answer = mode AS is_mode"),
    )
