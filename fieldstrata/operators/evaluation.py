"""Evaluate the decision trees against ``known_segment``, the ground-truth label from the full survey."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstrata.operators.forest import NODE_KEY, TREE_KEY, Forest
from fieldstrata.operators.routing import (
    is_low_confidence,
    route_respondents,
    segment_or_unassigned,
)
from fieldstrata.operators.segments import is_max_within_group, share_within_group
from fieldstrata.operators.sizing import lookup
from fieldstrata.operators.versions import VERSION_KEY


def _aggregate_by_final_node(routed: DataFrame) -> DataFrame:
    """Count respondents, labelled respondents and correct assignments per final node and segment."""
    return routed.groupBy(
        F.col("model_version").alias("version_name"), *NODE_KEY, "segment"
    ).agg(
        F.count("*").alias("n"),
        F.count("known_segment").alias("n_labelled"),
        F.expr("count_if(segment = known_segment) AS n_correct"),
    )


def threshold_sweep(
    routed: DataFrame, forest: Forest, thresholds: Sequence[int]
) -> DataFrame:
    """Count low-confidence assignments and compute the accuracy of the rest, per tree and threshold (in percent)."""
    nodes = forest.nodes().selectExpr(*NODE_KEY, "struct(top_count, n_train) AS node")
    return (
        lookup(
            _aggregate_by_final_node(routed).filter("segment IS NOT NULL"),
            nodes,
            NODE_KEY,
        )
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .withColumn("flagged", is_low_confidence(F.col("threshold")))
        .groupBy(*TREE_KEY, "threshold")
        .agg(
            F.expr("sum(n) AS n_typed"),
            F.expr("sum(IF(flagged, n, 0)) AS n_flagged"),
            F.expr("sum(IF(flagged, 0, n_labelled)) AS n_checked"),
            F.expr(
                "try_divide(sum(IF(flagged, 0, n_correct)), sum(IF(flagged, 0, n_labelled))) AS accuracy"
            ),
        )
    )


def confusion_matrix(routed: DataFrame) -> DataFrame:
    """Cross-tabulate known and assigned segments per tree. On the diagonal, the shares are recall and precision."""
    return (
        routed.filter("known_segment IS NOT NULL AND tree IS NOT NULL")
        .groupBy(*TREE_KEY, "known_segment", segment_or_unassigned())
        .agg(F.count("*").alias("n"))
        .repartition(*TREE_KEY)
        .withColumn("share_of_known", share_within_group(*TREE_KEY, "known_segment"))
        .withColumn("share_of_assigned", share_within_group(*TREE_KEY, "segment"))
    )


def backtest(respondents: DataFrame, all_versions: Forest) -> DataFrame:
    """Compute coverage, accuracy and interview length for every model version in a single routing pass."""
    version_node_key = ["version_name", *NODE_KEY]
    question_counts = all_versions.nodes().selectExpr(
        *version_node_key,
        "size(array_distinct(array_compact(path.variable))) AS n_questions",
    )
    version_metrics = (
        lookup(
            _aggregate_by_final_node(route_respondents(respondents, all_versions)),
            question_counts,
            version_node_key,
        )
        .withColumn("n_typed", F.expr("IF(segment IS NULL, 0, n)"))
        .groupBy(*VERSION_KEY)
        .agg(
            *(
                F.sum(count_column).alias(count_column)
                for count_column in ("n", "n_labelled", "n_typed", "n_correct")
            ),
            F.expr(
                "try_divide(sum(n_typed * n_questions), sum(n_typed)) AS mean_questions"
            ),
        )
    )

    def compute_form_total(count_column: str) -> Column:
        # A version covers either all respondents or both strata, so the form total is the largest
        # per-version count plus the respondents that no version covers.
        return F.expr(
            f"max(IF(version_name IS NULL, 0, {count_column})) + sum(IF(version_name IS NULL, {count_column}, 0))"
        )

    result_entry = "IF(version_name IS NULL, NULL, struct(version_name, struct(n_typed, n_correct, mean_questions)))"
    form_metrics = version_metrics.groupBy("form_id").agg(
        compute_form_total("n").alias("n_respondents"),
        compute_form_total("n_labelled").alias("n_labelled"),
        F.expr(f"map_from_entries(collect_list({result_entry})) AS results"),
    )
    versions = all_versions.trees.select(*VERSION_KEY, "version_order").distinct()
    return (
        lookup(form_metrics, versions, "form_id", "inner")
        .selectExpr("*", "inline(array(results[version_name]))")
        .fillna(0, ["n_typed", "n_correct"])
        .select(
            *VERSION_KEY,
            "n_respondents",
            "n_typed",
            "n_labelled",
            "n_correct",
            F.try_divide("n_correct", "n_labelled").alias("accuracy"),
            "mean_questions",
            is_max_within_group(
                "form_id", count="n_correct", ties=F.desc("version_order")
            ).alias("is_best"),
        )
    )


def compute_segment_migration(
    respondents: DataFrame, old_forest: Forest, new_forest: Forest
) -> DataFrame:
    """Count respondents per pair of old and new segments, for the forms present in both forests."""

    def get_versions(forest: Forest, alias: str) -> DataFrame:
        return forest.trees.select(
            "form_id", F.col("version_name").alias(alias)
        ).distinct()

    version_pairs = lookup(
        get_versions(old_forest, "old_version"),
        get_versions(new_forest, "new_version"),
        "form_id",
        "inner",
    )
    old_assignments = route_respondents(respondents, old_forest).select(
        *respondents.columns, segment_or_unassigned().alias("old_segment")
    )
    transitions = route_respondents(old_assignments, new_forest).groupBy(
        "form_id", "old_segment", segment_or_unassigned().alias("new_segment")
    )
    return lookup(
        transitions.agg(F.count("*").alias("n")), version_pairs, "form_id", "inner"
    ).select(
        "form_id",
        "old_segment",
        "new_segment",
        "old_version",
        "new_version",
        "n",
        share_within_group("form_id", "old_segment").alias("share_of_old"),
    )


def question_importance(routed: DataFrame, forest: Forest) -> DataFrame:
    """Rank split variables by how many assignments would change if interviews stopped where each is first asked."""
    first_splits_expr = """filter(path, (split, place) -> array_position(path.variable, split.variable) = place + 1)"""
    stop_points = forest.nodes().selectExpr(
        *NODE_KEY, f"explode({first_splits_expr}) AS stop"
    )
    stop_points = stop_points.selectExpr(
        *NODE_KEY, "stop.variable", "stop.top_class AS instead"
    )
    final_node_counts = (
        routed.filter("segment IS NOT NULL")
        .groupBy(*NODE_KEY, "segment", "known_segment")
        .count()
    )
    importance = (
        stop_points.join(final_node_counts, list(NODE_KEY), "left")
        .groupBy("form_id", "variable")
        .agg(
            F.expr("coalesce(sum(count), 0) AS n_asked"),
            F.expr("sum(IF(instead != segment, count, 0)) AS n_changed"),
            F.expr(
                "sum(IF(known_segment = segment, count, 0) - IF(known_segment = instead, count, 0))"
            ).alias("n_correct_lost"),
        )
    )
    rank_window = Window.partitionBy("form_id").orderBy(F.desc("n_changed"), "variable")
    return importance.withColumn("position", F.row_number().over(rank_window))
