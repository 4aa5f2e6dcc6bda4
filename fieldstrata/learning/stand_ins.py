"""CART surrogate splits for respondents who cannot be routed by a node's primary split."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstrata.functions.node_ids import parent_of, node_side
from fieldstrata.functions.values import level_of, number_of
from fieldstrata.learning.binning import Binning, find_best_splits
from fieldstrata.operators import routing
from fieldstrata.operators.forest import NODE_KEY, TREE_KEY, Forest
from fieldstrata.operators.segments import explode_path_nodes
from fieldstrata.operators.sizing import lookup
from fieldstrata.variables import CATEGORICAL_VARIABLES, NUMERIC_VARIABLES

# A surrogate must be evaluated on at least this many rows, and reduce errors by more than this fraction
# relative to always taking the majority branch.
MIN_SURROGATE_ROWS = 20
MIN_ERROR_REDUCTION = 0.05


def learn_surrogate_splits(people: DataFrame, forest: Forest) -> DataFrame:
    """For each primary split, find the splits on other variables that agree with it most often.

    Returns one row per node and qualifying ``variable``, with its rule (``cut`` and ``below_left``, or ``sides``),
    its ``agreement`` with the primary split, and its ``rank`` by agreement.
    """
    binning = Binning.fit(people)
    answer_cols, (bin_sql, level_sql) = ["slot", "bin", "level"], binning.answer_in(
        "slot"
    )
    final_node_counts_df = (
        binning.with_bins(routing.route_respondents(people, forest))
        .withColumn("slot", F.explode(F.lit(list(range(len(binning.variables))))))
        .groupBy(
            *NODE_KEY,
            "slot",
            F.expr(f"{bin_sql} AS bin"),
            F.expr(f"{level_sql} AS level"),
        )
        .agg(F.count("*").alias("n"))
        .dropna("all", subset=["bin", "level"])
    )
    child_id = F.col("node_id")
    histogram_df = (
        explode_path_nodes(final_node_counts_df)
        .filter(child_id > 1)
        .withColumns({"class_no": node_side(child_id), "node_id": parent_of(child_id)})
        .groupBy(*NODE_KEY, *answer_cols, "class_no")
        .agg(F.sum("n").alias("n"))
    )
    cuts = F.get(F.lit(list(binning.cuts.values())), "slot")
    rules_df = (
        find_best_splits(
            histogram_df,
            NODE_KEY,
            2,
            lambda left, right: f"greatest({left}[0] + {right}[1], {left}[1] + {right}[0])",
        )
        .selectExpr(
            "*",
            "n_left[0] + n_right[1] AS n_same",
            "n_left[1] + n_right[0] AS n_opposite",
        )
        .selectExpr(
            "*",
            "n_same + n_opposite AS n",
            "merit / n AS agreement",
            "n_same >= n_opposite AS below_left",
        )
        .filter(f"n >= {MIN_SURROGATE_ROWS}")
        .filter(
            f"n - merit < least(n_left[0] + n_right[0], n_left[1] + n_right[1]) * {1 - MIN_ERROR_REDUCTION}D"
        )
        .withColumns(
            {
                "variable": F.get(F.lit(binning.variables), "slot"),
                "cut": F.get(cuts, "last_bin"),
            }
        )
    )
    sides_sql = """concat(
        transform(left_levels, level -> struct(level, int(NOT below_left) AS side)),
        transform(right_levels, level -> struct(level, int(below_left) AS side)))"""
    rank = F.row_number().over(
        Window.partitionBy(*NODE_KEY).orderBy(F.desc("agreement"), "variable")
    )
    return lookup(
        rules_df, forest.splits(), [*NODE_KEY, "variable"], "left_anti"
    ).select(
        *NODE_KEY,
        rank.alias("rank"),
        "variable",
        "cut",
        "below_left",
        F.expr(f"IF(cut IS NULL, map_from_entries({sides_sql}), NULL) AS sides"),
        "agreement",
        "n",
    )


def route_with_surrogates(
    people: DataFrame, forest: Forest, surrogates_df: DataFrame
) -> DataFrame:
    """Route every respondent with a matching tree to a leaf, using surrogate splits where needed.

    If an answer is missing or matches neither branch, use the best surrogate that the respondent answered, falling
    back to the branch with more training rows. ``status`` is the outcome of routing without surrogates.
    ``stand_ins_used`` lists the surrogate variables applied, in order, with ``majority`` for the fallback.
    """
    ranked_rules_sql = "array_sort(collect_list(struct(rank, variable, cut, below_left, sides)), (a, b) -> a.rank - b.rank)"
    tree_surrogates_df = (
        surrogates_df.repartition(*TREE_KEY)
        .groupBy(*NODE_KEY)
        .agg(F.expr(f"{ranked_rules_sql} AS rules"))
        .groupBy(*TREE_KEY)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(node_id, rules))) AS stand_ins"
            )
        )
    )
    side_sql = """IF(rule.cut IS NULL,
        rule.sides[levels[rule.variable]], int((numbers[rule.variable] < rule.cut) != rule.below_left))"""
    candidates_sql = f"transform(stand_ins[trip.at.node_id], rule -> struct(rule.variable, {side_sql} AS side))"
    majority_side_sql = "int(nodes[trip.at.first_child + 1].n_train > nodes[trip.at.first_child].n_train)"
    fallback_sql = f"""coalesce(
        get(filter({candidates_sql}, verdict -> verdict.side IS NOT NULL), 0),
        struct('majority' AS variable, {majority_side_sql} AS side))"""
    next_index_sql = routing.next_node_index_sql("trip.at")
    step_sql = f"""CASE
        WHEN trip.at.variable IS NULL THEN trip
        WHEN {next_index_sql} IS NOT NULL THEN named_struct('at', nodes[{next_index_sql}], 'used', trip.used)
        ELSE transform(array({fallback_sql}), best -> named_struct(
            'at', nodes[trip.at.first_child + best.side], 'used', array_append(trip.used, best.variable)))[0]
    END"""
    initial_state_sql = (
        "named_struct('at', node, 'used', CAST(array() AS array<string>))"
    )
    iterations_sql = f"array_repeat(0, IF(is_short, {forest.depth + 1} - length(bin(node.node_id)), 0))"

    def build_answer_map(
        variables: Sequence[str], get_value: Callable[[DataFrame, str], Column]
    ) -> Column:
        return F.create_map(
            *(
                col
                for name in variables
                for col in (F.lit(name), get_value(people, name))
            )
        )

    # Attach the tree and its surrogates only to rows that stopped before a leaf; both are far larger than the row.
    stopped_early = F.isnotnull("node.variable")
    routed_df = routing.walk(people, forest, "strata").withColumns(
        {
            "is_short": stopped_early,
            "nodes": F.when(stopped_early, F.col("nodes")),
            "numbers": F.when(
                stopped_early, build_answer_map(NUMERIC_VARIABLES, number_of)
            ),
            "levels": F.when(
                stopped_early, build_answer_map(CATEGORICAL_VARIABLES, level_of)
            ),
        }
    )
    return (
        lookup(
            routed_df,
            tree_surrogates_df.withColumn("is_short", F.lit(True)),
            [*TREE_KEY, "is_short"],
        )
        .withColumn(
            "arrival",
            F.expr(
                f"aggregate({iterations_sql}, {initial_state_sql}, (trip, level) -> {step_sql})"
            ),
        )
        .selectExpr(
            *people.columns,
            "tree",
            "status",
            "arrival.at.node_id",
            "arrival.at.top_class AS segment",
            "arrival.at.top_count / arrival.at.n_train AS confidence",
            "array_join(arrival.used, ',') AS stand_ins_used",
        )
    )
