"""Revise existing trees with labelled survey data: recompute class counts, prune, and find new leaf splits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldstrata.functions.values import number_of
from fieldstrata.learning.binning import Binning
from fieldstrata.operators.forest import NODE_KEY, TREE_KEY, Forest
from fieldstrata.operators.routing import route_respondents
from fieldstrata.operators.segments import explode_path_nodes
from fieldstrata.operators.sizing import TASK_BYTES, estimate_source_bytes
from fieldstrata.sources.store import set_down
from fieldstrata.variables import NUMERIC_VARIABLES

# Each variable's values are partitioned into at most this many ranges of roughly equal size.
MAX_VALUE_RANGES = 4_096


def _count_labels_by_node(people: DataFrame, forest: Forest) -> DataFrame:
    """Count labelled respondents by final node and label, then explode to every node on their decision path."""
    routed_df = route_respondents(people.filter("known_segment IS NOT NULL"), forest)
    return explode_path_nodes(
        routed_df.groupBy(*NODE_KEY, "known_segment").agg(F.count("*").alias("n"))
    )


def recompute_class_counts(people: DataFrame, forest: Forest) -> DataFrame:
    """Return the stored and observed counts per node and class, flagging the majority class under each."""
    observed = _count_labels_by_node(people, forest).groupBy(
        *NODE_KEY, F.col("known_segment").alias("segment")
    )
    stored_df = forest.nodes().selectExpr(
        "*", "posexplode(ylevels) AS (class_no, segment)"
    )
    node_window = Window.partitionBy(*NODE_KEY)
    new_top_class = F.max_by("segment", F.struct("new_count", -F.col("class_no"))).over(
        node_window
    )
    return (
        stored_df.join(
            observed.agg(F.sum("n").alias("new_count")), [*NODE_KEY, "segment"], "left"
        )
        .fillna({"new_count": 0})
        .withColumns(
            {
                "is_reached": F.sum("new_count").over(node_window) > 0,
                "new_top": new_top_class,
            }
        )
        .selectExpr(
            *NODE_KEY,
            "segment",
            "counts[class_no] AS old_count",
            "new_count",
            "segment = top_class AS was_top",
            "segment = IF(is_reached, new_top, top_class) AS is_top",
        )
    )


def apply_class_counts(forest: Forest, counts_df: DataFrame) -> DataFrame:
    """Return the nodes with counts from :func:`recompute_class_counts`. Unreached nodes keep their stored counts."""
    observed_df = counts_df.groupBy(*NODE_KEY).agg(
        F.expr(
            "map_from_entries(collect_list(struct(segment, new_count))) AS observed"
        ),
        F.expr("sum(new_count) > 0 AS is_reached"),
    )
    updated_counts = F.expr(
        "IF(is_reached, transform(ylevels, segment -> observed[segment]), counts)"
    )
    return (
        forest.nodes()
        .join(observed_df, list(NODE_KEY))
        .withColumn("counts", updated_counts)
    )


def compute_pruning_decisions(people: DataFrame, forest: Forest) -> DataFrame:
    """Return each node's error counts and reduced-error pruning decision: ``split``, ``leaf`` or ``removed``.

    Respondents are aggregated once, leaving one row per node. Each tree is then folded in descending node ID
    order, so that children are always evaluated before their parent.
    """
    is_misclassified = "known_segment != top_class"
    errors_df = (
        forest.nodes()
        .join(_count_labels_by_node(people, forest), list(NODE_KEY), "left")
        .groupBy(*NODE_KEY, F.isnull("variable").alias("is_leaf"))
        .agg(
            F.expr("coalesce(sum(n), 0) AS n_reached"),
            F.expr(f"sum(IF({is_misclassified}, n, 0)) AS own_errors"),
            F.expr(f"sum(IF({is_misclassified} AND stops_here, n, 0)) AS stop_errors"),
        )
    )
    node_stats = F.struct(
        "node_id", "is_leaf", "n_reached", "own_errors", "stop_errors"
    )
    split_errors_sql = (
        "best[2 * node.node_id] + best[2 * node.node_id + 1] + node.stop_errors"
    )
    min_errors_sql = f"""aggregate(nodes, CAST(map() AS map<bigint, bigint>), (best, node) ->
        map_concat(best, map(node.node_id, least(node.own_errors, {split_errors_sql}))))"""
    is_descendant = "node_id != stop AND startswith(bin(node_id), bin(stop))"
    decision_sql = f"""CASE
        WHEN exists(stops, stop -> {is_descendant}) THEN 'removed'
        WHEN array_contains(stops, node_id) THEN 'leaf'
        ELSE 'split'
    END"""
    return (
        errors_df.groupBy(*TREE_KEY)
        .agg(F.sort_array(F.collect_list(node_stats), asc=False).alias("nodes"))
        .withColumn("best", F.expr(min_errors_sql))
        .withColumn(
            "stops",
            F.expr(
                "filter(nodes, node -> node.own_errors = best[node.node_id]).node_id"
            ),
        )
        .selectExpr("*", "inline(nodes)")
        .selectExpr(
            *NODE_KEY,
            "n_reached",
            "own_errors",
            "best[node_id] AS best_errors",
            f"{decision_sql} AS fate",
        )
    )


def apply_pruning(forest: Forest, decisions_df: DataFrame) -> DataFrame:
    """Return the nodes retained by :func:`compute_pruning_decisions`, converting pruned splits to leaves."""
    retained_df = forest.nodes().join(
        decisions_df.filter("fate != 'removed'"), list(NODE_KEY)
    )
    rule_cols = ("variable", "cut", "below_left", "sides")
    return retained_df.withColumns(
        {name: F.when(F.col("fate") == "split", F.col(name)) for name in rule_cols}
    )


def find_best_leaf_splits(people: DataFrame, forest: Forest) -> DataFrame:
    """Find the exact threshold that maximises Gini purity for each leaf and numeric variable.

    Every distinct value is evaluated, which requires cumulative class counts in value order. To avoid sorting
    a large leaf in a single task, the values are range-partitioned. Per-range totals give each range its
    starting offsets, and the ranges are then scanned in parallel.
    """
    labelled_df = people.filter("known_segment IS NOT NULL")
    n_ranges = min(2 + estimate_source_bytes(people) // TASK_BYTES, MAX_VALUE_RANGES)
    binning = Binning.fit(labelled_df, n_ranges, NUMERIC_VARIABLES, categorical=())
    value_structs = (
        F.struct(
            F.lit(name).alias("variable"),
            number_of(people, name).alias("cut"),
            F.col("bins")[slot].alias("span"),
        )
        for slot, name in enumerate(binning.variables)
    )
    split_key = [*NODE_KEY, "variable"]
    counts_df, _ = set_down(
        binning.with_bins(
            route_respondents(labelled_df, forest).filter("status = 'leaf'")
        )
        .select(*NODE_KEY, "known_segment", F.inline(F.array(*value_structs)))
        .dropna()
        .groupBy(*split_key, "span", "cut", "known_segment")
        .agg(F.count("*").cast("double").alias("n"))
    )

    # Each side's score is sum(count^2) / size. In descending value order, n more rows of a class add `squares`
    # to that sum on the upper side; `products` is used to derive the same sum for the lower side.
    increments = {
        "squares": F.expr("n * (2 * class_above + n)"),
        "products": F.expr("n * class_total"),
    }
    cumsum_cols = ("n", *increments)

    split_window = Window.partitionBy(*split_key)
    class_window = Window.partitionBy(*split_key, "known_segment")
    higher_ranges_window = split_window.orderBy(F.desc("span")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    class_state = F.struct("known_segment", F.struct("class_above", "class_total"))
    offsets_df = (
        counts_df.groupBy(*split_key, "span", "known_segment")
        .agg(F.sum("n").alias("n"))
        .repartition(*split_key)
        .withColumn(
            "class_above",
            F.sum("n").over(class_window.orderBy(F.desc("span"))) - F.col("n"),
        )
        .withColumn("class_total", F.sum("n").over(class_window))
        .withColumns(increments)
        .withColumn(
            "start",
            F.struct(
                *(
                    F.sum(name).over(higher_ranges_window).alias(name)
                    for name in cumsum_cols
                )
            ),
        )
        .withColumn(
            "total",
            F.struct(
                *(
                    F.sum(name).over(split_window).alias(name)
                    for name in ("n", "squares")
                )
            ),
        )
        .groupBy(*split_key, "span", "start", "total")
        .agg(F.map_from_entries(F.collect_list(class_state)).alias("classes"))
    )

    range_window = Window.partitionBy(*split_key, "span").orderBy(F.desc("cut"))
    range_class_window = Window.partitionBy(
        *split_key, "span", "known_segment"
    ).orderBy(F.desc("cut"))
    class_above = F.expr("classes[known_segment].class_above - n") + F.sum("n").over(
        range_class_window
    )
    upper_sums = {
        f"upper_{name}": F.expr(f"nvl(start.{name}, 0)")
        + F.sum(name).over(range_window)
        for name in cumsum_cols
    }
    lower_score = (
        "(total.squares - 2 * upper_products + upper_squares) / (total.n - upper_n)"
    )
    return (
        counts_df.join(offsets_df.hint("merge"), [*split_key, "span"])
        .withColumns(
            {
                "class_above": class_above,
                "class_total": F.expr("classes[known_segment].class_total"),
            }
        )
        .withColumns(increments)
        .withColumns(upper_sums)
        .filter("upper_n < total.n")
        .withColumn(
            "purity", F.expr(f"(upper_squares / upper_n + {lower_score}) / total.n")
        )
        .groupBy(
            *split_key,
            F.expr("bigint(total.n) AS n"),
            F.expr("total.squares / pow(total.n, 2) AS purity_before"),
        )
        .agg(F.max(F.struct("purity", "cut")).alias("best"))
        .selectExpr(
            *split_key,
            "n",
            "purity_before",
            "greatest(best.purity, purity_before) AS purity_after",
            "best.cut",
        )
    )
