"""Connected components via iterative hooking and pointer jumping, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldstrata.sources.store import set_down


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``input_edges`` has the columns ``node`` and ``other``. Each iteration repoints a node and its other parents to
    the parent of its smallest parent, halving path lengths. Every iteration is materialized, which truncates the
    lineage and lets adaptive query execution split the skewed join partition of a root with many children.
    """
    directed_edges = input_edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("parent"),
    )
    edges = directed_edges.filter("node != parent")
    while True:
        parent_aggs = F.min("parent").alias("root"), (
            F.min("parent") < F.max("parent")
        ).alias("is_torn")
        min_parents = set_down(edges.groupBy("node").agg(*parent_aggs)).rows
        grandparents = min_parents.select(
            F.col("node").alias("root"), F.col("root").alias("above")
        )
        pointers = set_down(min_parents.join(grandparents, "root", "left")).rows
        if not pointers.filter(F.col("is_torn") | F.col("above").isNotNull()).count():
            return min_parents.select("node", "root")

        new_parent = F.coalesce("above", "root").alias("parent")
        other_parents = edges.join(pointers.filter("is_torn"), "node").filter(
            "parent != root"
        )
        next_edges = pointers.select("node", new_parent).union(
            other_parents.select(F.col("parent").alias("node"), new_parent)
        )
        edges = set_down(next_edges.distinct()).rows
