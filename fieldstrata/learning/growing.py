"""Train many classification trees at once, with one pass over the data per tree level.

MLlib trains one tree per fit and does not support missing values. Here each pass computes class counts per
frontier node and bin or level for all trees together, so cross-validation or a search over feature subsets takes
as many passes as a single tree. Respondents with a missing answer stop at the split, as they do during routing.
Only the best split of each node is collected to the driver.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Container, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fieldstrata.functions.evaluation_order import evaluate_once
from fieldstrata.functions.names import string_array_sql
from fieldstrata.learning.binning import Binning, find_best_splits, total
from fieldstrata.operators.keyed import latest
from fieldstrata.operators.sizing import (
    collect_distinct_names,
    lookup,
    ensure_parallelism,
)
from fieldstrata.session import cached, run_concurrently
from fieldstrata.variables import Variables

# Maximum tree depth supported by the model file format.
MAX_DEPTH = 30
MIN_LEAF_ROWS = 7

# Gains below this are floating-point noise.
MIN_GAIN = 1e-6

_NODE_TYPE = pa.struct(
    {
        "node_id": pa.int64(),
        "top_class": pa.int32(),
        "open_slots": pa.list_(pa.int32()),
        "first_child": pa.int32(),
        "slot": pa.int32(),
        "last_bin": pa.int32(),
        "left_levels": pa.list_(pa.string()),
        "right_levels": pa.list_(pa.string()),
    }
)
_TREE_SCHEMA = pa.schema(
    {"tree_no": pa.int32(), "part": pa.int32(), "nodes": pa.list_(_NODE_TYPE)}
)


class Split(NamedTuple):
    """A split rule. Bins up to ``last_bin`` go left. Levels not seen at the node belong to neither side."""

    slot: int
    last_bin: int | None
    left_levels: list[str]
    right_levels: list[str]
    gain: float


class Score(NamedTuple):
    n_rows: int = 0
    n_correct: int = 0


@dataclass(frozen=True)
class Tree:
    """A tree trained on the folds in ``parts`` that may split on ``variables`` (all of them by default).

    ``counts`` holds the class counts of every node and ``splits`` the rule of every internal node, keyed by node ID.
    """

    parts: Collection[int]
    variables: Collection[str] | None = None
    counts: dict[int, list[int]] = field(default_factory=dict)
    splits: dict[int, Split] = field(default_factory=dict)

    def cut_to(self, depth: int) -> "Tree":
        """Return the tree truncated to ``depth``, equivalent to training with that maximum depth."""
        return replace(
            self,
            counts={
                node_id: counts
                for node_id, counts in self.counts.items()
                if node_id < 2 ** (depth + 1)
            },
            splits={
                node_id: split
                for node_id, split in self.splits.items()
                if node_id < 2**depth
            },
        )


@dataclass(frozen=True)
class TrainingData:
    """Labelled respondents encoded as ``part``, ``class_no``, ``bins`` and ``levels`` columns."""

    rows: DataFrame
    binning: Binning
    classes: list[str]
    sizes: Counter

    def grow(self, tree_specs: Sequence[Tree], max_depth: int) -> list[Tree]:
        """Train each tree using the Gini criterion. A tree with no training rows stays empty."""
        if not 0 <= max_depth <= MAX_DEPTH:
            raise ValueError(f"the depth must be from 0 to {MAX_DEPTH}")
        trees = [
            replace(spec, counts=self._root(spec), splits={}) for spec in tree_specs
        ]
        for depth in range(max_depth):
            if not any(
                node_id >= 2**depth for tree in trees for node_id in tree.counts
            ):
                break
            for best in self._best_splits(trees, depth, max_depth - 1):
                tree = trees[best.tree_no]
                tree.splits[best.node_id] = Split(
                    *(best[name] for name in Split._fields)
                )
                tree.counts.update(
                    {2 * best.node_id: best.n_left, 2 * best.node_id + 1: best.n_right}
                )
        return trees

    def score(self, eval_pairs: Sequence[tuple[Tree, Collection[int]]]) -> list[Score]:
        """Count the rows and correct predictions for each pair of a tree and its evaluation folds."""
        trees = [replace(tree, parts=parts) for tree, parts in eval_pairs]
        depth = max(
            (node_id.bit_length() for tree in trees for node_id in tree.splits),
            default=0,
        )
        scores = self._walk(trees, depth).groupBy("tree_no")
        scores = scores.agg(
            F.count("*"), F.expr("count_if(get(nodes, place).top_class = class_no)")
        )
        scores_by_tree = {
            tree_no: Score(*counts) for tree_no, *counts in scores.collect()
        }
        return [scores_by_tree.get(tree_no, Score()) for tree_no in range(len(trees))]

    def as_model(self, tree: Tree) -> dict:
        """Convert the tree to a dict in the model file format."""
        seen_classes = [k for k, n in enumerate(tree.counts[1]) if n]
        levels = defaultdict(set)
        for split in tree.splits.values():
            levels[self.binning.variables[split.slot]].update(
                split.left_levels, split.right_levels
            )
        xlevels = {
            variable: sorted(names) for variable, names in levels.items() if names
        }
        model = {
            "ylevels": [self.classes[k] for k in seen_classes],
            "xlevels": xlevels,
            "csplit": [],
            "nodes": [],
        }
        for node_id, counts in sorted(tree.counts.items()):
            node = {
                "id": node_id,
                "var": "<leaf>",
                "counts": [counts[k] for k in seen_classes],
            }
            if split := tree.splits.get(node_id):
                node["var"] = variable = self.binning.variables[split.slot]
                if variable in self.binning.cuts:
                    node |= {
                        "ncat": -1,
                        "index": self.binning.cuts[variable][split.last_bin],
                    }
                else:
                    codes = dict.fromkeys(split.left_levels, 1) | dict.fromkeys(
                        split.right_levels, 3
                    )
                    model["csplit"].append(
                        [codes.get(level, 2) for level in xlevels[variable]]
                    )
                    node |= {
                        "ncat": len(xlevels[variable]),
                        "index": len(model["csplit"]),
                    }
            model["nodes"].append(node)
        return model

    def _root(self, tree: Tree) -> dict[int, list[int]]:
        counts = [
            sum(self.sizes[part, k] for part in tree.parts)
            for k in range(len(self.classes))
        ]
        return {1: counts} if any(counts) else {}

    def _walk(
        self, trees: Sequence[Tree], n_steps: int, frontier_nodes: Container[int] = ()
    ) -> DataFrame:
        """Route each row through every tree that uses its fold. ``place`` is the index in ``nodes`` it reaches.

        A node's ``open_slots`` lists the feature indices that are candidates for splitting it.
        """
        tree_table = []
        for tree_no, tree in enumerate(trees):
            index_by_id = {
                node_id: index for index, node_id in enumerate(sorted(tree.counts))
            }
            allowed_variables = (
                self.binning.variables if tree.variables is None else tree.variables
            )
            slots = [
                self.binning.variables.index(variable) for variable in allowed_variables
            ]
            nodes = [
                {
                    "node_id": node_id,
                    "top_class": counts.index(max(counts)),
                    "first_child": index_by_id.get(2 * node_id),
                }
                | {"open_slots": slots if node_id in frontier_nodes else None}
                | (tree.splits[node_id]._asdict() if node_id in tree.splits else {})
                for node_id, counts in sorted(tree.counts.items())
            ]
            tree_table += [
                {"tree_no": tree_no, "part": part, "nodes": nodes}
                for part in tree.parts
            ]
        tree_table = self.rows.sparkSession.createDataFrame(
            pa.Table.from_pylist(tree_table, _TREE_SCHEMA)
        )
        routed_df = lookup(self.rows, tree_table, "part", "inner").withColumn(
            "place", F.lit(0)
        )

        node_sql = "get(nodes, place)"
        bin_sql, level_sql = self.binning.answer_in(f"{node_sql}.slot")
        side_sql = f"""CASE
            WHEN {node_sql}.last_bin IS NOT NULL THEN int({bin_sql} > {node_sql}.last_bin)
            WHEN array_contains({node_sql}.left_levels, {level_sql}) THEN 0
            WHEN array_contains({node_sql}.right_levels, {level_sql}) THEN 1
        END"""
        next_index = evaluate_once(
            F.expr(f"coalesce({node_sql}.first_child + {side_sql}, place)")
        )
        for _ in range(n_steps):
            routed_df = routed_df.withColumn("place", next_index)
        return routed_df

    def _best_splits(
        self, trees: Sequence[Tree], depth: int, n_steps: int
    ) -> list[Row]:
        """Find the best split per node at ``depth``. All depths share ``n_steps`` so Spark reuses its generated code."""
        node_key, (bin_sql, level_sql) = ["tree_no", "node_id"], self.binning.answer_in(
            "slot"
        )
        node_exprs = (
            "get(nodes, place).node_id AS node_id",
            "explode(get(nodes, place).open_slots) AS slot",
        )
        histogram_df = (
            self._walk(trees, n_steps, range(2**depth, 2 ** (depth + 1)))
            .selectExpr("tree_no", "class_no", "bins", "levels", *node_exprs)
            .groupBy(
                *node_key,
                "slot",
                "class_no",
                F.expr(f"{bin_sql} AS bin"),
                F.expr(f"{level_sql} AS level"),
            )
            .agg(F.count("*").alias("n"))
            .dropna("all", subset=["bin", "level"])
        )
        splits_df = find_best_splits(
            histogram_df, node_key, len(self.classes), _gain_sql
        ).withColumnRenamed("merit", "gain")
        return (
            latest(splits_df, node_key, ["gain", "slot", "ordering"])
            .filter(F.col("gain") > MIN_GAIN)
            .collect()
        )


def _purity_sql(counts: str) -> str:
    """Return SQL for ``size * (1 - Gini impurity)``, which is null for a group below the minimum leaf size."""
    return f"IF({total(counts)} >= {MIN_LEAF_ROWS}, {total(counts, 'pow(n, 2)')} / {total(counts)}, NULL)"


def _gain_sql(left: str, right: str) -> str:
    return f"{_purity_sql(left)} + {_purity_sql(right)} - {_purity_sql(f'zip_with({left}, {right}, (x, y) -> x + y)')}"


@contextmanager
def training_data(
    people: DataFrame,
    part: Column,
    label: str = "known_segment",
    variables: Variables = Variables(),
) -> Iterator[TrainingData]:
    """Bin the labelled respondents and cache them during training. ``part`` is a small integer fold ID.

    Bins are fitted on the answers of all ``people``, so they do not leak label information.
    """
    binning, classes = run_concurrently(
        people.sparkSession,
        lambda: Binning.fit(
            people, numeric=variables.numeric, categorical=variables.categorical
        ),
        lambda: collect_distinct_names(people.select(label)),
    )
    class_no = F.expr(
        f"int(array_position({string_array_sql(classes)}, {label})) - 1 AS class_no"
    )
    binned_df = binning.with_bins(people.dropna(subset=label))
    with cached(
        ensure_parallelism(
            binned_df.select(part.cast("int").alias("part"), class_no, "bins", "levels")
        )
    ) as df:
        class_counts = {
            (part_no, k): n
            for part_no, k, n in df.groupBy("part", "class_no").count().collect()
        }
        yield TrainingData(df, binning, classes, Counter(class_counts))
