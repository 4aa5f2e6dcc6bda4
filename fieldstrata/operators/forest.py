"""Classification trees as a table with one row per tree, ready to be joined to respondents.

``nodes`` is sorted by node ID, so the root comes first and siblings are adjacent. Each node has:

===============  ==================================================================================
``node_id``      1 for the root; 2n and 2n + 1 for the left and right child of n
``variable``     the split variable, null at a leaf
``cut``          the threshold of a numeric split
``below_left``   whether values below the threshold go left
``sides``        at a categorical split, each level's side: 0 left, 1 right, null if absent there
``first_child``  the index of the left child in ``nodes``
``branches``     the child index per answer: below and at or above the threshold, or one per level
``counts``       training rows per class of ``ylevels``, with ``n_train`` their sum
``top_class``    the class with the largest count, ``top_count``; ties go to the first
===============  ==================================================================================
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldstrata.functions.node_ids import node_depth, path_to
from fieldstrata.operators.sizing import materialize_if_small
from fieldstrata.operators.versions import (
    build_dataset_versions,
    get_usable_models,
    filter_requested_files,
)

TREE_KEY = ("form_id", "tree")
NODE_KEY = (*TREE_KEY, "node_id")

# In a model file, a numeric split has `ncat` -1 (values below the threshold go left) or 1 (right), and
# `index` is the threshold. At a categorical split `index` is a row of `csplit`: 1 left, 3 right, 2 absent.
_LEVEL_SIDES_SQL = """transform(model.xlevels[node.var], (level, place) ->
    CASE get(get(model.csplit, int(node.index) - 1), place) WHEN 1 THEN {left} WHEN 3 THEN {left} + 1 END)"""

_FIRST_CHILD_INDEXES_SQL = (
    "transform(node_ids, node_id -> int(array_position(node_ids, 2 * node_id)) - 1)"
)

_NODES_SQL = f"""zip_with(sort_array(model.nodes), {_FIRST_CHILD_INDEXES_SQL}, (node, child) -> named_struct(
    'node_id', node.id,
    'variable', IF(node.var = '<leaf>', NULL, node.var),
    'cut', IF(abs(node.ncat) = 1, node.index, NULL),
    'below_left', IF(abs(node.ncat) = 1, node.ncat = -1, NULL),
    'sides', IF(node.ncat > 1, map_from_arrays(model.xlevels[node.var], {_LEVEL_SIDES_SQL.format(left=0)}), NULL),
    'first_child', IF(node.var = '<leaf>', NULL, child),
    'branches', CASE node.ncat
        WHEN -1 THEN array(child, child + 1)
        WHEN 1 THEN array(child + 1, child)
        ELSE {_LEVEL_SIDES_SQL.format(left="child")}
    END,
    'counts', node.counts,
    'n_train', aggregate(node.counts, 0L, (total, n) -> total + n),
    'top_count', array_max(node.counts),
    'top_class', get(model.ylevels, int(array_position(node.counts, array_max(node.counts))) - 1)
))"""

_SPLIT_VARIABLES_SQL = (
    "sort_array(array_distinct(filter(nodes, node -> node.{0} IS NOT NULL).variable))"
)


def build_tree_table(models: DataFrame) -> DataFrame:
    """Convert parsed model files to trees, replacing ``model`` with ``ylevels``, ``xlevels`` and ``nodes``."""
    return models.selectExpr("*", "sort_array(model.nodes.id) AS node_ids").selectExpr(
        "* EXCEPT (model)", "model.ylevels", "model.xlevels", f"{_NODES_SQL} AS nodes"
    )


def build_node_table(trees: DataFrame) -> DataFrame:
    """Explode trees into one row per node, with the tree's columns, the node's fields and its ``depth``.

    ``path`` lists the nodes from the root down to the node. ``turns`` lists its ancestors, each as a
    ``split`` with the ``side`` taken to reach the node.
    """
    path = F.transform(
        path_to(F.col("node_id")),
        lambda node_id: F.element_at(
            "nodes", F.array_position("node_ids", node_id).cast("int")
        ),
    )
    turns_sql = """transform(slice(path, 1, depth), (split, step) ->
        named_struct('split', split, 'side', int(path[step + 1].node_id & 1)))"""
    return (
        trees.selectExpr("*", "inline_outer(nodes)")
        .withColumns({"depth": node_depth("node_id"), "path": path})
        .selectExpr("* EXCEPT (nodes, node_ids)", f"{turns_sql} AS turns")
    )


@dataclass(frozen=True)
class Forest:
    """A table of trees, with the maximum depth and split variables needed to plan their traversal."""

    trees: DataFrame
    depth: int
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @classmethod
    def of_models(cls, models: DataFrame) -> "Forest":
        trees = materialize_if_small(build_tree_table(models))
        tree_metadata = trees.select(
            node_depth(F.array_max("node_ids")).alias("depth"),
            F.expr(_SPLIT_VARIABLES_SQL.format("cut")).alias("numeric"),
            F.expr(_SPLIT_VARIABLES_SQL.format("sides")).alias("categorical"),
        )
        tree_metadata = (
            tree_metadata if trees.isLocal() else tree_metadata.distinct()
        ).collect()
        return cls(
            trees,
            depth=max((row.depth for row in tree_metadata), default=0),
            numeric=tuple(
                sorted({name for row in tree_metadata for name in row.numeric})
            ),
            categorical=tuple(
                sorted({name for row in tree_metadata for name in row.categorical})
            ),
        )

    @classmethod
    def of_versions(cls, versions: DataFrame) -> "Forest":
        """Build a forest from the given dataset versions, skipping unusable ones."""
        return cls.of_models(get_usable_models(versions))

    @classmethod
    def of_dataset(cls, files: DataFrame, version_name: str | None = None) -> "Forest":
        """Build a forest from each form's named version (the latest by default), with no fallback to another."""
        return cls.of_versions(
            build_dataset_versions(filter_requested_files(files, version_name))
        )

    def nodes(self) -> DataFrame:
        return build_node_table(self.trees)

    def splits(self) -> DataFrame:
        """Return the internal nodes, without their paths."""
        return self.trees.selectExpr("* EXCEPT (nodes)", "inline(nodes)").filter(
            "variable IS NOT NULL"
        )

    def variables(self) -> DataFrame:
        """Return the distinct split variables of each form."""
        return self.splits().select("form_id", "variable").distinct()
