"""Arithmetic on binary tree node ids: the root is 1, and node n has children 2n (left) and 2n + 1 (right)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def node_depth(node_id: Column | str) -> Column:
    return F.length(F.bin(node_id)) - 1


def parent_of(node_id: Column) -> Column:
    """Return the parent's node id, or null for the root."""
    return F.when(node_id > 1, F.shiftright(node_id, 1))


def node_side(node_id: Column) -> Column:
    """Return 0 for a left child and 1 for a right child."""
    return node_id.bitwiseAND(1).cast("int")


def path_to(node_id: Column) -> Column:
    """Return the node ids on the path from the root to the node, inclusive."""
    shifts = F.sequence(node_depth(node_id), F.lit(0), F.lit(-1))
    return F.transform(
        shifts, lambda shift: F.call_function("shiftright", node_id, shift)
    )


def preorder_key(node_id: Column | str) -> Column:
    """Return a sort key for left-first preorder traversal. An id's binary digits encode its path from the root."""
    return F.bin(node_id)
