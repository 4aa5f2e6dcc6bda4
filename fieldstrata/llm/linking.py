"""Find connected components within candidate groups without enumerating all pairs.

Each group is split into slices of bounded weight, and a task compares only a few slices at a time (a tile). It
skips pairs that are already connected and emits a spanning forest, so its output is never larger than its input.

The first pass compares every slice with slice 0. Members that connect to the largest component of slice 0 are
anchored. They are already connected and need no comparison with each other, so a group of near-duplicates costs
one tile per slice. The second pass compares the unanchored members (``is_stray``) with every slice, so that no
link is missed. Very large groups use several slices per tile, because each member is shuffled once for every
tile it belongs to. This pass is quadratic for a group with very many unanchored members, so the caller may
split such groups first.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstrata.llm.arrays import iter_blocks
from fieldstrata.sources.store import set_down

# Takes a tile's items and returns a function that, given an item index and candidate indices, reports which match.
MatcherFactory = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]
Transform = Callable[[DataFrame], DataFrame]

_TILE_KEY = ("group", "left_slice", "right_slice")
_LINK_RESULT_SCHEMA = "group bigint, node bigint, other bigint, is_stray boolean"
_LINK_RESULTS_PER_BATCH = 50_000
_TILES_ACROSS, _MOST_SLICES_AT_ONCE = 8, 8
_LARGE_GROUP_SLICES = 4


def link_within_groups(
    members: DataFrame,
    with_items: Transform,
    judge: MatcherFactory,
    slice_weight: int,
    regroup: Transform | None = None,
) -> DataFrame:
    """Return links (``node``, ``other``) that form the same connected components as all matching pairs within groups.

    ``members`` has ``group``, ``node``, ``weight`` and ``is_hub``, which pins one member of a group to slice 0.
    ``with_items`` adds the binary ``item`` that ``judge`` compares; it only receives members of groups of two or more.
    ``regroup`` maps oversized groups (``group``, ``node``) to members of new groups, keeping matching pairs together.
    """
    slice_counts = set_down(
        _count_slices(members, slice_weight, "n_slices")
        .filter("n_members > 1")
        .drop("n_members")
    ).rows
    slice_id = F.when(F.col("is_hub"), 0).otherwise(_slice_index("n_slices"))
    sliced = set_down(
        with_items(members.join(slice_counts, "group").withColumn("slice", slice_id))
    ).rows

    last_slice = F.col("n_slices") - 1
    later_slice_ids = F.explode(F.sequence(F.least(F.lit(1), last_slice), last_slice))
    later_members = sliced.filter("slice > 0")
    left_df = _assign_to_tiles(
        sliced.filter("slice = 0"), F.lit(0), later_slice_ids, is_left=True
    )
    first_pass = set_down(
        _run_comparisons(
            left_df.union(_assign_to_tiles(later_members, F.lit(0), F.col("slice"))),
            judge,
            anchoring=True,
        )
    ).rows
    links = first_pass.select("node", "other")
    if not first_pass.filter("is_stray").count():
        return links

    flagged = set_down(
        later_members.join(
            first_pass.filter("is_stray").drop("other"), ["group", "node"], "left"
        )
    ).rows
    unanchored_counts = set_down(
        _count_slices(flagged.filter("is_stray"), slice_weight, "n_stray_slices")
    ).rows
    is_large_group = F.col("n_members") > _LARGE_GROUP_SLICES * slice_weight
    if regroup and unanchored_counts.filter(is_large_group).count():
        large_groups = set_down(
            sliced.select("group", "node").join(
                unanchored_counts.filter(is_large_group), "group", "left_semi"
            )
        ).rows
        links = links.union(
            link_within_groups(
                set_down(regroup(large_groups)).rows, with_items, judge, slice_weight
            )
        )
        unanchored_counts = unanchored_counts.filter(~is_large_group)

    tile_width = F.least(
        F.ceil(last_slice / _TILES_ACROSS), F.lit(_MOST_SLICES_AT_ONCE)
    )
    unresolved = flagged.join(unanchored_counts, "group").withColumns(
        {
            "n_lefts": F.ceil(F.col("n_stray_slices") / tile_width),
            "n_rights": F.ceil(last_slice / tile_width),
        }
    )
    left_slice_ids, right_slice_ids = (
        F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))
        for count_col in ("n_lefts", "n_rights")
    )
    left_df = _assign_to_tiles(
        unresolved.filter("is_stray"),
        _slice_index("n_lefts"),
        right_slice_ids,
        is_left=True,
    )
    right_df = _assign_to_tiles(
        unresolved,
        left_slice_ids,
        _slice_index("n_rights"),
        is_anchored=F.col("is_stray").isNull(),
    )
    second_pass = set_down(
        _run_comparisons(left_df.union(right_df), judge, anchoring=False)
    ).rows
    return links.union(second_pass.select("node", "other"))


def _count_slices(members: DataFrame, slice_weight: int, output_col: str) -> DataFrame:
    n_slices = F.least(F.count("*"), F.ceil(F.sum("weight") / slice_weight))
    return members.groupBy("group").agg(
        F.count("*").alias("n_members"), n_slices.alias(output_col)
    )


def _slice_index(n_slices_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(n_slices_col))


def _assign_to_tiles(
    members: DataFrame,
    left_slice: Column,
    right_slice: Column,
    is_left: bool = False,
    is_anchored: Column | bool = False,
) -> DataFrame:
    tile_key = "group", left_slice.alias("left_slice"), right_slice.alias("right_slice")
    return members.select(
        *tile_key,
        "node",
        F.lit(is_left).alias("is_left"),
        F.lit(is_anchored).alias("is_anchored"),
        "item",
    )


def _run_comparisons(
    tile_members: DataFrame, judge: MatcherFactory, anchoring: bool
) -> DataFrame:
    tiles = tile_members.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "node"
    )
    return tiles.mapInArrow(
        partial(_compare_tiles, judge, anchoring), _LINK_RESULT_SCHEMA
    )


def _compare_tiles(
    judge: MatcherFactory, anchoring: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for block in iter_blocks(batches, "item")
        for row in zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in block.columns
            )
        )
    )
    results = (
        (tile_key[0], *result)
        for tile_key, tile_rows in groupby(rows, itemgetter(0, 1, 2))
        for result in _link_tile(
            judge, anchoring, *list(zip(*tile_rows))[len(_TILE_KEY) :]
        )
    )
    while result_batch := list(islice(results, _LINK_RESULTS_PER_BATCH)):
        yield pa.record_batch(
            list(map(pa.array, zip(*result_batch))),
            ["group", "node", "other", "is_stray"],
        )


def _link_tile(
    judge: MatcherFactory,
    anchoring: bool,
    nodes: Sequence[int],
    is_left: Sequence[bool],
    is_anchored: Sequence[bool],
    items: Sequence[bytes],
) -> Iterator[tuple[int, int, bool]]:
    """Compare a tile's left and right sides. Yield (node, other, is_stray) for each newly linked or unanchored node."""
    matcher, is_left = judge(items), np.array(is_left)
    left_indices = np.flatnonzero(is_left)
    right_indices = np.flatnonzero(~is_left)
    initial_root = np.where(is_anchored, np.argmax(is_anchored), np.arange(len(nodes)))
    root = initial_root.copy()

    def union_matches(idx: int, candidates: np.ndarray) -> None:
        unconnected = candidates[root[candidates] != root[idx]]
        if len(unconnected):
            is_merged = np.zeros(len(root), bool)
            is_merged[root[idx]] = is_merged[
                root[unconnected[matcher(idx, unconnected)]]
            ] = True
            root[is_merged[root]] = np.argmax(is_merged)

    anchor = None
    if anchoring and len(left_indices):
        for i, left_idx in enumerate(left_indices[:-1]):
            union_matches(left_idx, left_indices[i + 1 :])
        anchor = np.argmax(np.bincount(root[left_indices]))
    for left_idx in left_indices if len(right_indices) else ():
        union_matches(left_idx, right_indices)

    for i, node in enumerate(nodes):
        is_unanchored = (
            anchoring and not is_left[i] and (anchor is None or root[i] != root[anchor])
        )
        if is_unanchored or initial_root[i] == i != root[i]:
            yield node, nodes[root[i]], bool(is_unanchored)
