"""Split large candidate groups whose members share little more than a template.

Pages that share a long passage hash to the same buckets without being near-duplicates, and comparing them all
would take quadratic time. The positional filter of Xiao et al. ("Efficient similarity joins for near duplicate
detection", 2008) prunes such pairs without comparing them, and has no false negatives.

Sort each text's shingles by ascending document frequency. Those before the first shingle that two texts share
are unshared, and the similarity threshold limits how many can be. If that first shingle is rare, both texts land
in the small group of texts containing it. If it is common, all their rare shingles are unshared, so only texts
with few rare shingles stay in the original group.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldstrata.operators.sizing import lookup
from fieldstrata.sources.store import set_down


def thin_out(
    large_groups: DataFrame,
    get_shingle_sets: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
    max_doc_freq: int,
) -> DataFrame:
    """Split ``large_groups`` (``group``, ``node``) so that pairs that reach the threshold still share a group.

    ``get_shingle_sets`` maps a DataFrame of nodes to ``node`` and ``shingles``. A shingle is rare if it occurs in at
    most ``max_doc_freq`` members. Singleton groups are dropped. In each remaining group, ``is_hub`` marks the member
    that the others are most likely to match.
    """
    shingle_stats = set_down(
        _find_rare_shingles(
            set_down(get_shingle_sets(large_groups.select("node").distinct())).rows,
            max_doc_freq,
        )
    ).rows
    by_group = large_groups.join(shingle_stats, "node").select(
        "group", "node", "n_shingles", F.col("n_rare").alias("n_before")
    )
    by_shingle = shingle_stats.select(
        "node", "n_shingles", "n_unique", F.posexplode("shared").alias("place", "group")
    )
    by_shingle = by_shingle.withColumn(
        "n_before", F.col("n_unique") + F.col("place")
    ).select(*by_group.columns)
    return _deduplicate_groups(
        set_down(
            _filter_by_similarity_bound(by_group.union(by_shingle), threshold)
        ).rows
    )


def _find_rare_shingles(shingle_sets: DataFrame, max_doc_freq: int) -> DataFrame:
    """Count each text's rare and unique shingles, and list its shared rare shingles by ascending frequency."""
    postings = shingle_sets.select("node", F.explode("shingles").alias("shingle"))
    common = set_down(
        postings.groupBy("shingle")
        .count()
        .filter(F.col("count") > max_doc_freq)
        .select("shingle")
    ).rows
    # Materialize before the window, whose partitioning requirement would stop the join from splitting skewed keys.
    rare = set_down(lookup(postings, common, "shingle", "left_anti")).rows
    rare = rare.withColumn(
        "n_holders", F.count("*").over(Window.partitionBy("shingle"))
    )
    shared = F.sort_array(
        F.collect_list(F.when(F.col("n_holders") > 1, F.struct("n_holders", "shingle")))
    )
    rare_stats = rare.groupBy("node").agg(
        F.count("*").alias("n_rare"),
        F.count_if(F.col("n_holders") == 1).alias("n_unique"),
        shared["shingle"].alias("shared"),
    )
    sizes = shingle_sets.select(
        "node", F.size("shingles").cast("bigint").alias("n_shingles")
    )
    return sizes.join(rare_stats, "node", "left").fillna(0)


def _filter_by_similarity_bound(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep members that could match their group's hub (the member with most slack) despite ``n_before`` unshared shingles.

    At threshold t, at most 1 - t of a text's shingles can be unshared, and (1 - t) / (1 + t) of a pair's total.
    """
    numerator, denominator = threshold.as_integer_ratio()
    unshared_budget = F.col("n_shingles") * (denominator - numerator)
    candidates = members.filter(F.col("n_before") * denominator <= unshared_budget)
    candidates = candidates.select(
        "group",
        "node",
        (F.col("n_before") * (denominator + numerator) - unshared_budget).alias(
            "excess"
        ),
    )
    hubs = candidates.groupBy("group").agg(
        F.min(F.struct("excess", "node")).alias("hub"), F.count("*").alias("count")
    )
    within_bound = candidates.join(
        set_down(hubs.filter("count > 1")).rows, "group"
    ).filter("excess + hub.excess <= 0")
    return within_bound.select(
        "group", "node", (F.col("node") == F.col("hub.node")).alias("is_hub")
    )


def _deduplicate_groups(members: DataFrame) -> DataFrame:
    """Keep one group per distinct member set, since near-duplicates are grouped together under many shingles."""
    fingerprints = members.groupBy("group").agg(
        F.bit_xor(F.xxhash64("node")).alias("roster"), F.count("*").alias("count")
    )
    distinct_groups = (
        fingerprints.filter("count > 1")
        .groupBy("roster", "count")
        .agg(F.min("group").alias("group"))
    )
    return members.join(
        set_down(distinct_groups.select("group")).rows, "group", "left_semi"
    )
