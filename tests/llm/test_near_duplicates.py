"""Tests for b-bit MinHash and connected components against a brute-force all-pairs reference."""

from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fieldstrata.llm import near_duplicates, queries
from fieldstrata.llm.components import connected_components
from fieldstrata.llm.crowds import thin_out
from fieldstrata.llm.near_duplicates import MinHashConfig, mark_near_duplicates
from tests.llm import plain
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    cells,
    documents,
    apply_random_edits,
    sort_rows,
    random_text,
    with_colliding_columns,
)


def expected_duplicate_flags(rows: list[tuple], shingle_size: int) -> list[tuple]:
    roots = plain.near_components(rows, shingle_size)
    return sort_rows(
        (
            doc_id,
            len(plain.shingles(text, shingle_size)),
            roots[doc_id],
            roots[doc_id] == doc_id,
        )
        for doc_id, text in rows
    )


def overlapping_minhashes(
    config: MinHashConfig, n_shared: int, n_unique: int, n_pairs: int
) -> np.ndarray:
    """Return MinHash signatures for pairs of random sets, with each pair in two adjacent rows."""
    pools = np.random.default_rng(4).integers(
        2**63, size=(n_pairs, n_shared + 2 * n_unique), dtype=np.uint64
    )
    return config.minima(
        [subset for pool in pools for subset in (pool[n_unique:], pool[:-n_unique])]
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize(("n_shared", "similarity"), [(0, 0), (40, 0.5), (160, 0.8)])
def test_estimates_are_corrected_for_chance_collisions(bits, n_shared, similarity):
    config = MinHashConfig(bits=bits)
    sketches = config.sketches(overlapping_minhashes(config, n_shared, 20, 200))
    estimates = [
        config.estimator(sketches)(i, np.array([i + 1])) for i in range(0, 400, 2)
    ]
    assert len(sketches[0]) == 32 * bits and np.mean(estimates) == pytest.approx(
        similarity, abs=0.015
    )


@pytest.mark.parametrize("n_own", [1, 25])
def test_pairs_at_threshold_share_bucket_and_pass_sketch_filter(n_own):
    config = MinHashConfig()
    signatures = overlapping_minhashes(config, 8 * n_own, n_own, 3_000)
    buckets = config.buckets(signatures)
    passes_filter = config.judge_sketches(config.sketches(signatures))
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()
    assert all(
        passes_filter(i, np.array([i + 1])) for i in range(0, len(signatures), 2)
    )


@given(
    st.lists(st.sets(st.sampled_from("abcdefg"), min_size=1), min_size=1, max_size=8)
)
def test_candidates_are_verified_by_exact_jaccard_similarity(sets):
    is_match = MinHashConfig(shingle_words=1).judge_texts(
        [" ".join(words).encode() for words in sets]
    )
    for i, left in enumerate(sets):
        expected = [5 * len(left & right) >= 4 * len(left | right) for right in sets]
        assert is_match(i, np.arange(len(sets))).tolist() == expected


def test_sample_components_match_brute_force(spark, sample_dir, sample_texts):
    assert cells(
        queries.near_duplicate_components(spark, sample_dir), "*"
    ) == expected_duplicate_flags(list(sample_texts.items()), 2)


def test_slicing_large_groups_preserves_all_edges(spark):
    rng = Random(5)
    original = random_text(rng, 120)
    chain = [random_text(rng, 120)]
    while len(chain) < 40:
        chain.append(apply_random_edits(rng, chain[-1], 4))
    cluster = [apply_random_edits(rng, original, rng.randrange(12)) for _ in range(120)]
    variants = [apply_random_edits(rng, text, 1) for text in cluster[:30]]
    at_and_below_threshold = ["a b c d e", "a b c d e f", "k l m n", "k l m n o"]
    texts = [
        *cluster,
        *variants,
        *chain,
        *at_and_below_threshold,
        *(random_text(rng, 50) for _ in range(20)),
    ]
    rows = list(zip(rng.sample(range(1_000), len(texts)), texts))
    result_df = mark_near_duplicates(
        documents(spark, rows), MinHashConfig(shingle_words=2), slice_members=6
    )
    assert cells(result_df.drop("text_hash"), "*") == expected_duplicate_flags(rows, 2)


def split_oversized_group(
    spark, sets: list[set[int]], most_holders: int
) -> list[dict[int, bool]]:
    """Split a single group containing all the sets and return each subgroup as a ``{node: is_hub}`` mapping."""
    shingles_df = spark.createDataFrame(
        list(enumerate(map(sorted, sets))), "node bigint, shingles array<bigint>"
    )
    members_df = shingles_df.selectExpr("-1L AS group", "node")
    groups = {}
    for row in thin_out(
        members_df,
        lambda nodes_df: shingles_df.join(nodes_df, "node"),
        Fraction(4, 5),
        most_holders,
    ).collect():
        groups.setdefault(row.group, {})[row.node] = row.is_hub
    return sorted(groups.values(), key=sorted)


def test_pages_sharing_only_a_template_are_not_compared(spark):
    template = set(range(80))
    pages = [template | set(range(100 * i, 100 * i + 21)) for i in range(1, 201)]
    near_duplicate = pages[0] | {-2}
    at_threshold = template | set(range(-30, -10))
    groups = split_oversized_group(
        spark, [*pages, near_duplicate, template, at_threshold], most_holders=8
    )
    assert groups == [{0: True, 200: False}, {201: True, 202: False}]


def test_splitting_oversized_group_keeps_similar_pairs_as_candidates(spark):
    rng = Random(9)
    sets = [
        {
            *rng.sample(range(14), rng.randint(12, 14)),
            *rng.sample(range(20, 70), rng.randint(1, 5)),
        }
        for _ in range(300)
    ]
    pairs = combinations(enumerate(sets), 2)
    similar_pairs = {
        (i, j)
        for (i, left), (j, right) in pairs
        if 5 * len(left & right) >= 4 * len(left | right)
    }
    candidate_pairs = {
        pair
        for group in split_oversized_group(spark, sets, 20)
        for pair in combinations(sorted(group), 2)
    }
    assert len(similar_pairs) > 500 and similar_pairs <= candidate_pairs


def test_oversized_template_group_components_match_brute_force(spark, monkeypatch):
    rng, split_calls = Random(10), []
    monkeypatch.setattr(
        near_duplicates,
        "thin_out",
        lambda *args: split_calls.append(args) or thin_out(*args),
    )
    template = random_text(rng, 100)
    pages = [
        f"{template} {random_text(rng, rng.randrange(15, 45), 'south')}"
        for _ in range(120)
    ]
    rows = list(
        enumerate(
            [
                *pages,
                *(apply_random_edits(rng, page, 3) for page in pages[:20]),
                template,
            ]
        )
    )
    result_df = mark_near_duplicates(
        documents(spark, rows), MinHashConfig(shingle_words=2), slice_members=12
    )
    assert split_calls and cells(
        result_df.drop("text_hash"), "*"
    ) == expected_duplicate_flags(rows, 2)


def test_edge_case_rows_are_matched_by_text(spark):
    extra_rows = [
        (20, apply_random_edits(Random(6), LONG_TEXT, 500)),
        (21, LONG_TEXT[:200_000]),
        (22, "A row WITHOUT an id"),
    ]
    roots = {"one two three": 4, "a row without an id": 22, extra_rows[0][1]: -8}
    expected = [
        (doc_id, len(plain.shingles(text, 5)), roots.get(text, doc_id))
        for doc_id, text in EDGE_CASE_ROWS + extra_rows
    ]
    result_df = mark_near_duplicates(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS + extra_rows))
    ).drop("text_hash")
    assert cells(result_df, "*") == sort_rows(
        (*row, row[0] == row[2]) for row in expected
    )


def test_empty_input_returns_no_rows(no_docs):
    assert mark_near_duplicates(no_docs).count() == 0


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = Random(7)
    edges = [
        *pairwise(rng.sample(range(40), 40)),
        *((199, leaf) for leaf in range(100, 200)),
    ]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(45)]
    roots = plain.smallest_reachable(range(260), edges)
    result_df = connected_components(
        spark.createDataFrame(edges * 2, "node bigint, other bigint")
    )
    assert cells(result_df, "node", "root") == sort_rows(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
