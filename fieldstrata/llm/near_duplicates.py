"""Near-duplicate detection with b-bit MinHash (Li and König, "b-Bit minwise hashing", 2010).

1. Compute a MinHash signature per text. Its bands give the LSH buckets, and its low bits are packed into a sketch.
2. Collapse texts with identical shingle sets into one node, so exact copies add no comparisons.
3. Within each bucket, estimate similarity from the sketches' bit counts, corrected for random collisions.
   Nodes whose estimates are near or above the threshold form candidate groups.
4. Within each candidate group, verify edges on the full shingle sets, then compute connected components.

Large groups that turn out to be sparsely connected are pruned by an exact filter; see :mod:`fieldstrata.llm.crowds`.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldstrata.llm.arrays import (
    to_bytes_array,
    iter_blocks,
    hash_items,
    to_list_array,
    lengths_to_offsets,
    mix64,
)
from fieldstrata.llm.components import connected_components
from fieldstrata.llm.corpus import (
    limit_arrow_batch_size,
    select_with_text_hash,
    row_key,
)
from fieldstrata.llm.crowds import thin_out
from fieldstrata.llm.linking import MatcherFactory, Transform, link_within_groups
from fieldstrata.sources.store import set_down

_SIGNATURE_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, set_hash binary, sketch binary, buckets array<bigint>"
_SHINGLES_PER_BATCH = 1024
# When sizing a slice of texts, this many shingles count as one additional member.
_SHINGLES_PER_MEMBER = 500


class MinHashConfig(NamedTuple):
    """Similarity threshold and LSH parameters for candidate generation.

    With the defaults, a pair exactly at the threshold shares no bucket with probability 3e-6, and a pair at 0.85
    with probability 2e-9. Sketches have ``n_hashes`` times ``bits`` bits. A pair remains a candidate if its estimate
    is at most ``margin`` standard errors below the threshold. A lower threshold needs fewer ``band_rows``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 256
    band_rows: int = 6
    bits: int = 2
    margin: float = 5.0

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct word shingles, ASCII-lowercased, as sorted 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
        """
        word_hashes = hash_items(text.lower().split())
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for shift in range(1, width):
            hashes = mix64(hashes) + word_hashes[shift : shift + len(hashes)]
        hashes = np.sort(hashes)
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def minima(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return each set's MinHash signature, rehashed so that the low bits are uniformly distributed."""
        seeds = mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64))
        multipliers = (seeds.astype(np.uint32) | 1)[:, None]
        min_hashes = np.full((len(shingle_sets), self.n_hashes), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = multipliers * shingles[
                    start : start + _SHINGLES_PER_BATCH
                ].astype(np.uint32)
                np.minimum(row, permuted.min(axis=1), out=row)
        return mix64(min_hashes + seeds)

    def sketches(self, signatures: np.ndarray) -> list[bytes]:
        """Pack the low bits of each signature into bit planes, least significant plane first."""
        planes = np.stack(
            [signatures.astype(np.uint8) >> bit & 1 for bit in range(self.bits)], axis=1
        )
        return [sketch.tobytes() for sketch in np.packbits(planes, axis=2)]

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        n_bands = self.n_hashes // self.band_rows
        return (
            signatures[:, : n_bands * self.band_rows]
            .reshape(-1, n_bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def estimator(
        self, sketches: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that estimates the Jaccard similarity between one sketch and a set of candidates."""
        planes = np.frombuffer(b"".join(sketches), np.uint64).reshape(
            len(sketches), self.bits, -1
        )
        collision_prob = 0.5**self.bits

        def estimate(index: int, candidates: np.ndarray) -> np.ndarray:
            mismatches = np.bitwise_count(
                np.bitwise_or.reduce(planes[candidates] ^ planes[index], axis=1)
            ).sum(axis=1)
            return (1 - mismatches / self.n_hashes - collision_prob) / (
                1 - collision_prob
            )

        return estimate

    def judge_sketches(
        self, sketches: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        estimate = self.estimator(sketches)
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.n_hashes) / (
            1 - collision_prob
        )
        return (
            lambda index, candidates: estimate(index, candidates)
            >= self.threshold - self.margin * std_error
        )

    def judge_texts(
        self, texts: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        shingle_sets = list(map(self.shingles, texts))
        sizes = np.array(list(map(len, shingle_sets)))
        threshold = self.exact_threshold
        count_differences = _build_difference_counter(shingle_sets)

        def is_match(index: int, candidates: np.ndarray) -> np.ndarray:
            size_sum = sizes[index] + sizes[candidates]
            diff_size = count_differences(index)[candidates]
            return (size_sum - diff_size) * threshold.denominator >= (
                size_sum + diff_size
            ) * threshold.numerator

        return is_match

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "text"):
            shingle_sets = list(map(self.shingles, to_bytes_array(block["text"])))
            signatures = self.minima(shingle_sets)
            buckets = self.buckets(signatures)
            signature_columns = {
                "n_shingles": list(map(len, shingle_sets)),
                "set_hash": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "sketch": self.sketches(signatures),
                "buckets": to_list_array(
                    buckets.ravel(), np.arange(len(shingle_sets) + 1) * buckets.shape[1]
                ),
            }
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "text_hash": block["text_hash"],
                    **signature_columns,
                }
            )

    def list_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "item"):
            sets = list(map(self.shingles, to_bytes_array(block["item"])))
            shingle_lists = to_list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets(np.array(list(map(len, sets)))),
            )
            yield pa.record_batch({"node": block["node"], "shingles": shingle_lists})


def mark_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig(), slice_members: int = 512
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least the threshold.

    Returns ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept`` (whether the
    row has that id) for every row. ``slice_members`` limits the comparisons per task and does not affect the result.

    Texts that are null or have no words match nothing. Long texts are not truncated. Rows are matched on text
    regardless of id; null ids sort last, and duplicate rows get the same result. Empty input gives empty output.
    Other columns are ignored.
    """
    if config.n_hashes % 64 or not 1 <= config.bits <= 8:
        raise ValueError("a sketch needs a multiple of 64 hashes, of 1 to 8 bits each")
    texts = select_with_text_hash(docs)
    signatures = set_down(
        limit_arrow_batch_size(texts).mapInArrow(config.sign, _SIGNATURE_SCHEMA)
    ).rows
    nodes = set_down(_deduplicate_shingle_sets(signatures)).rows

    def with_sketches(members: DataFrame) -> DataFrame:
        return members.join(nodes.select("node", F.col("sketch").alias("item")), "node")

    def with_texts(members: DataFrame) -> DataFrame:
        items = texts.select(row_key(), F.col("text").cast("binary").alias("item"))
        return (
            members.hint("shuffle_hash")
            .join(items, "row_key")
            .dropDuplicates(members.columns)
        )

    def get_shingle_sets(members: DataFrame) -> DataFrame:
        items = with_texts(
            members.join(nodes, "node").select("node", row_key())
        ).select("node", "item")
        return items.mapInArrow(
            config.list_shingles, "node bigint, shingles array<bigint>"
        )

    def prune(members: DataFrame) -> DataFrame:
        return thin_out(
            members, get_shingle_sets, config.exact_threshold, slice_members
        )

    def find_components(
        groups: DataFrame,
        with_weight: Transform,
        with_items: Transform,
        matcher: MatcherFactory,
    ) -> DataFrame:
        members = with_weight(groups.withColumn("is_hub", F.lit(False)))
        edges = link_within_groups(
            members,
            with_items,
            matcher,
            slice_members,
            lambda large_groups: with_weight(prune(large_groups)),
        )
        return connected_components(edges)

    def with_unit_weight(members: DataFrame) -> DataFrame:
        return members.withColumn("weight", F.lit(1))

    def with_size_weight(members: DataFrame) -> DataFrame:
        weight = 1 + F.col("n_shingles") / _SHINGLES_PER_MEMBER
        return members.join(nodes, "node").select(
            *members.columns, weight.alias("weight"), row_key()
        )

    bucket_members = nodes.select(F.explode("buckets").alias("group"), "node")
    candidates = find_components(
        bucket_members, with_unit_weight, with_sketches, config.judge_sketches
    )
    candidate_groups = candidates.union(
        candidates.select("root", "root").distinct()
    ).toDF("node", "group")
    roots = find_components(
        candidate_groups, with_size_weight, with_texts, config.judge_texts
    )

    root_ids = roots.join(
        nodes.select(F.col("node").alias("root"), F.col("doc_id").alias("root_id")),
        "root",
    )
    smallest_id = F.coalesce("root_id", "doc_id").alias("smallest_id")
    ids_by_set = nodes.join(root_ids, "node", "left").select("set_hash", smallest_id)
    component_id = F.coalesce("smallest_id", "doc_id")
    result_columns = component_id.alias("component_id"), component_id.eqNullSafe(
        F.col("doc_id")
    ).alias("kept")
    return signatures.join(ids_by_set, "set_hash", "left").select(
        "doc_id", "n_shingles", *result_columns, "text_hash"
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Keep the lowest-id document for each non-empty shingle set and assign ``node`` ids in document id order."""
    first_doc = F.min(
        F.struct(
            F.col("doc_id").isNull().alias("lacks_id"),
            *signatures.drop("set_hash").columns
        )
    )
    distinct_sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("set_hash")
        .agg(first_doc.alias("first"))
        .select("set_hash", "first.*")
    )
    return distinct_sets.orderBy("lacks_id", "doc_id", "set_hash").withColumn(
        "node", F.monotonically_increasing_id()
    )


def _build_difference_counter(
    sets: Sequence[np.ndarray],
) -> Callable[[int], np.ndarray]:
    """Return a function that computes the size of the symmetric difference between one set and every set.

    Near duplicates share most of their shingles, so each set is stored as its deltas from the majority shingles.
    Two sets differ by the deltas they do not share, which an inverted index of the deltas finds quickly.
    """
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    majority = np.flatnonzero(2 * counts > len(sets))
    is_majority = 2 * counts[codes] > len(sets)
    is_missing = np.ones((len(sets), len(majority)), bool)
    is_missing[set_ids[is_majority], np.searchsorted(majority, codes[is_majority])] = (
        False
    )
    missing_rows, missing_cols = np.nonzero(is_missing)
    set_ids = np.concatenate([set_ids[~is_majority], missing_rows])
    codes = np.concatenate([codes[~is_majority], majority[missing_cols]])

    n_deltas = np.bincount(set_ids, minlength=len(sets))
    n_postings = np.bincount(codes)
    codes_by_set = codes[np.argsort(set_ids, kind="stable")]
    set_offsets = lengths_to_offsets(n_deltas)
    sets_by_code = set_ids[np.argsort(codes)]
    code_offsets = lengths_to_offsets(n_postings)

    def count_differences(index: int) -> np.ndarray:
        deltas = codes_by_set[set_offsets[index] : set_offsets[index + 1]]
        offsets = lengths_to_offsets(n_postings[deltas])
        postings = sets_by_code[
            np.repeat(code_offsets[deltas] - offsets[:-1], n_postings[deltas])
            + np.arange(offsets[-1])
        ]
        return (
            n_deltas[index] + n_deltas - 2 * np.bincount(postings, minlength=len(sets))
        )

    return count_differences
