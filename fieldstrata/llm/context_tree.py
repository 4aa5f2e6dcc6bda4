"""Score texts with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision has a tree whose nodes are the contexts of 0 to
``depth`` preceding bytes. A node averages its Krichevsky-Trofimov (KT) estimate with the product of its children's
weighted probabilities, so the root is a mixture over all prunings of the tree.

Every byte n-gram in the training texts is counted, without pruning, and the counts stay on the executors:
subtrees are sharded by the two most recent context bytes. Only the top two levels, at most 65,535 nodes, are
collected to the driver.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstrata.llm.arrays import (
    to_bytes_array,
    to_list_array,
    lengths_to_offsets,
    mix64,
    segment_sums,
)
from fieldstrata.llm.key_table import Columns, KeyExtractor, summarize_shards, translate

# Sentinel bytes that never occur in UTF-8: the start-of-text padding and the end-of-text symbol.
BEFORE, END = b"\xff", b"\xfe"
_BLOCK_BYTES = 4 * 1024**2
_NGRAMS_PER_BATCH = 100_000


class Level(NamedTuple):
    """The nodes at one depth, sorted by key. A key is the context (most recent byte highest), then a decision byte."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray

    def log_weighted(self) -> np.ndarray:
        return np.logaddexp(
            _kt_log_probability(self.zeros, self.ones), self.log_children
        ) - math.log(2)

    def parents(self) -> "Level":
        keys, parent_idx = np.unique(_parent_key(self.key), return_inverse=True)
        return Level(
            keys,
            *(
                np.bincount(parent_idx, values)
                for values in (self.zeros, self.ones, self.log_weighted())
            ),
        )

    def mix(
        self, keys: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | None
    ) -> np.ndarray:
        """Return each bit's probability as the posterior-weighted mix of its node's KT estimate and ``child_probs``."""
        # Append a zero-count sentinel node for contexts not seen in training.
        level = Level(
            *(
                np.append(values, sentinel)
                for values, sentinel in zip(self, (np.iinfo(np.int64).max, 0, 0, 0))
            )
        )
        node_idx = np.searchsorted(level.key, keys)
        node_idx[level.key[node_idx] != keys] = -1
        zeros = level.zeros[node_idx]
        ones = level.ones[node_idx]
        kt_probs = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        if child_probs is None:
            return kt_probs
        return kt_probs + np.minimum(
            np.exp(level.log_children - level.log_weighted()) / 2, 1
        )[node_idx] * (child_probs - kt_probs)


def score_bytes(
    docs: DataFrame, training: Column, depth: int = 4, as_words: bool = False
) -> DataFrame:
    """Fit a model on the rows where ``training`` is true, and compute every document's code length under it.

    Returns ``n_bytes`` (including the end symbol), ``bits``, ``bits_per_byte`` and ``log10_probability``. Each bit
    is predicted from the training counts alone, so scores do not depend on document order; scores of training rows
    are in-sample. With ``as_words``, ASCII letters are lowercased and whitespace is trimmed and collapsed first.

    Null or empty text is scored as just the end symbol, and texts are never truncated. A null ``training`` value
    is treated as false, and without training rows each byte costs eight bits. Rows with null or duplicate ids are
    counted and scored like any other. Empty input produces empty output, and other columns are ignored.
    """
    if not 2 <= depth <= 6:
        raise ValueError("the depth must be between 2 and 6 bytes")
    ngram_extractor = KeyExtractor(
        partial(_extract_ngrams, depth, as_words),
        partial(_hash_subtree, depth),
        _BLOCK_BYTES,
        cut_twice=True,
    )

    def build_first_level(keys: pa.Array, counts: np.ndarray) -> Columns:
        levels = [
            _levels(depth, keys.take(indices), counts[indices])[-1].parents()
            for indices in _batch_by_subtree(depth, keys)
        ]
        return dict(zip(Level._fields, map(np.concatenate, zip(*levels))))

    shard_summaries = summarize_shards(
        docs,
        ngram_extractor,
        training,
        build_first_level,
        "key long, zeros double, ones double, log_children double",
    )
    top = (
        shard_summaries.groupBy("key").sum(*Level._fields[1:]).toArrow().sort_by("key")
    )
    top = Level(*(column.to_numpy() for column in top.columns))

    def sum_code_lengths(code_lengths: pa.ListArray) -> Columns:
        offsets = code_lengths.offsets.to_numpy().astype(np.int64)
        return {
            "n_bytes": np.diff(offsets),
            "bits": segment_sums(code_lengths.values.to_numpy(), offsets),
        }

    scored_df = translate(
        docs,
        ngram_extractor,
        partial(_compute_code_lengths, depth, top),
        sum_code_lengths,
        "n_bytes long, bits double",
        training,
    )
    return scored_df.select(
        *("doc_id", "n_bytes", "bits"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
        (F.col("bits") * -math.log10(2)).alias("log10_probability"),
        "text_hash",
    )


def _extract_ngrams(depth: int, as_words: bool, texts: pa.Array) -> pa.ListArray:
    """Pack each byte and its context into an integer: the byte itself highest, then the context, most recent first."""
    contents = (
        [b" ".join(text.lower().split()) for text in to_bytes_array(texts)]
        if as_words
        else to_bytes_array(texts)
    )
    padded = b"".join(
        [*(BEFORE * depth + content + END for content in contents), BEFORE * 8]
    )
    windows = np.ndarray(len(padded) - 8, "<i8", padded, strides=(1,))
    is_symbol = np.frombuffer(padded, np.uint8, len(windows), depth) != BEFORE[0]
    grams = windows[is_symbol]
    grams &= 256 ** (depth + 1) - 1
    return to_list_array(
        grams, lengths_to_offsets(np.array([len(content) + 1 for content in contents]))
    )


def _hash_subtree(depth: int, grams: pa.Array) -> np.ndarray:
    return mix64((grams.to_numpy() >> 8 * (depth - 2) & 0xFFFF).astype(np.uint64))


def _batch_by_subtree(depth: int, grams: pa.Array) -> Iterator[np.ndarray]:
    """Group n-gram indices into batches of whole subtrees, so that only a few are expanded in memory at a time."""
    subtree_hashes = _hash_subtree(depth, grams)
    order = np.argsort(subtree_hashes)
    return filter(
        len,
        np.split(
            order,
            np.searchsorted(
                subtree_hashes[order], subtree_hashes[order[::_NGRAMS_PER_BATCH]]
            ),
        ),
    )


def _parent_key(keys: np.ndarray) -> np.ndarray:
    return keys >> 16 << 8 | keys & 0xFF


def _expand_bit_decisions(depth: int, grams: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf key and bit of each n-gram's eight decisions. A decision's id is a 1 followed by the prior bits."""
    symbol, context = np.divmod(grams.to_numpy()[:, None], 256**depth)
    shifts = np.arange(7, -1, -1)
    return (context << 8 | (256 | symbol) >> shifts + 1).ravel(), (
        symbol >> shifts & 1
    ).ravel() == 1


def _kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a binary sequence with the given counts."""

    def log_gamma(values: np.ndarray) -> np.ndarray:
        unique_values, inverse = np.unique(values, return_inverse=True)
        return np.array(list(map(math.lgamma, unique_values.tolist())))[inverse]

    return (
        log_gamma(zeros + 0.5)
        + log_gamma(ones + 0.5)
        - log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _levels(depth: int, grams: pa.Array, counts: np.ndarray) -> list[Level]:
    """Build the levels of whole subtrees bottom-up, from the leaves to depth 2."""
    leaf_keys, bits = _expand_bit_decisions(depth, grams)
    keys, leaf_idx = np.unique(leaf_keys, return_inverse=True)
    zeros, ones = (
        np.bincount(leaf_idx, np.repeat(counts, 8) * mask) for mask in (~bits, bits)
    )
    # Leaves have no children. Using their own KT estimate as the children term leaves it unchanged by the weighting.
    levels = [Level(keys, zeros, ones, _kt_log_probability(zeros, ones))]
    for _ in range(depth - 2):
        levels.append(levels[-1].parents())
    return levels


def _compute_code_lengths(
    depth: int, top: Level, grams: pa.Array, counts: np.ndarray
) -> pa.Array:
    code_lengths = np.empty(len(grams), np.float32)
    for indices in _batch_by_subtree(depth, grams):
        (keys, bits), probs = _expand_bit_decisions(depth, grams.take(indices)), None
        for level in (
            *_levels(depth, grams.take(indices), counts[indices]),
            top,
            top.parents(),
        ):
            probs = level.mix(keys, bits, probs)
            keys = _parent_key(keys)
        code_lengths[indices] = -np.log2(probs).reshape(-1, 8).sum(axis=1)
    return pa.array(code_lengths)
