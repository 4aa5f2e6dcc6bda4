"""Bin packing on a length histogram: dominance reduction followed by best-fit decreasing.

Pieces of equal length are interchangeable, so the plan only records how many sequences use each combination of
lengths. Its size is bounded by the capacity, regardless of corpus size. The reduction follows Martello and Toth,
"Lower bounds and reduction procedures for the bin packing problem" (1990).
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A sequence layout of (length, copies) pairs, used ``repeats`` times. ``dominant`` if fixed by the reduction."""

    contents: tuple[tuple[int, int], ...]
    repeats: int
    dominant: bool


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that cover every piece exactly once, with at most three patterns per distinct length."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    dominant_patterns, remaining = reduce_by_dominance(counts)
    return dominant_patterns + best_fit_decreasing(remaining)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[PackingPattern], np.ndarray]:
    """Return patterns of up to three pieces that belong to some optimal packing, along with the remaining counts.

    Removing pieces only eliminates alternatives, so a dominant pattern is repeated until its pieces run out.
    """
    counts, capacity, patterns = counts.copy(), len(counts) - 1, []
    while True:
        previous_count = len(patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (
                    other_lengths := _find_dominant_lengths(
                        counts, length, capacity - length
                    )
                )
                is not None
            ):
                contents = tuple(
                    sorted(Counter((length, *other_lengths)).items(), reverse=True)
                )
                repeats = min(
                    int(counts[piece_length]) // copies
                    for piece_length, copies in contents
                )
                for piece_length, copies in contents:
                    counts[piece_length] -= copies * repeats
                patterns.append(PackingPattern(contents, repeats, True))
        if len(patterns) == previous_count:
            return patterns, counts


def _find_dominant_lengths(
    counts: np.ndarray, length: int, free_space: int
) -> tuple[int, ...] | None:
    """Return lengths that dominate every other way to fill a piece's sequence, or None if none provably do."""
    available = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available, 3))
    if not len(candidates):
        return ()
    largest = int(candidates[-1])
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return (largest,)
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two candidates fit. Pair each with the longest preceding candidate that fits alongside it.
    pair_index = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if (candidates + candidates[pair_index])[pair_index >= 0].max() <= largest:
        return (largest,)
    longer = candidates[pair_index[-1] + 1 :]
    if pair_index[-1] >= 0 and (len(longer) < 2 or longer[:2].sum() > free_space):
        return largest, int(candidates[pair_index[-1]])
    return None


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence it fits. Identical sequences are updated in bulk."""
    capacity = len(counts) - 1
    bins: list[tuple[int, tuple, int]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_index = bisect_left(bins, (length,))
            free_space, contents, repeats = (
                bins.pop(best_index)
                if best_index < len(bins)
                else (capacity, (), remaining)
            )
            # A sequence that receives a piece remains the best fit as long as another piece of this length fits.
            copies = min(free_space // length, remaining)
            n_used = min(repeats, remaining // copies)
            insort(
                bins,
                (free_space - copies * length, (*contents, (length, copies)), n_used),
            )
            if contents and n_used < repeats:
                insort(bins, (free_space, contents, repeats - n_used))
            remaining -= n_used * copies
    return [PackingPattern(contents, repeats, False) for _, contents, repeats in bins]
