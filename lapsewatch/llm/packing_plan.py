"""Compute a bin-packing plan for sequences from a histogram of piece lengths.

Running time and plan size depend only on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT_SIZE = 3


class PackingPattern(NamedTuple):
    """An ordered layout of ``(length, count)`` pairs and the number of sequences that use it."""

    contents: tuple[tuple[int, int], ...]
    sequences: int


class _PieceInventory:
    """The remaining pieces, indexed by the subset sums of up to three pieces.

    ``_ways[k][s]`` counts the combinations of k available pieces with sum s. It is a product of
    one polynomial per length, so when a length runs low, its old factor is divided out and the
    updated one is multiplied in.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((MAX_COMPLEMENT_SIZE + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add ``count`` pieces of the given length, or remove pieces if ``count`` is negative."""
        old_capped_count = min(self.counts[length], MAX_COMPLEMENT_SIZE)
        self.counts[length] += count
        new_capped_count = min(self.counts[length], MAX_COMPLEMENT_SIZE)
        if old_capped_count != new_capped_count:
            sizes = range(1, MAX_COMPLEMENT_SIZE + 1)
            for size in sizes:
                self._ways[size] -= self._ways_with(length, old_capped_count, size)
            for size in reversed(sizes):
                self._ways[size] += self._ways_with(length, new_capped_count, size)

    def consume(self, combination: Counter[int], max_repeats: int) -> int:
        """Remove up to ``max_repeats`` copies of a combination and return the number removed."""
        repeats = min(
            max_repeats,
            *(int(self.counts[length]) // n for length, n in combination.items()),
        )
        for length, needed in combination.items():
            self.add(length, -needed * repeats)
        return repeats

    def complement(self, length: int, gap: int, sizes: range) -> list[int] | None:
        """Find the fewest pieces that fill ``gap`` exactly, excluding one piece of ``length``."""
        self.add(length, -1)
        size = next((size for size in sizes if self._ways[size, gap]), None)
        combination = None if size is None else self._combination(gap, size)
        self.add(length, 1)
        return combination

    def _combination(self, total: int, size: int) -> list[int]:
        """Return ``size`` piece lengths that sum to ``total``.

        Similar lengths are preferred in order to save short pieces, which fit more gaps.
        """
        if size == 0:
            return []
        candidates = np.flatnonzero(
            (self.counts[: total + 1] > 0) * self._ways[size - 1, total::-1]
        )
        return next(
            [length, *rest]
            for length in candidates[
                np.argsort(abs(candidates * size - total), stable=True)
            ].tolist()
            if (rest := self.complement(length, total - length, range(size - 1, size)))
            is not None
        )

    def _ways_with(self, length: int, available: int, size: int) -> np.ndarray:
        ways = np.zeros_like(self.counts)
        for copies in range(1, min(available, size) + 1):
            ways[copies * length :] += self._ways[size - copies, : -copies * length]
        return ways


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that cover ``counts`` exactly, heuristically minimizing the sequence count.

    Uses best-fit decreasing: longest first, each piece goes to the sequence with the smallest gap
    that fits it. If one, two or three available pieces fill the remaining gap exactly, they are
    packed too. Otherwise the gap stays open for the best fit among shorter pieces.

    When short pieces are scarce, using pairs and triples on the longest pieces leaves too few for
    later. Several length thresholds for allowing them are therefore tried, and the plan with the
    fewest sequences is returned.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"Lengths must be between 1 and {capacity}")
    plans = [
        _build_plan(counts, capacity, capacity * tenths // 10)
        for tenths in (10, 5, 4, 3, 1)
    ]
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


def _build_plan(
    counts: Mapping[int, int], capacity: int, combine_threshold: int
) -> list[PackingPattern]:
    inventory = _PieceInventory(counts, capacity)
    patterns_by_gap = [(capacity, PackingPattern((), sum(counts.values())))]
    for length in sorted(counts, reverse=True):
        sizes = range(MAX_COMPLEMENT_SIZE + 1 if length <= combine_threshold else 2)
        while remaining := int(inventory.counts[length]):
            gap, (contents, num_sequences) = patterns_by_gap.pop(
                bisect_left(patterns_by_gap, (length,))
            )
            if (
                complement := inventory.complement(length, gap - length, sizes)
            ) is not None:
                combination = Counter([length, *complement])
            else:
                combination = Counter({length: min(gap // length, remaining)})
            num_extended = inventory.consume(combination, num_sequences)
            extended_pattern = PackingPattern(
                (*contents, *combination.items()), num_extended
            )
            insort(
                patterns_by_gap, (gap - sum(combination.elements()), extended_pattern)
            )
            if num_extended < num_sequences:
                insort(
                    patterns_by_gap,
                    (gap, PackingPattern(contents, num_sequences - num_extended)),
                )
    return [pattern for _, pattern in patterns_by_gap if pattern.contents]
