"""Plan a bin packing from a histogram of item lengths.

Items of equal length are interchangeable, as are bins with the same contents. The plan is therefore
run-length encoded, and its size depends on the bin capacity rather than the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import chain, islice, repeat
from typing import NamedTuple


class Placement(NamedTuple):
    """``per_bin`` items of ``length`` at ``offset`` in ``n_bins`` bins from ``first_bin``."""

    length: int
    per_bin: int
    offset: int
    first_bin: int
    n_bins: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Fix bins that belong to an optimal packing, then pack the rest with best-fit decreasing."""
    fixed_bins, remaining = reduce_by_dominance(counts, capacity)
    placements, n_bins = [], 0
    for lengths, n_copies in fixed_bins:
        for index, length in enumerate(lengths):
            placements.append(
                Placement(length, 1, sum(lengths[:index]), n_bins, n_copies)
            )
        n_bins += n_copies
    return [*placements, *_pack_best_fit(remaining, capacity, n_bins)]


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[tuple[tuple[int, ...], int]], dict[int, int]]:
    """Apply the reduction procedure of Martello and Toth (1990).

    Set A dominates set B if B can be partitioned into groups that are each no larger than a
    distinct item of A. If a set of up to three items dominates every feasible set containing its
    first item, swaps can turn any packing into one with this bin, so fixing it preserves
    optimality. Returns the fixed bins with their multiplicities, and the remaining item counts.
    """
    remaining = _RemainingItems(counts)
    fixed_bins = []
    for length in sorted(counts, reverse=True):
        while remaining.counts[length]:
            remaining.change(length, -1)
            dominant_items = _find_dominant_items(remaining, capacity - length)
            remaining.change(length, 1)
            if dominant_items is None:
                break
            # Removing items only removes alternatives, so the set stays dominant while available.
            required = Counter([length, *dominant_items])
            n_copies = min(remaining.counts[item] // n for item, n in required.items())
            for item, n in required.items():
                remaining.change(item, -n * n_copies)
            fixed_bins.append(((length, *dominant_items), n_copies))
    return fixed_bins, dict(+remaining.counts)


def _find_dominant_items(
    remaining: _RemainingItems, free_space: int
) -> tuple[int, ...] | None:
    """Return a dominant set of items for ``free_space``, or None if dominance cannot be proved."""
    largest = remaining.largest_within(free_space)
    if not largest:
        return ()
    if largest == free_space:
        return (largest,)
    smallest = remaining.smallest(3)
    if len(smallest) == 3 and sum(smallest) <= free_space:
        return None
    second = remaining.largest_within(free_space - largest, beside=largest)
    # Another pair is dominated if its total is <= largest, or its shorter item is <= second.
    for shorter in remaining.lengths_between(second + 1, free_space // 2):
        longer = remaining.largest_within(free_space - shorter, beside=shorter)
        if longer >= shorter and longer + shorter > largest:
            return None
    return (largest, second) if second else (largest,)


def _pack_best_fit(
    counts: Mapping[int, int], capacity: int, first_bin: int
) -> Iterator[Placement]:
    """Pack items with best-fit decreasing, processing each run of equivalent bins in bulk."""
    runs = {capacity: [(first_bin, sum(counts.values()))]}
    free_spaces = [capacity]

    def add_run(free_space: int, start_bin: int, n_bins: int) -> None:
        if free_space and n_bins:
            if free_space not in runs:
                insort(free_spaces, free_space)
            runs.setdefault(free_space, []).append((start_bin, n_bins))

    for length, n_items in sorted(counts.items(), reverse=True):
        while n_items:
            index = bisect_left(free_spaces, length)
            free_space = free_spaces[index]
            start_bin, n_bins = runs[free_space].pop()
            if not runs[free_space]:
                del runs[free_space], free_spaces[index]
            # The selected bin remains the best fit as long as another item of this length fits.
            per_bin = min(free_space // length, n_items)
            n_used = min(n_bins, n_items // per_bin)
            yield Placement(length, per_bin, capacity - free_space, start_bin, n_used)
            n_items -= per_bin * n_used
            add_run(free_space, start_bin + n_used, n_bins - n_used)
            add_run(free_space - per_bin * length, start_bin, n_used)


class _RemainingItems:
    """A sorted multiset of the lengths of items not yet assigned to a bin."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = +Counter(counts)
        self._lengths = sorted(self.counts)

    def change(self, length: int, delta: int) -> None:
        if not self.counts[length]:
            insort(self._lengths, length)
        self.counts[length] += delta
        if not self.counts[length]:
            del self._lengths[bisect_left(self._lengths, length)]

    def lengths_between(self, low: int, high: int) -> list[int]:
        return self._lengths[
            bisect_left(self._lengths, low) : bisect_right(self._lengths, high)
        ]

    def smallest(self, n: int) -> list[int]:
        items = chain.from_iterable(
            repeat(item, self.counts[item]) for item in self._lengths
        )
        return list(islice(items, n))

    def largest_within(self, free_space: int, beside: int = 0) -> int:
        """Return the largest length that fits, excluding one item of length ``beside``, or 0."""
        index = bisect_right(self._lengths, free_space)
        if index and self._lengths[index - 1] == beside and self.counts[beside] == 1:
            index -= 1
        return self._lengths[index - 1] if index else 0
