"""Plan a bin packing using only a histogram of item lengths.

Identical bins are processed as a group, so time and memory depend on the capacity and not on the
number of items. The reduction follows Martello and Toth, "Lower bounds and reduction procedures
for the bin packing problem" (1990).
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from itertools import islice
from typing import NamedTuple


class BinGroup(NamedTuple):
    """`count` identical bins, whose `contents` are `(length, items per bin)` pairs."""

    contents: tuple[tuple[int, int], ...]
    count: int


class _RemainingItems:
    """A sorted multiset of the lengths of items not yet assigned to a bin."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = Counter(
            {length: count for length, count in counts.items() if count}
        )
        self.lengths = sorted(self.counts)

    def add(self, length: int, count: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += count
        if not self.counts[length]:
            del self.counts[length], self.lengths[bisect_left(self.lengths, length)]

    def largest(self, free_space: int, beside: int = 0) -> int:
        """Return the longest length that fits, or 0, excluding one item of length `beside`."""
        index = bisect_right(self.lengths, free_space) - 1
        if index >= 0 and self.lengths[index] == beside and self.counts[beside] == 1:
            index -= 1
        return self.lengths[index] if index >= 0 else 0

    def can_fit(self, n_items: int, free_space: int, longer_than: int = 0) -> bool:
        """Return whether some `n_items` items, each longer than `longer_than`, fit together."""
        index = bisect_right(self.lengths, longer_than)
        items = (
            n
            for n in self.lengths[index : index + n_items]
            for _ in range(self.counts[n])
        )
        shortest = list(islice(items, n_items))
        return len(shortest) == n_items and sum(shortest) <= free_space


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Return bins of up to three items that belong to an optimal packing, and the remaining items.

    Removing items creates no new alternatives, so each dominant bin is repeated as often as possible.
    """
    remaining = _RemainingItems(counts)
    fixed_bins = []
    previous_size = -1
    while previous_size < len(fixed_bins):
        previous_size = len(fixed_bins)
        for length in remaining.lengths[::-1]:
            while remaining.counts[length]:
                remaining.add(length, -1)
                dominant_items = _find_dominant_items(remaining, capacity - length)
                remaining.add(length, 1)
                if dominant_items is None:
                    break
                contents = Counter([length, *dominant_items])
                n_bins = min(
                    remaining.counts[item] // per_bin
                    for item, per_bin in contents.items()
                )
                for item, per_bin in contents.items():
                    remaining.add(item, -per_bin * n_bins)
                fixed_bins.append(BinGroup(tuple(contents.items()), n_bins))
    return fixed_bins, dict(remaining.counts)


def _find_dominant_items(
    remaining: _RemainingItems, free_space: int
) -> list[int] | None:
    """Return items that provably dominate every other choice for `free_space`, or `None`."""
    first = remaining.largest(free_space)
    if not first:
        return []
    if first == free_space or not remaining.can_fit(2, free_space):
        return [first]
    if remaining.can_fit(3, free_space):
        return None
    short_lengths = remaining.lengths[
        : bisect_right(remaining.lengths, free_space // 2)
    ]
    if all(
        item + remaining.largest(free_space - item, beside=item) <= first
        for item in short_lengths
    ):
        return [first]
    second = remaining.largest(free_space - first, beside=first)
    if second and not remaining.can_fit(2, free_space, longer_than=second):
        return [first, second]
    return None


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Assign each item, longest first, to the fullest bin with enough free space."""
    by_free_space: list[tuple[int, BinGroup]] = []
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            index = bisect_left(by_free_space, length, key=lambda entry: entry[0])
            free_space, bins = (
                by_free_space.pop(index)
                if index < len(by_free_space)
                else (capacity, BinGroup((), n_remaining))
            )
            # A bin that takes one item of this length stays the best fit until no more fit.
            per_bin = min(free_space // length, n_remaining)
            n_filled = min(bins.count, n_remaining // per_bin)
            n_remaining -= n_filled * per_bin
            insort(
                by_free_space,
                (
                    free_space - per_bin * length,
                    BinGroup((*bins.contents, (length, per_bin)), n_filled),
                ),
            )
            if bins.contents and n_filled < bins.count:
                insort(
                    by_free_space,
                    (free_space, BinGroup(bins.contents, bins.count - n_filled)),
                )
    return [bins for _, bins in by_free_space]
