"""Bin packing on a histogram of item sizes.

Items of equal size, and bins with identical contents, are processed as groups. Time and memory
therefore depend on the capacity but not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """``count`` identical bins, each with ``room`` free capacity and ``content`` as (size, copies) pairs."""

    room: int
    content: tuple[tuple[int, int], ...]
    count: int

    def filled(self, count: int, size: int, copies: int) -> BinGroup:
        return BinGroup(
            self.room - size * copies, (*self.content, (size, copies)), count
        )


def _find_dominant_items(available: np.ndarray, free_space: int) -> list[int] | None:
    """Return item sizes that provably dominate every other way to fill ``free_space``, or None if not found.

    ``available[size]`` counts the candidate items. One set dominates another if the other's items can be
    grouped so that each group fits in place of one of its own, so swapping them never needs an extra bin.
    """
    sizes = np.flatnonzero(available[: free_space + 1])
    if not len(sizes):
        return []
    largest = int(sizes[-1])
    items = np.repeat(sizes, np.minimum(available[sizes], 3))
    if largest == free_space or len(items) == 1 or items[:2].sum() > free_space:
        return [largest]
    if len(items) > 2 and items[:3].sum() <= free_space:
        return None
    # At most two items fit, so only pairs need to be compared with the largest item.
    partner_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, side="right"),
            np.arange(len(items)),
        )
        - 1
    )
    if (items + items[partner_indices])[partner_indices >= 0].max() <= largest:
        return [largest]
    if partner_indices[-1] < 0:
        return None
    partner_size = int(items[partner_indices[-1]])
    next_larger = items[items > partner_size][:2]
    return (
        [largest, partner_size]
        if len(next_larger) < 2 or next_larger.sum() > free_space
        else None
    )


def fix_dominant_bins(
    counts: np.ndarray, capacity: int
) -> tuple[list[BinGroup], np.ndarray]:
    """Return bins of up to three items that belong to an optimal packing, and the remaining item counts.

    Applies the reduction procedure of Martello and Toth (1990) until no more bins are found. A
    dominant set stays dominant as items are removed, so it is fixed as many times as the counts allow.
    """
    remaining, fixed_bins = counts.copy(), []
    while True:
        n_fixed = len(fixed_bins)
        for size in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[size]:
                available = remaining.copy()
                available[size] -= 1
                dominant_items = _find_dominant_items(available, capacity - size)
                if dominant_items is None:
                    break
                content = tuple(Counter([size, *dominant_items]).items())
                n_bins = int(
                    min(remaining[item_size] // copies for item_size, copies in content)
                )
                for item_size, copies in content:
                    remaining[item_size] -= n_bins * copies
                fixed_bins.append(
                    BinGroup(capacity - size - sum(dominant_items), content, n_bins)
                )
        if len(fixed_bins) == n_fixed:
            return fixed_bins, remaining


def best_fit_decreasing(counts: np.ndarray, capacity: int) -> list[BinGroup]:
    """Place each item, in decreasing size order, into the fullest bin that has room for it."""
    sorted_groups: list[BinGroup] = []
    for size in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[size])
        while n_remaining:
            index = bisect_left(sorted_groups, (size,))
            group = (
                sorted_groups.pop(index)
                if index < len(sorted_groups)
                else BinGroup(capacity, (), n_remaining)
            )
            # Adding an item only makes the best-fit bin a tighter fit, so add as many as it can hold.
            copies = min(group.room // size, n_remaining)
            n_bins = min(group.count, n_remaining // copies)
            insort(sorted_groups, group.filled(n_bins, size, copies))
            if group.content and n_bins < group.count:
                insort(sorted_groups, group._replace(count=group.count - n_bins))
            n_remaining -= n_bins * copies
    return sorted_groups


def pack_histogram(counts: np.ndarray, capacity: int) -> list[BinGroup]:
    """Pack ``counts[size]`` items of each size: fix the dominant bins, then apply best-fit decreasing."""
    fixed_bins, remaining = fix_dominant_bins(counts, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)
