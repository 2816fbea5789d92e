"""Bin packing within one task: best-fit decreasing, then local search over underfull bins.

The search increases the sum of squared bin loads (Fleszar and Hindi, 2002). This shifts load from
emptier bins to fuller ones, and bins that become empty are dropped.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable
from itertools import chain, combinations_with_replacement

import numpy as np

Bin = list[int]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the bin where it leaves the least free space."""
    bins, open_bins = [], []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def _exchange_candidates(lengths: Bin) -> dict[int, tuple[int, ...]]:
    """Return subsets of zero, one or two items from a bin, keyed by total length."""
    counts = Counter(lengths)
    pairs = combinations_with_replacement(counts, 2)
    pairs_by_total = {a + b: (a, b) for a, b in pairs if a != b or counts[a] > 1}
    return pairs_by_total | {length: (length,) for length in counts} | {0: ()}


def _move_items(lengths: tuple[int, ...], source: Bin, target: Bin) -> None:
    for length in lengths:
        source.remove(length)
        target.append(length)


def _run_exchange_pass(underfull: list[Bin], capacity: int) -> bool:
    """Apply the best exchanges for each bin, emptiest first, and return whether any were made.

    Candidates from all fuller bins are scored at once. A bin that has been the target of an
    exchange is excluded as a target for the rest of the pass, because its candidates are stale.
    """
    subsets = [_exchange_candidates(lengths) for lengths in underfull]
    bin_indices = np.repeat(
        np.arange(len(subsets)), [len(bin_subsets) for bin_subsets in subsets]
    )
    incoming = np.fromiter(chain.from_iterable(subsets), np.int64)
    loads = np.array([sum(lengths) for lengths in underfull], np.int64)[bin_indices]
    candidates = np.stack([bin_indices, incoming, loads])
    changed = False
    for source_index, source in enumerate(underfull):
        candidates = candidates[
            :, np.searchsorted(candidates[0], source_index, "right") :
        ]
        while candidates.size and 0 < sum(source) < capacity:
            bin_indices, incoming, loads = candidates
            source_subsets = _exchange_candidates(source)
            totals = np.array(sorted(source_subsets))
            # The gain is convex in the amount moved, so only the two feasible extremes matter.
            max_index = (
                np.searchsorted(totals, incoming + capacity - loads, "right") - 1
            )
            min_index = np.searchsorted(totals, incoming + sum(source) - capacity)
            options = totals[np.stack([max_index, np.minimum(min_index, max_index)])]
            delta = options - incoming
            gains = (
                delta
                * (delta + loads - sum(source))
                * (sum(source) - delta <= capacity)
            )
            outgoing = np.where(gains[0] >= gains[1], *options)
            gains = gains.max(axis=0)
            best = gains.argmax()
            if gains[best] <= 0:
                break
            target_index = bin_indices[best]
            _move_items(source_subsets[outgoing[best]], source, underfull[target_index])
            _move_items(
                subsets[target_index][incoming[best]], underfull[target_index], source
            )
            candidates = candidates[:, bin_indices != target_index]
            changed = True
    return changed


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Move or swap up to two items per bin at a time until no exchange improves the packing."""
    bins = [list(lengths) for lengths in bins]
    underfull = bins
    while True:
        underfull = sorted(
            (items for items in underfull if 0 < sum(items) < capacity), key=sum
        )
        if len(underfull) < 2 or not _run_exchange_pass(underfull, capacity):
            return [lengths for lengths in bins if lengths]
