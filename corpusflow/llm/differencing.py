"""Bin packing by multiway differencing (Karmarkar and Karp, 1982)."""

import bisect
import heapq
from collections.abc import Sequence

Subset = tuple[int, list[int]]

# Number of least-loaded windows to try when rebalancing an overfull one, before adding a window.
_MAX_REBALANCE_CANDIDATES = 256


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into balanced windows within ``capacity`` and return each window's item indices.

    Starts from a lower bound on the window count. One multiway pass leaves loads differing by about
    one short item, so overfull windows are rebalanced with less loaded ones. If that fails, enough
    empty windows are added to hold the overflow (at least one).
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"A piece of {max(lengths)} tokens is longer than a window of {capacity}"
        )
    num_large = sum(2 * length > capacity for length in lengths)
    windows = sorted(
        partition_balanced(lengths, max(1, num_large, -(-sum(lengths) // capacity)))
    )
    while windows and windows[-1][0] > capacity:
        if not _rebalance_fullest_window(windows, lengths):
            overflow = sum(max(0, load - capacity) for load, _ in windows)
            windows[:0] = [(0, []) for _ in range(-(-overflow // capacity))]
    return [items for _, items in windows if items]


def _rebalance_fullest_window(windows: list[Subset], lengths: Sequence[int]) -> bool:
    """Rebalance the fullest window with the least-loaded window that reduces its load.

    ``windows`` must be sorted by load and is updated in place. Returns whether it succeeded.
    """
    max_load, items = windows[-1]
    for candidate_idx in range(min(_MAX_REBALANCE_CANDIDATES, len(windows) - 1)):
        combined_items = items + windows[candidate_idx][1]
        subsets = partition_balanced([lengths[item] for item in combined_items], 2)
        if max(load for load, _ in subsets) < max_load:
            del windows[-1], windows[candidate_idx]
            for load, indices in subsets:
                bisect.insort(
                    windows, (load, [combined_items[index] for index in indices])
                )
            return True
    return False


def partition_balanced(lengths: Sequence[int], num_subsets: int) -> list[Subset]:
    """Partition item indices into at most ``num_subsets`` balanced ``(load, items)`` subsets.

    Each item starts as its own partial partition. The two with the greatest imbalance are merged,
    pairing the heaviest subset of one with the lightest of the other, until one remains. A partial
    partition is a heap of only its non-empty subsets, so the cost of a merge is bounded by the
    number of subsets in the smaller partition.
    """
    partitions = [
        (-length, index, length, [(length, [index])])
        for index, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, index, max_load, larger = heapq.heappop(partitions)
        _, _, other_max_load, smaller = heapq.heappop(partitions)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        overlap = range(len(larger) + len(smaller) - num_subsets)
        left, right = (
            [heapq.heappop(heap) for _ in overlap] for heap in (larger, smaller)
        )
        max_load = max(max_load, other_max_load)
        for (load, items), (other_load, other_items) in zip(left, reversed(right)):
            items += other_items
            smaller.append((load + other_load, items))
            max_load = max(max_load, load + other_load)
        for subset in smaller:
            heapq.heappush(larger, subset)
        min_load = larger[0][0] if len(larger) == num_subsets else 0
        heapq.heappush(partitions, (min_load - max_load, index, max_load, larger))
    return partitions[0][3] if partitions else []
