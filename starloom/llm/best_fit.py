"""Best-fit-decreasing bin packing with a segment tree of free capacities (Ding et al., 2024)."""

from collections import defaultdict
from collections.abc import Sequence


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items longest first into the tightest bin. Return each bin's ``lengths`` indices."""
    bins: list[list[int]] = []
    open_bins = _CapacitySegmentTree(capacity)
    for item_idx in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        free_capacity = open_bins.least_room(lengths[item_idx])
        if free_capacity is None:
            target_bin, free_capacity = [], capacity
            bins.append(target_bin)
        else:
            target_bin = open_bins.take(free_capacity)
        target_bin.append(item_idx)
        if free_capacity > lengths[item_idx]:
            open_bins.put(free_capacity - lengths[item_idx], target_bin)
    return bins


class _CapacitySegmentTree:
    """Max segment tree in which leaf r holds r if any bin has free capacity r, otherwise 0."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def least_room(self, length: int) -> int | None:
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def put(self, free_capacity: int, bin_items: list[int]) -> None:
        self._bins[free_capacity].append(bin_items)
        self._refresh(free_capacity)

    def take(self, free_capacity: int) -> list[int]:
        bin_items = self._bins[free_capacity].pop()
        self._refresh(free_capacity)
        return bin_items

    def _refresh(self, free_capacity: int) -> None:
        node = self._leaves + free_capacity
        self._tree[node] = free_capacity if self._bins[free_capacity] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])
