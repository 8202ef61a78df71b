"""Multiway number partitioning by the largest differencing method (Karmarkar and Karp, 1982)."""

import heapq
from collections.abc import Iterable, Sequence

import numpy as np

# The non-empty parts of a partial partition as (total weight, representative index), by descending weight.
_PartialPartition = list[tuple[int, int]]


def partition_by_differencing(
    partials: Iterable[Sequence[int]], num_parts: int
) -> np.ndarray:
    """Merge partial partitions into one and return the part index of each weight, in input order.

    A partial partition is 1 to `num_parts` weights that must be assigned to different parts. The two with the largest
    spread are merged, pairing the heaviest part of one with the lightest of the other, until only one remains.
    Part 0 is the heaviest.
    """
    parents: list[int] = []
    heap = []
    for weights in partials:
        indices = range(len(parents), len(parents) + len(weights))
        parents.extend(indices)
        heap.append(_to_heap_entry(list(zip(weights, indices)), num_parts))
    if not heap:
        return np.empty(0, int)
    heapq.heapify(heap)

    while len(heap) > 1:
        (_, first), (_, second) = heapq.heappop(heap), heapq.heappop(heap)
        num_empty = num_parts - len(first)
        for offset, (weight, root) in enumerate(second[num_empty:], 1):
            total, parents[root] = first[-offset]
            first[-offset] = total + weight, parents[root]
        heapq.heappush(heap, _to_heap_entry(first + second[:num_empty], num_parts))

    roots = np.array(parents)
    while (roots != roots[roots]).any():
        roots = roots[roots]
    [(_, result)] = heap
    part_by_root = np.empty(len(roots), int)
    part_by_root[[root for _, root in result]] = range(len(result))
    return part_by_root[roots]


def add_to_parts(totals: Sequence[int], weights: Sequence[int]) -> np.ndarray:
    """Return the part index assigned to each new weight, given the current `totals` of the parts."""
    assignments = partition_by_differencing(
        [totals, *((weight,) for weight in weights)], len(totals)
    )
    return np.argsort(assignments[: len(totals)])[assignments[len(totals) :]]


def _to_heap_entry(
    partial: _PartialPartition, num_parts: int
) -> tuple[int, _PartialPartition]:
    partial.sort(reverse=True)
    min_total = partial[-1][0] if len(partial) == num_parts else 0
    return min_total - partial[0][0], partial
