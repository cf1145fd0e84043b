"""T-occurrence search on inverted lists (Li, Lu and Lu 2008), for the sets within a single task."""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from math import log2

import numpy as np

from tidepress.llm.batches import mix, find_runs

# Coefficient from the paper that balances merge cost against probe cost.
_MU = 0.0085

WeightedList = tuple[list[int], int]


def find_similar_sets(
    shingles: np.ndarray,
    sizes: list[int],
    threshold_pct: int,
    components: np.ndarray | None = None,
) -> Iterator[tuple[int, int, int]]:
    """Yield `(set, earlier set, overlap)` where Jaccard similarity is at least `threshold_pct`.

    `shingles` holds the sets concatenated in ascending order of size. If `components` is given,
    sets in the same component are not compared and each match merges two components in place, so
    the yielded pairs form a spanning forest over the initial components.
    """
    lists_by_set = _build_inverted_lists(shingles, sizes)
    for probe, size in enumerate(sizes):
        first = bisect_left(sizes, -(-threshold_pct * size // 100), 0, probe)

        def get_candidates() -> list[int]:
            if components is None:
                return list(range(first, probe))
            return (
                first + np.flatnonzero(components[first:probe] != components[probe])
            ).tolist()

        def get_min_overlap(other: int) -> int:
            return -(-threshold_pct * (size + sizes[other]) // (100 + threshold_pct))

        candidates = get_candidates()
        for other, overlap in divide_skip(
            lists_by_set[probe], candidates, get_min_overlap
        ):
            yield probe, other, overlap
            if components is not None:
                components[components == components[other]] = components[probe]
                candidates[:] = get_candidates()


def divide_skip(
    lists: list[WeightedList],
    candidates: list[int],
    get_min_weight: Callable[[int], int],
) -> Iterator[tuple[int, int]]:
    """Yield `(candidate, weight)` where the lists containing it total at least its minimum weight.

    `lists` must be sorted shortest first, and `get_min_weight` must be non-decreasing over
    `candidates`. The longest lists are excluded from the merge as long as their combined weight
    stays below the threshold. The rest are merged, and only candidates with enough weight there
    are looked up in the long lists.
    """
    if not lists or not candidates:
        return
    threshold = get_min_weight(candidates[0])
    split = len(lists)
    long_weight = 0
    max_long_weight = min(
        threshold - 1, threshold / (_MU * log2(len(lists[-1][0])) + 1)
    )
    while split and long_weight + lists[split - 1][1] <= max_long_weight:
        split -= 1
        long_weight += lists[split][1]
    long_lists = lists[split:]
    for candidate, weight in _merge_skip(
        lists[:split], candidates, threshold - long_weight
    ):
        upper_bound = weight + long_weight
        min_weight = get_min_weight(candidate)
        for postings, list_weight in long_lists:
            if upper_bound < min_weight:
                break
            position = bisect_left(postings, candidate)
            if position == len(postings) or postings[position] != candidate:
                upper_bound -= list_weight
        if upper_bound >= min_weight:
            yield candidate, upper_bound


def _merge_skip(
    lists: list[WeightedList], candidates: list[int], threshold: int
) -> Iterator[tuple]:
    """Merge the lists with a min-heap, skipping ids whose weight cannot reach `threshold`."""
    heap, popped, target = [], range(len(lists)), 0
    while (candidate_idx := bisect_left(candidates, target)) < len(candidates):
        target = candidates[candidate_idx]
        popped = list(popped)
        while heap and heap[0][0] < target:
            popped.append(heappop(heap)[1])
        for list_idx in popped:
            postings = lists[list_idx][0]
            if (position := bisect_left(postings, target)) < len(postings):
                heappush(heap, (postings[position], list_idx))
        if not heap:
            return
        popped, weight = [], 0
        while heap and heap[0][0] == target:
            popped.append(heappop(heap)[1])
            weight += lists[popped[-1]][1]
        if weight >= threshold:
            yield target, weight
            target += 1
            continue
        while heap and weight + lists[heap[0][1]][1] < threshold:
            popped.append(heappop(heap)[1])
            weight += lists[popped[-1]][1]
        if not heap:
            return
        target = heap[0][0]


def _build_inverted_lists(
    shingles: np.ndarray, sizes: list[int]
) -> list[list[WeightedList]]:
    """Return the inverted lists that each set shares with other sets, shortest first.

    Identical lists are deduplicated and weighted by their count.
    """
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    starts, lengths = find_runs(shingles[order])
    set_hashes = mix(mix(np.arange(1, len(sizes) + 1, dtype=np.uint64)))
    list_hashes = np.add.reduceat(set_hashes[set_ids], starts)
    shared = np.flatnonzero(lengths > 1)
    _, first, weights = np.unique(
        list_hashes[shared], return_index=True, return_counts=True
    )
    distinct = zip(
        *(a.tolist() for a in (lengths[shared[first]], starts[shared[first]], weights))
    )
    lists_by_set = [[] for _ in sizes]
    for length, start, weight in sorted(distinct):
        entry = set_ids[start : start + length].tolist(), weight
        for set_id in entry[0]:
            lists_by_set[set_id].append(entry)
    return lists_by_set
