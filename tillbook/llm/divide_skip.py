"""T-occurrence search over a task-local inverted index, using DivideSkip (Li, Lu and Lu, 2008).

Finds the sets that appear in at least T of a query's posting lists. Such a set must appear at
least T - L times in the lists that remain after excluding the L longest. Only those short lists
are merged, and the few resulting candidates are looked up in the long ones by binary search.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from tillbook.llm.arrays import segment_ids

# Cost of a binary search step relative to a merge step.
_PROBE_COST = 0.002


class InvertedIndex:
    """Maps each shingle to a posting list: the ascending ids of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.count = len(sets)
        self.shingles, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        # All posting lists share one sorted array, with set s of list n encoded as n * count + s.
        self.entries = np.sort(
            list_ids * self.count + segment_ids([len(shingles) for shingles in sets])
        )
        self.members = (self.entries % self.count).tolist()

    def search(
        self, query: np.ndarray, min_overlap: int, id_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the sets in ``id_range`` that share at least ``min_overlap`` shingles with ``query``.

        Returns their ids and overlap counts.
        """
        list_ids = np.searchsorted(self.shingles, query)
        bases = (
            list_ids[self.shingles.take(list_ids, mode="clip") == query] * self.count
        )
        starts = np.searchsorted(self.entries, bases + id_range.start)
        ends = np.searchsorted(self.entries, bases + id_range.stop)
        longest_first = np.argsort(starts - ends)[: np.count_nonzero(ends > starts)]

        n_long = min(
            int(min_overlap / (_PROBE_COST * math.log2(len(id_range)) + 1)),
            min_overlap - 1,
        )
        long_lists = longest_first[:n_long]
        short_lists = longest_first[n_long:]
        spans = zip(starts[short_lists].tolist(), ends[short_lists].tolist())
        merged = list(merge_skip(self.members, spans, min_overlap - n_long))
        candidates, overlaps = np.array(merged, np.int64).reshape(-1, 2).T

        probes = bases[long_lists, None] + candidates
        nearest = self.entries.take(np.searchsorted(self.entries, probes), mode="clip")
        overlaps += np.count_nonzero(nearest == probes, axis=0)
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]


def merge_skip(
    postings: Sequence[int], spans: Iterator[tuple[int, int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield (id, count) for each id that appears in at least ``min_count`` posting lists.

    Each span delimits a sorted, non-empty list in ``postings``. If the smallest id misses the
    threshold, no id below the ``min_count``-th smallest list head can meet it, so the lists with
    smaller heads skip to that value.
    """
    heap = [(postings[start], start, end) for start, end in spans]
    heapify(heap)
    while len(heap) >= min_count:
        popped = [heappop(heap) for _ in range(min_count - 1)]
        target = heap[0][0]
        if not popped or popped[0][0] == target:
            while heap and heap[0][0] == target:
                popped.append(heappop(heap))
            yield target, len(popped)
            target += 1
        for _, pos, end in popped:
            pos = bisect_left(postings, target, pos, end)
            if pos < end:
                heappush(heap, (postings[pos], pos, end))
