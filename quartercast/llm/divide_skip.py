"""T-occurrence search over the posting lists of a block of sets, using DivideSkip (Li, Lu and Lu, 2008)."""

import heapq
import math
from bisect import bisect_left

import numpy as np

from quartercast.llm.arrays import (
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    splitmix64,
    segment_sums,
)

# Cost of a probe relative to a merge step, from the paper. Controls how many posting lists are treated as long.
_PROBE_COST = 0.0085


def merge_skip(
    posting_lists: list[list[int]], weights: list[int], threshold: int
) -> dict[int, int]:
    """Map each id to the total weight of the sorted ``posting_lists`` containing it, if at least ``threshold``.

    A min-heap holds the head of each list. When the smallest head is below the threshold weight, more lists are
    popped while their combined weight stays below it, and all popped lists skip ahead to the next head.
    """
    heap = [
        (postings[0], list_id)
        for list_id, postings in enumerate(posting_lists)
        if postings
    ]
    heapq.heapify(heap)
    matches = {}
    while heap:
        min_id, popped, weight = heap[0][0], [], 0
        while heap and (
            heap[0][0] == min_id or weight + weights[heap[0][1]] < threshold
        ):
            list_id = heapq.heappop(heap)[1]
            popped.append(list_id)
            weight += weights[list_id]
        if weight >= threshold:
            matches[min_id] = weight
        elif not heap:
            break
        target = min_id + 1 if weight >= threshold else heap[0][0]
        for list_id in popped:
            postings = posting_lists[list_id]
            if postings[-1] >= target:
                heapq.heappush(heap, (postings[bisect_left(postings, target)], list_id))
    return matches


class InvertedIndex:
    """Sorted posting lists of set ids for the elements that occur in more than one set of a block.

    Near-duplicates have hundreds of elements with identical posting lists. Each is stored once, weighted by its count.
    """

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        self.sizes = np.diff(offsets)
        order = np.argsort(elements, kind="stable")
        set_ids = segment_ids(self.sizes)[order]
        bounds = run_offsets(elements[order])
        lengths = np.diff(bounds)
        signatures = segment_sums(
            splitmix64(set_ids.view(np.uint64)), bounds, np.uint64
        )
        _, distinct, weights = np.unique(
            signatures, return_index=True, return_counts=True
        )
        length_order = np.argsort(lengths[distinct], kind="stable")[
            np.count_nonzero(lengths[distinct] == 1) :
        ]
        self._weights = weights[length_order]
        self._lengths = lengths[distinct[length_order]]
        self._members = set_ids[
            concat_ranges(bounds[distinct[length_order]], self._lengths)
        ]
        self._starts = counts_to_offsets(self._lengths)
        list_ids = segment_ids(self._lengths)
        self._entries = list_ids * len(self.sizes) + self._members
        self._lists_by_set = list_ids[np.argsort(self._members, kind="stable")]
        self._set_offsets = counts_to_offsets(
            np.bincount(self._members, minlength=len(self.sizes))
        )
        self.shared = segment_sums(self._weights[self._lists_by_set], self._set_offsets)

    def search(self, query_id: int, min_percent: int, mask: np.ndarray) -> np.ndarray:
        """Return ids of the sets in ``mask`` with at least ``min_percent``% Jaccard similarity to set ``query_id``."""
        min_overlap = -(
            -min_percent * (self.sizes + self.sizes[query_id]) // (100 + min_percent)
        )
        eligible = mask & (
            np.minimum(self.shared, self.shared[query_id]) >= min_overlap
        )
        if not eligible.any():
            return np.empty(0, np.int64)
        threshold = int(min_overlap[eligible].min())
        list_ids = self._lists_by_set[
            self._set_offsets[query_id] : self._set_offsets[query_id + 1]
        ][::-1]
        long_weight = min(
            threshold - 1,
            threshold / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1),
        )
        long_ids, short_ids = np.split(
            list_ids,
            [np.searchsorted(np.cumsum(self._weights[list_ids]), long_weight, "right")],
        )

        short_threshold = threshold - int(self._weights[long_ids].sum())
        matches = merge_skip(
            self._read(short_ids, eligible),
            self._weights[short_ids].tolist(),
            short_threshold,
        )
        candidates, overlaps = (
            np.fromiter(values, np.int64, len(matches))
            for values in (matches, matches.values())
        )

        probes = long_ids[:, None] * len(self.sizes) + candidates
        present = (
            self._entries.take(np.searchsorted(self._entries, probes), mode="clip")
            == probes
        )
        return candidates[
            overlaps + self._weights[long_ids] @ present >= min_overlap[candidates]
        ]

    def _read(self, list_ids: np.ndarray, eligible: np.ndarray) -> list[list[int]]:
        postings = self._members[
            concat_ranges(self._starts[list_ids], self._lengths[list_ids])
        ]
        mask = eligible[postings]
        set_ids = postings[mask].tolist()
        bounds = counts_to_offsets(mask)[
            counts_to_offsets(self._lengths[list_ids])
        ].tolist()
        return [set_ids[start:end] for start, end in zip(bounds, bounds[1:])]
