"""T-occurrence search over the shingle sets within a single task.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches" (2008).
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction

import numpy as np

# DivideSkip's coefficient. It is small because a vectorised probe is much cheaper than a heap operation.
_MU = 0.002
_INITIAL_PROBES = 32


def merge_skip(
    posting_lists: Sequence[Sequence[int]], min_count: int
) -> dict[int, int]:
    """Return counts for the values in at least ``min_count`` lists. Lists must be ascending and non-empty."""
    heap = [(postings[0], list_id, 0) for list_id, postings in enumerate(posting_lists)]
    heapq.heapify(heap)
    counts = {}
    while len(heap) >= min_count:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_count:
            counts[value] = len(popped)
            target = value + 1
        else:
            # No value below the top of the remaining heap can reach min_count.
            popped.extend(
                [heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))]
            )
            target = heap[0][0]
        for _, list_id, pos in popped:
            postings = posting_lists[list_id]
            if (pos := bisect_left(postings, target, pos)) < len(postings):
                heapq.heappush(heap, (postings[pos], list_id, pos))
    return counts


class SetSimilaritySearch:
    """Jaccard similarity search within a collection of sets. Removed sets are excluded from results.

    Each set is a non-empty array of distinct shingles, identified by its index in ``sets``.
    """

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction):
        self.is_present = np.ones(len(sets), bool)
        self._sets = sets
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._threshold = threshold
        self._lists: _InvertedIndex | None = None

    def remove(self, set_ids: int | Sequence[int]) -> None:
        self.is_present[set_ids] = False

    def similar_to(self, query_id: int) -> dict[int, int]:
        """Return overlaps by id for the remaining sets whose Jaccard similarity to the query meets the threshold."""
        query_size, (numerator, denominator) = (
            self._sizes[query_id],
            self._threshold.as_integer_ratio(),
        )
        required_overlaps = -(
            -numerator * (query_size + self._sizes) // (numerator + denominator)
        )
        is_eligible = self.is_present & (
            required_overlaps <= np.minimum(query_size, self._sizes)
        )
        if not is_eligible.any():
            return {}
        # Rebuilding the index once half its sets are removed keeps posting lists short and at most doubles the work.
        if (
            self._lists is None
            or 2 * np.count_nonzero(self.is_present) <= self._lists.n_sets
        ):
            self._lists = _InvertedIndex(self._sets, np.flatnonzero(self.is_present))
        return self._lists.divide_skip(
            self._sets[query_id],
            np.where(is_eligible, required_overlaps, query_size + 1),
        )


class _InvertedIndex:
    """Maps each shingle to an ascending posting list of the ``set_ids`` that contain it."""

    def __init__(self, sets: Sequence[np.ndarray], set_ids: np.ndarray):
        self.n_sets = len(set_ids)
        indexed_sets = [sets[set_id] for set_id in set_ids]
        shingles = np.concatenate(indexed_sets)
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        self._holders = np.repeat(set_ids, list(map(len, indexed_sets)))[order]
        is_first = np.append(True, shingles[1:] != shingles[:-1])
        self._shingles = shingles[is_first]
        self._offsets = np.flatnonzero(np.append(is_first, True))
        # Pack all posting lists into one sorted array so a single binary search call can probe many of them.
        self._entries = (np.cumsum(is_first) - 1) << 32 | self._holders

    def divide_skip(
        self, query: np.ndarray, required_overlaps: np.ndarray
    ) -> dict[int, int]:
        """Return overlaps by id for the sets that share at least their ``required_overlaps`` with the query."""
        min_overlap = int(required_overlaps.min())
        positions = np.searchsorted(self._shingles, query)
        list_ids = positions[self._shingles.take(positions, mode="clip") == query]
        if len(list_ids) < min_overlap:
            return {}
        lengths = self._offsets[list_ids + 1] - self._offsets[list_ids]
        n_long = min(
            int(min_overlap / (_MU * math.log2(lengths.max()) + 1)), min_overlap - 1
        )
        short_lists, long_lists = np.split(
            list_ids[np.argsort(lengths, kind="stable")], [len(list_ids) - n_long]
        )

        bounds = zip(
            self._offsets[short_lists].tolist(),
            self._offsets[short_lists + 1].tolist(),
            strict=True,
        )
        counts = merge_skip(
            [self._holders[start:stop].tolist() for start, stop in bounds],
            min_overlap - n_long,
        )
        candidates = np.fromiter(counts, np.int64)
        overlaps = np.fromiter(counts.values(), np.int64)
        n_probes = _INITIAL_PROBES
        while True:
            is_viable = overlaps + len(long_lists) >= required_overlaps[candidates]
            candidates = candidates[is_viable]
            overlaps = overlaps[is_viable]
            if not len(long_lists) or not len(candidates):
                return dict(zip(candidates.tolist(), overlaps.tolist(), strict=True))
            probes = long_lists[:n_probes, None] << 32 | candidates
            overlaps += (
                self._entries.take(np.searchsorted(self._entries, probes), mode="clip")
                == probes
            ).sum(axis=0)
            long_lists = long_lists[n_probes:]
            n_probes = 2 * n_probes
