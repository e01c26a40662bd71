"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008): find the sets in at least T of a query's posting lists."""

import math
from bisect import bisect_right
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from hearthbook.llm.arrays import bounds_to_row_indices, ranges, run_bounds

# Cost of a probe relative to a merge step, which determines how many lists are treated as long. Value from the paper.
MU = 0.0085


class InvertedLists:
    """Inverted index mapping each token to a sorted posting list of the ids of the sets that contain it.

    Posting lists are run-length encoded as half-open run boundaries: [2, 5, 7, 8] represents 2, 3, 4 and 7. With
    near-duplicates, almost every set is in almost every list, so a list's cost depends only on the few sets it omits.
    """

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray) -> None:
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        set_ids = bounds_to_row_indices(bounds)[order]
        runs = run_bounds(tokens, set_ids - np.arange(len(set_ids)))
        list_bounds = run_bounds(tokens[runs[:-1]])
        boundaries = np.column_stack(
            [set_ids[runs[:-1]], set_ids[runs[1:] - 1] + 1]
        ).ravel()
        self._tokens = tokens[runs[list_bounds[:-1]]]
        self._lengths = np.diff(runs[list_bounds])
        self._edges = boundaries.tolist()
        self._edge_bounds = 2 * list_bounds
        # Flatten all lists into one sorted array so that a single call can probe many of them.
        self._stride = len(bounds)
        self._keys = (
            bounds_to_row_indices(self._edge_bounds) * self._stride + boundaries
        )

    def search(
        self, query: np.ndarray, min_overlap: int, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlaps of sets with id below `id_limit` and at least `min_overlap` query tokens."""
        token_indices = np.searchsorted(self._tokens, query).clip(
            max=len(self._tokens) - 1
        )
        list_ids = token_indices[self._tokens[token_indices] == query]
        if len(list_ids) < min_overlap:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (MU * math.log2(self._lengths[list_ids[0]]) + 1)),
        )
        id_ranges = list(
            self._merge_skip(list_ids[n_long:], min_overlap - n_long, id_limit)
        )
        starts, ends, counts = np.array(id_ranges, np.int64).reshape(-1, 3).T
        candidates = ranges(starts, ends - starts)
        overlaps = np.repeat(counts, ends - starts) + self._probe(
            list_ids[:n_long], candidates
        )
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]

    def _merge_skip(
        self, list_ids: np.ndarray, min_overlap: int, id_limit: int
    ) -> Iterator[tuple[int, int, int]]:
        """Heap-merge the short lists into ranges (start, end, count) of set ids found in at least `min_overlap` lists."""
        boundaries = self._edges
        extents = zip(
            self._edge_bounds[list_ids].tolist(),
            self._edge_bounds[list_ids + 1].tolist(),
        )
        pending = [(boundaries[run], run, stop) for run, stop in extents]
        heapify(pending)
        active: list[tuple[int, int, int]] = []
        cursor = 0
        while cursor < id_limit and len(pending) + len(active) >= min_overlap:
            if active and active[0][0] <= cursor:
                # This list's run has ended: advance to its first run that ends after the cursor.
                _, run, stop = heappop(active)
                run = bisect_right(boundaries, cursor, run, stop) & ~1
                if run < stop:
                    heappush(pending, (boundaries[run], run, stop))
            elif pending and (len(active) < min_overlap or pending[0][0] <= cursor):
                # With too few active lists, no set before the next list's head can qualify, so skip to it.
                start, run, stop = heappop(pending)
                cursor = max(cursor, start)
                heappush(active, (boundaries[run + 1], run, stop))
            else:
                end = min(
                    active[0][0], pending[0][0] if pending else id_limit, id_limit
                )
                yield cursor, end, len(active)
                cursor = end

    def _probe(self, list_ids: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the long lists containing each candidate. An id is in a run if an odd number of boundaries are <= it."""
        keys = np.sort(list_ids)[:, None] * self._stride + candidates
        return (np.searchsorted(self._keys, keys, side="right") & 1).sum(axis=0)
