"""Vectorized Fenwick trees (Fenwick, 1994): many trees are built and searched together in a few array operations."""

import numpy as np

from hearthbook.llm.arrays import bounds_to_row_indices


class FenwickForest:
    """One Fenwick tree per segment of `counts`, delimited by consecutive `bounds`. Each column is a separate measure.

    Node i of a tree (1-based) stores the sum of the lowbit(i) rows ending at row i, where lowbit is the lowest set bit.
    """

    def __init__(self, counts: np.ndarray, bounds: np.ndarray) -> None:
        self._roots = bounds[:-1]
        self._sizes = np.diff(bounds)
        self._nodes = np.concatenate([np.zeros((1, counts.shape[1]), np.int64), counts])
        tree_ids = bounds_to_row_indices(bounds)
        nodes = np.arange(1, len(counts) + 1)
        positions = nodes - self._roots[tree_ids]
        remaining = bounds[tree_ids + 1] - nodes
        bit = 1
        while len(nodes):
            is_complete = positions & bit > 0
            children = nodes[is_complete & (remaining >= bit)]
            self._nodes[children + bit] += self._nodes[children]
            nodes = nodes[~is_complete]
            positions = positions[~is_complete]
            remaining = remaining[~is_complete]
            bit = 2 * bit

    def totals(self) -> np.ndarray:
        """Return each tree's sums over all of its rows."""
        sums = self._no_sums()
        positions = self._sizes.copy()
        while len(trees := np.flatnonzero(positions)):
            sums[trees] += self._nodes[self._roots[trees] + positions[trees]]
            positions &= positions - 1
        return sums

    def descend(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Use binary lifting to find each tree's longest prefix whose first measure sums to less than its target.

        Returns the prefix lengths, which are also the indices of the rows that reach the targets, and the prefix sums.
        """
        sums = self._no_sums()
        positions = np.zeros_like(self._sizes)
        for level in reversed(range(int(self._sizes.max(initial=0)).bit_length())):
            trees = np.flatnonzero(positions + (1 << level) <= self._sizes)
            next_sums = (
                sums[trees]
                + self._nodes[self._roots[trees] + positions[trees] + (1 << level)]
            )
            below_target = next_sums[:, 0] < targets[trees]
            sums[trees[below_target]] = next_sums[below_target]
            positions[trees[below_target]] += 1 << level
        return positions, sums

    def _no_sums(self) -> np.ndarray:
        return np.zeros((len(self._sizes), self._nodes.shape[1]), np.int64)
