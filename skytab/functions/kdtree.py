"""K-d tree for partitioning points across tasks and for nearest-neighbor search within a task.

Distances are represented as costs: the distance raised to the metric's power (2 for Euclidean, 1 for Manhattan).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

METRIC_POWERS = {"euclidean": 2, "manhattan": 1}
ROUNDING_MARGIN = 1e-13

_LEAF_SIZE = 256
_PAIRS_PER_BATCH = 100_000
# Sized so that the query-to-leaf cost matrix fits in the CPU cache.
_QUERIES_PER_SCAN = 256
_MAX_COST = np.finfo(float).max


class KdTree:
    """Median-split k-d tree with `2 ** depth` leaves. Node 1 is the root; node `i` has children `2i` and `2i + 1`."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth, self.leaves = depth, 1 << depth
        self.axis, self.cut = np.zeros(self.leaves, int), np.full(self.leaves, np.inf)
        self.low = np.full((2 * self.leaves, points.shape[1]), np.inf)
        self.high = -self.low
        points_by_node = {1: points}
        for node in range(1, self.leaves):
            node_points = points_by_node.pop(node)
            if len(node_points):
                self.axis[node] = node_points.var(axis=0).argmax()
                values = np.sort(node_points[:, self.axis[node]])
                self.cut[node] = min(
                    values[(len(node_points) - 1) // 2],
                    np.nextafter(values[-1], -np.inf),
                )
            is_right = node_points[:, self.axis[node]] > self.cut[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), int)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            node = 2 * node + (points[rows, self.axis[node]] > self.cut[node])
        return node - self.leaves

    def set_boxes(self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Set the bounding box of each non-empty leaf and propagate the bounds up to the root."""
        self.low[self.leaves + leaves], self.high[self.leaves + leaves] = low, high
        for level in reversed(range(self.depth)):
            nodes = np.arange(1 << level, 2 << level)
            self.low[nodes] = np.minimum(self.low[2 * nodes], self.low[2 * nodes + 1])
            self.high[nodes] = np.maximum(
                self.high[2 * nodes], self.high[2 * nodes + 1]
            )

    def leaves_in_reach(
        self, queries: np.ndarray, cost_bounds: np.ndarray, power: int, eps: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield `(leaf, query indices)` for non-empty leaves whose bounding box is within those queries' cost bounds.

        The caller may tighten `cost_bounds` during iteration. A positive `eps` makes the search approximate
        by scaling the distance to each box by `1 + eps`.
        """
        stack = [(1, np.arange(len(queries)))]
        queries_by_axis = np.ascontiguousarray(queries.T)
        cost_scale = np.full(len(queries_by_axis), (1 + eps) ** power)
        while stack:
            node, rows = stack.pop()
            if self.low[node, 0] > self.high[node, 0]:
                continue
            offsets = queries_by_axis.take(rows, axis=1)
            offsets -= np.minimum(
                np.maximum(offsets, self.low[node, :, None]), self.high[node, :, None]
            )
            rows = rows[
                cost_scale @ (np.abs(offsets) if power == 1 else np.square(offsets))
                <= cost_bounds[rows]
            ]
            if len(rows) and node >= self.leaves:
                yield node - self.leaves, rows
            elif len(rows):
                stack += [(2 * node, rows), (2 * node + 1, rows)]


def _block_costs(
    queries: np.ndarray, points: np.ndarray, power: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise costs between queries and a leaf's points, and a rounding error bound per query."""
    queries, points = queries - points[0], points - points[0]
    if power == 1:
        # Computing per-axis differences as products of (query, 1) and (1, -point) is faster than broadcasting.
        left = np.ones((points.shape[1], len(queries), 2))
        right = np.ones((points.shape[1], 2, len(points)))
        left[..., 0], right[:, 1] = queries.T, -points.T
        costs = np.zeros((len(queries), len(points)))
        diffs = np.empty((len(queries), len(points)))
        for query_terms, point_terms in zip(left, right):
            costs += np.abs(np.matmul(query_terms, point_terms, out=diffs), out=diffs)
        return costs, ROUNDING_MARGIN * (
            costs[:, 0] + np.abs(right[:, 1]).sum(axis=0).max()
        )
    query_norms, point_norms = (
        np.einsum("ij,ij->i", vectors, vectors) for vectors in (queries, points)
    )
    left = np.column_stack([queries, query_norms, np.ones(len(queries))])
    right = np.column_stack([-2 * points, np.ones(len(points)), point_norms])
    return left @ right.T, ROUNDING_MARGIN * (query_norms + point_norms.max())


class PointIndex:
    """Nearest-neighbor index over a single task's points, sorted by k-d tree leaf."""

    def __init__(
        self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ):
        self.tree = KdTree(
            points, math.ceil(math.log2(max(1, len(points) / _LEAF_SIZE)))
        )
        leaves = self.tree.leaf_of(points)
        order = np.argsort(leaves)
        self.points = points[order]
        self.ids = ids[order]
        self.labels = labels[order]
        self.folds = folds[order]
        self.starts = np.searchsorted(leaves[order], np.arange(self.tree.leaves + 1))
        nonempty_leaves = np.flatnonzero(np.diff(self.starts))
        bounds = (
            ufunc.reduceat(self.points, self.starts[nonempty_leaves])
            for ufunc in (np.minimum, np.maximum)
        )
        self.tree.set_boxes(nonempty_leaves, *bounds)

    def nearest(
        self,
        queries: np.ndarray,
        folds: np.ndarray | None,
        cost_bounds: np.ndarray,
        k: int,
        power: int,
        eps: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's `k` nearest neighbors within its cost bound, excluding points in the same fold.

        Returns `(query index, point index, distance)` arrays. Matrix products are used only to select
        candidates, with a margin for rounding error. Candidate distances are then recomputed directly,
        so they don't depend on which task found the neighbor.
        """
        cost_bounds, top_k_costs = cost_bounds.copy(), np.full(
            (len(queries), k), np.inf
        )
        candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]

        def scan_leaf(leaf: int, rows: np.ndarray) -> None:
            leaf_slice = slice(self.starts[leaf], self.starts[leaf + 1])
            if leaf_slice.start < leaf_slice.stop:
                for start in range(0, len(rows), _QUERIES_PER_SCAN):
                    update_candidates(
                        rows[start : start + _QUERIES_PER_SCAN], leaf_slice
                    )

        def update_candidates(rows: np.ndarray, leaf_slice: slice) -> None:
            costs, error = _block_costs(queries[rows], self.points[leaf_slice], power)
            has_candidates = costs.min(axis=1) <= cost_bounds[rows] + error
            if not has_candidates.any():
                return
            rows = rows[has_candidates]
            costs = costs[has_candidates]
            error = error[has_candidates, None]
            if folds is not None:
                np.putmask(costs, folds[rows, None] == self.folds[leaf_slice], np.inf)
            top_k_costs[rows] = np.partition(
                np.hstack([top_k_costs[rows], costs + error]), k - 1
            )[:, :k]
            cost_bounds[rows] = np.minimum(cost_bounds[rows], top_k_costs[rows, k - 1])
            candidate_idx = np.flatnonzero(
                costs <= np.minimum(cost_bounds[rows, None] + error, _MAX_COST)
            )
            row, point_idx = np.divmod(candidate_idx, costs.shape[1])
            candidates.append(
                (
                    rows[row],
                    leaf_slice.start + point_idx,
                    costs[row, point_idx] - error[row, 0],
                )
            )

        query_leaves = self.tree.leaf_of(queries)
        for leaf in np.unique(query_leaves):
            scan_leaf(leaf, np.flatnonzero(query_leaves == leaf))
        for leaf, rows in self.tree.leaves_in_reach(queries, cost_bounds, power, eps):
            scan_leaf(leaf, rows[query_leaves[rows] != leaf])

        query_idx, point_idx, min_costs = map(np.concatenate, zip(*candidates))
        within_bound = min_costs <= cost_bounds[query_idx]
        return self._closest(
            queries, query_idx[within_bound], point_idx[within_bound], k, power
        )

    def _closest(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        point_idx: np.ndarray,
        k: int,
        power: int,
    ):
        distances = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            distances[batch] = np.linalg.norm(
                queries[query_idx[batch]] - self.points[point_idx[batch]], power, axis=1
            )
        order = np.lexsort((self.ids[point_idx], distances, query_idx))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        return query_idx[top_k], point_idx[top_k], distances[top_k]
