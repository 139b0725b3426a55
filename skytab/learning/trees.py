"""Array-based decision trees for extra trees, multi-class boosting and forests too large for MLlib."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

# At this row count, evaluating a split costs as much as its NumPy call overhead.
_MIN_ROWS_PER_SPLIT = 2_000
_MAX_TRIED_LEVELS = 5


def take_unchecked(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `array[indices]` for indices known to be valid. Skipping NumPy's bounds errors is up to 3x faster."""
    return array.take(indices, axis=0, mode="wrap")


@dataclass(frozen=True)
class Tree:
    """A binary decision tree stored as flat arrays indexed by node.

    A row moves from a node to `child`, or to `child + 1` if its `feature` exceeds `threshold`.
    A leaf is its own child and has an infinite threshold. `value` has one column per class.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    gain: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def single_leaf(cls, value: np.ndarray) -> Tree:
        return cls(
            np.zeros(1, np.intp),
            np.full(1, np.inf),
            np.zeros(1, np.intp),
            np.zeros(1),
            value[None],
            0,
        )

    @property
    def size(self) -> int:
        return len(self.child)

    @property
    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.child == np.arange(self.size))

    def split(
        self,
        nodes: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        gain: np.ndarray,
        values: np.ndarray,
    ) -> Tree:
        """Return a new tree with the given leaves split, assigning `values[node, side]` to their children."""
        new_nodes = np.arange(self.size, self.size + 2 * len(nodes))
        new_tree = Tree(
            np.append(self.feature, np.zeros_like(new_nodes)),
            np.append(self.threshold, np.full(len(new_nodes), np.inf)),
            np.append(self.child, new_nodes),
            np.append(self.gain, np.zeros(len(new_nodes))),
            np.vstack(
                [self.value, values.reshape(len(new_nodes), self.value.shape[1])]
            ),
            self.depth + bool(len(nodes)),
        )
        new_tree.feature[nodes], new_tree.threshold[nodes] = feature, threshold
        new_tree.child[nodes], new_tree.gain[nodes] = new_nodes[::2], gain
        return new_tree

    def over_values(self, bin_edges: np.ndarray) -> Tree:
        """Return an equivalent tree with thresholds converted from bin indices to feature values."""
        is_split = np.isfinite(self.threshold)
        split_bins = np.where(is_split, self.threshold, 0).astype(int)
        return replace(
            self,
            threshold=np.where(
                is_split, bin_edges[self.feature, split_bins + 1], np.inf
            ),
        )

    @property
    def layout(self) -> tuple[bytes, ...]:
        """A key that is equal for trees with identical splits, regardless of node values."""
        return self.feature.tobytes(), self.threshold.tobytes(), self.child.tobytes()

    def _after_splits(
        self, columns: np.ndarray, num_splits: int
    ) -> tuple[np.ndarray, int]:
        """Evaluate the first `num_splits` splits on all rows; return each row's node and the max remaining depth."""
        size = min(self.size, 2 * num_splits + 1)
        children = self.child[:size].tolist()
        features = self.feature[:size].tolist()
        split_nodes = [
            node for node, child in enumerate(children) if node < child < size
        ]
        thresholds = self.threshold[split_nodes].astype(
            columns.dtype if columns.dtype.kind == "u" else float
        )
        reached = dict(enumerate(np.arange(size, dtype=np.min_scalar_type(size - 1))))
        depths = {0: 0}
        for node, threshold in zip(reversed(split_nodes), thresholds[::-1]):
            left = reached.pop(children[node])
            right = reached.pop(children[node] + 1)
            reached[node] = left ^ (
                (left ^ right) * (columns[features[node]] > threshold).view(np.uint8)
            )
        for node in split_nodes:
            depths[children[node]] = depths[children[node] + 1] = depths.pop(node) + 1
        min_depth = min(
            (depth for node, depth in depths.items() if children[node] != node),
            default=self.depth,
        )
        return np.broadcast_to(reached[0], columns.shape[1]), self.depth - min_depth

    def leaf_of(self, x: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf index of each row, optionally restricted to `rows`. Fastest if `x` is column-major.

        Near the root there are few splits, so evaluating each on all rows is faster than per-row traversal.
        """
        columns = np.ascontiguousarray(x.T)
        top_levels = min(
            (len(x) // _MIN_ROWS_PER_SPLIT).bit_length(), _MAX_TRIED_LEVELS
        )
        node, remaining_depth = self._after_splits(columns, (1 << top_levels) - 1)
        node = (node if rows is None else take_unchecked(node, rows)).astype(np.intp)
        if remaining_depth:
            values = columns.ravel()
            offsets = self.feature * len(x)
            rows = np.arange(len(x)) if rows is None else rows
            for _ in range(remaining_depth):
                flat_indices = take_unchecked(offsets, node)
                flat_indices += rows
                goes_right = take_unchecked(values, flat_indices) > take_unchecked(
                    self.threshold, node
                )
                node = take_unchecked(self.child, node)
                node += goes_right
        return node

    def slot_of(self, x: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the index of each row's leaf within `nodes`, or `len(nodes)` if it is not listed."""
        slots = np.full(self.size, len(nodes))
        slots[nodes] = np.arange(len(nodes))
        return take_unchecked(slots, self.leaf_of(x))

    def slot_of_bins(self, bins: np.ndarray) -> np.ndarray:
        """Return the index into `leaves` for each row of `bins[feature, row]`. Thresholds must be bin indices."""
        return self.slot_of(bins.T, self.leaves)


def sum_leaf_values(
    trees: Sequence[Tree], x: np.ndarray, base_score: np.ndarray
) -> np.ndarray:
    """Return `base_score` plus the sum of each row's leaf values across all trees."""
    total = np.zeros((len(x), base_score.shape[-1])) + base_score
    column_major = np.asfortranarray(x, float)
    for tree in trees:
        total += take_unchecked(tree.value, tree.leaf_of(column_major))
    return total


def gain_importances(trees: Sequence[Tree], num_features: int) -> np.ndarray:
    gains = sum(np.bincount(tree.feature, tree.gain, num_features) for tree in trees)
    return gains / (gains.sum() or 1)


def top_gain_indices(gains: np.ndarray, limit: int) -> np.ndarray:
    """Return the sorted indices of the largest positive gains, up to `limit`."""
    top_indices = np.argsort(-gains, kind="stable")[: max(limit, 0)]
    return np.sort(top_indices[gains[top_indices] > 1e-9])
