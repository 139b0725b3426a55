"""Random forests (Breiman, 2001) for datasets too large to store per-row, per-tree state.

As in MLlib, each tree is trained on a Poisson bootstrap sample, and each node picks the best split over a random
subset of binned features. Unlike MLlib, tasks cache only the bin indices: every pass regenerates the same bootstrap
samples from their seeds and returns class histograms of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from skytab.catalog import SEED
from skytab.learning.data import Block, FitSpec, Hyperparameters, TrainingData
from skytab.learning.extra_trees import ExtraTreesModel
from skytab.learning.trees import (
    Tree,
    top_gain_indices,
    gain_importances,
    take_unchecked,
)
from skytab.operators.blocks import cached, merge_all
from skytab.runtime import map_concurrently

_MOST_COUNTS_PER_PASS = 4_000_000
_BLOCKS_PER_BATCH = 3
_POISSON_TABLE_SIZE = 1 << 16
# Quantiles of the Poisson(1) distribution. A table lookup is much cheaper than sampling it directly.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(n) for n in range(12)]),
    np.arange(_POISSON_TABLE_SIZE) / _POISSON_TABLE_SIZE,
)


@dataclass(frozen=True)
class BaggedTreesModel(ExtraTreesModel):
    def importances(self) -> np.ndarray:
        """Return feature importances with every tree weighted equally, as in MLlib."""
        totals = sum(gain_importances([tree], self.width) for tree in self.trees)
        return totals / (totals.sum() or 1)


def _gini(counts: np.ndarray) -> np.ndarray:
    num_rows = counts.sum(axis=0)
    return num_rows - np.square(counts).sum(axis=0) / np.maximum(num_rows, 1)


def _entropy(counts: np.ndarray) -> np.ndarray:
    return (
        counts * np.log2(np.maximum(counts.sum(axis=0), 1) / np.maximum(counts, 1))
    ).sum(axis=0)


# Each function returns the impurity of `counts[class, ...]`, weighted by row count.
_IMPURITIES = {"gini": _gini, "entropy": _entropy}


def _feature_subset_size(strategy: str, num_features: int) -> int:
    """Return the number of candidate features per node, given an MLlib strategy name, a count or a fraction."""
    sqrt_size = math.sqrt(num_features)
    size_by_strategy = {
        "all": num_features,
        "auto": sqrt_size,
        "sqrt": sqrt_size,
        "log2": math.log2(num_features),
        "onethird": num_features / 3,
    }
    size = size_by_strategy.get(strategy.lower())
    if size is None:
        size = int(strategy) if strategy.isdigit() else float(strategy) * num_features
    return min(max(1, math.ceil(size)), num_features)


class _Splits(NamedTuple):
    """The `nodes` to split, each with its feature, last bin of the left child, gain and `counts[side, class]`."""

    nodes: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    counts: np.ndarray


class _Level(NamedTuple):
    """A batch of one tree's active `nodes` and their `features[candidate, node]`.

    `number` is the tree's index in the forest. The tree's thresholds are bin indices.
    """

    number: int
    tree: Tree
    nodes: np.ndarray
    features: np.ndarray

    @property
    def question(self) -> tuple:
        """Deduplication key for levels with identical histograms, e.g. two fits whose trees have not yet diverged."""
        return (
            self.number,
            self.tree.layout,
            self.nodes.tobytes(),
            self.features.tobytes(),
        )

    def count(
        self, blocks: Sequence[Block], classes: int, bins: int, dtype: np.dtype
    ) -> np.ndarray:
        """Count the rows of the tree's bootstrap sample by `[candidate, class, node, bin]`."""
        # Rows in inactive leaves are counted under an extra dummy node, which is dropped at the end.
        counts = np.zeros(
            (len(self.features), classes, len(self.nodes) + 1, bins), dtype
        )
        slots = np.full(self.tree.size, len(self.nodes))
        slots[self.nodes] = np.arange(len(self.nodes))
        features = self.features.take(slots, axis=1, mode="clip")
        poisson_table = _POISSON_TABLE.astype(np.uint8)
        node_offsets = (slots * bins).astype(np.min_scalar_type(counts[0].size))
        tree = replace(
            self.tree,
            threshold=np.minimum(self.tree.threshold, bins - 1).astype(
                _bin_dtype(bins)
            ),
        )
        for block in blocks:
            num_rows, values = len(block.x), block.x.T.ravel()
            random_bits = np.random.PCG64([SEED, block.seed, self.number]).random_raw(
                math.ceil(num_rows / 4)
            )
            weights = take_unchecked(
                poisson_table,
                random_bits.astype("<u8", copy=False).view("<u2")[:num_rows],
            )
            sampled_rows = np.flatnonzero(weights > 0)
            leaf = tree.leaf_of(block.x, sampled_rows)
            weights = take_unchecked(weights, sampled_rows).astype(dtype)
            count_offsets = take_unchecked(node_offsets, leaf)
            count_offsets += (
                take_unchecked(block.label, sampled_rows).astype(count_offsets.dtype)
                * counts[0, 0].size
            )
            for candidate_counts, feature_offsets in zip(counts, features * num_rows):
                indices = take_unchecked(feature_offsets, leaf)
                indices += sampled_rows
                np.add.at(
                    candidate_counts.ravel(),
                    (count_offsets + take_unchecked(values, indices)).astype(np.intp),
                    weights,
                )
        return counts[:, :, :-1]

    def best(self, counts: np.ndarray, params: Hyperparameters) -> _Splits:
        cumulative = np.ascontiguousarray(counts.transpose(1, 2, 0, 3)).cumsum(
            axis=3, dtype=float
        )
        left = cumulative[..., :-1]
        parent = cumulative[..., -1:]
        impurity = _IMPURITIES[params["impurity"].lower()]
        right = parent - left
        has_min_rows = (
            np.minimum(left.sum(axis=0), right.sum(axis=0)) >= params["min_leaf_rows"]
        )
        gains = np.where(
            has_min_rows, impurity(parent) - impurity(left) - impurity(right), 0
        )
        slots = top_gain_indices(gains.max(axis=(1, 2)), len(self.nodes))
        candidate, split_bin = np.divmod(
            gains.reshape(len(gains), -1).argmax(axis=1)[slots], gains.shape[2]
        )
        child_counts = np.stack(
            [side[:, slots, candidate, split_bin].T for side in (left, right)], axis=1
        )
        return _Splits(
            self.nodes[slots],
            self.features[candidate, slots],
            split_bin,
            gains[slots, candidate, split_bin],
            child_counts,
        )


class _TreeBuilder:
    """A tree under construction and its active nodes, the leaves that may still be split."""

    def __init__(
        self, params: Hyperparameters, tree_index: int, class_counts: np.ndarray
    ):
        self.setting = params
        self.number = tree_index
        self.random = np.random.default_rng([SEED, tree_index])
        self.tree = Tree.single_leaf(class_counts / class_counts.sum())
        self.nodes = np.zeros(1, np.intp)

    def propose(self, num_features: int, subset: int, max_nodes: int) -> list[_Level]:
        """Dequeue all active nodes, sample their candidate features and return batches of at most `max_nodes`."""
        nodes, self.nodes = self.nodes, self.nodes[:0]
        features = (
            self.random.random((len(nodes), num_features)).argsort()[:, :subset].T
        )
        batches = (
            slice(start, start + max_nodes) for start in range(0, len(nodes), max_nodes)
        )
        return [
            _Level(self.number, self.tree, nodes[batch], features[:, batch])
            for batch in batches
        ]

    def grow(self, splits: _Splits, depth: int) -> None:
        class_probs = splits.counts / splits.counts.sum(axis=2, keepdims=True)
        first_child = self.tree.size
        self.tree = replace(
            self.tree.split(
                splits.nodes, splits.feature, splits.cut, splits.gain, class_probs
            ),
            depth=depth,
        )
        self.nodes = np.append(
            self.nodes, first_child + np.flatnonzero(class_probs.max(axis=2) < 1)
        )


def _plan_passes(levels: Sequence[_Level], max_nodes: int) -> list[list[_Level]]:
    passes, remaining_capacity = [], 0
    for level in levels:
        if len(level.nodes) > remaining_capacity:
            passes.append([])
            remaining_capacity = max_nodes
        passes[-1].append(level)
        remaining_capacity -= len(level.nodes)
    return passes


def _bin_dtype(bins: int) -> np.dtype:
    return np.min_scalar_type(bins - 1)


def _bin_features(
    blocks: RDD[Block], parts: tuple[int, ...], edges: np.ndarray
) -> RDD[Block]:
    def bin_partition(partition: Iterator[Block]) -> Iterator[Block]:
        for batch in batched(partition, _BLOCKS_PER_BATCH):
            x, labels, _, seeds = zip(*(block.only(parts) for block in batch))
            bins = [
                np.searchsorted(feature_edges[1:-1], values)
                for feature_edges, values in zip(edges, np.vstack(x).T)
            ]
            binned_x = np.array(bins, _bin_dtype(edges.shape[1] - 1)).T
            yield Block(
                binned_x, np.concatenate(labels).astype(np.int16), np.empty(0), seeds[0]
            )

    return blocks.mapPartitions(bin_partition)


def _grow_forests(
    data: TrainingData, fits: Sequence[FitSpec], edges: np.ndarray
) -> list[BaggedTreesModel]:
    """Train forests with the same parts, bin count and feature subset size, sharing passes over the data."""
    (shared_params, parts), num_classes = fits[0], len(data.classes)
    num_bins = shared_params["bins"]
    subset_size = _feature_subset_size(shared_params["split_features"], data.width)
    class_counts = data.class_sizes(parts)
    dtype = np.min_scalar_type(data.size(parts) * int(_POISSON_TABLE.max()))
    forests = [
        [_TreeBuilder(params, i, class_counts) for i in range(params["trees"])]
        for params, _ in fits
    ]
    blocks = cached(_bin_features(data.blocks, parts, edges))
    counts_per_node = subset_size * num_bins * num_classes
    max_nodes = max(1, _MOST_COUNTS_PER_PASS // counts_per_node)

    def split_nodes(
        levels: Sequence[_Level], builders_by_level: Sequence[Sequence[_TreeBuilder]]
    ) -> None:
        params_by_level = [
            [builder.setting for builder in builders] for builders in builders_by_level
        ]

        def compute_histograms(
            partition: Iterator[Block],
        ) -> Iterator[list[np.ndarray]]:
            partition_blocks = list(partition)
            yield [
                level.count(partition_blocks, num_classes, num_bins, dtype)
                for level in levels
            ]

        def find_best_splits(histograms: list[np.ndarray]) -> list[list[_Splits]]:
            return [
                [level.best(counts, params) for params in param_sets]
                for level, counts, param_sets in zip(
                    levels, histograms, params_by_level
                )
            ]

        num_counts = counts_per_node * sum(len(level.nodes) for level in levels)
        best_splits = merge_all(
            blocks.mapPartitions(compute_histograms),
            conclude=find_best_splits,
            numbers=num_counts,
            from_cache=True,
        )
        for level, builders, level_splits in zip(
            levels, builders_by_level, best_splits
        ):
            for builder, splits in zip(builders, level_splits):
                if len(splits.nodes):
                    builder.grow(splits, level.tree.depth + 1)

    try:
        for depth in range(max(fit.setting["max_depth"] for fit in fits)):
            requests: dict[tuple, tuple[_Level, list[_TreeBuilder]]] = {}
            for builder in (
                b
                for forest in forests
                for b in forest
                if depth < b.setting["max_depth"]
            ):
                for level in builder.propose(data.width, subset_size, max_nodes):
                    requests.setdefault(level.question, (level, []))[1].append(builder)
            for levels in _plan_passes(
                [level for level, _ in requests.values()], max_nodes
            ):
                split_nodes(levels, [requests[level.question][1] for level in levels])
    finally:
        blocks.unpersist()
    return [
        BaggedTreesModel(
            [builder.tree.over_values(edges) for builder in forest], data.width
        )
        for forest in forests
    ]


def fit_bagged_trees(
    data: TrainingData, fits: Sequence[FitSpec]
) -> list[BaggedTreesModel]:
    """Train `trees` trees per fit up to `max_depth`, each on its own bootstrap sample of the fit's rows."""
    edges = {
        num_bins: data.edges(fits, num_bins)
        for num_bins in {fit.setting["bins"] for fit in fits}
    }
    group_keys = [
        (
            parts,
            params["bins"],
            _feature_subset_size(params["split_features"], data.width),
        )
        for params, parts in fits
    ]

    def fit_group(group_key: tuple) -> Iterator[BaggedTreesModel]:
        parts, num_bins, _ = group_key
        return iter(
            _grow_forests(
                data,
                [fit for fit, key in zip(fits, group_keys) if key == group_key],
                edges[num_bins][parts],
            )
        )

    distinct_keys = list(dict.fromkeys(group_keys))
    models_by_key = dict(
        zip(distinct_keys, map_concurrently(data.spark, fit_group, distinct_keys))
    )
    return [next(models_by_key[key]) for key in group_keys]
