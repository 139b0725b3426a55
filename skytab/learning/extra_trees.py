"""Extremely randomised trees (Geurts, Ernst and Wehenkel, 2006).

Candidate splits are sampled before scanning the data, so a single pass that counts the classes on
each side of every candidate grows all trees of all models by one level. Thresholds are sampled
uniformly from the quantile range bounded by the node's ancestors, which makes them robust to outliers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, compress
from typing import NamedTuple

import numpy as np

from skytab.catalog import SEED
from skytab.learning.data import BINS, Block, FitSpec, TrainingData
from skytab.learning.model import ArrayModel
from skytab.learning.trees import (
    Tree,
    top_gain_indices,
    gain_importances,
    take_unchecked,
    sum_leaf_values,
)
from skytab.operators.blocks import merge_all

_THRESHOLDS_PER_FEATURE = 2
_MOST_COUNTS_PER_PASS = 4_000_000
_BLOCKS_PER_BATCH = 2
_BLOCKS_PER_HISTOGRAM = 24
_FEATURES_PER_HISTOGRAM = 3


@dataclass(frozen=True)
class ExtraTreesModel(ArrayModel):
    """An extra-trees ensemble that predicts probabilities by averaging leaf class distributions."""

    trees: Sequence[Tree]
    width: int

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return sum_leaf_values(
            self.trees, x, np.zeros_like(self.trees[0].value[0])
        ) / len(self.trees)

    def importances(self) -> np.ndarray:
        return gain_importances(self.trees, self.width)


class _Splits(NamedTuple):
    """The active nodes selected for splitting, each with its best candidate, gain and `counts[side, class]`."""

    slot: np.ndarray
    candidate: np.ndarray
    gain: np.ndarray
    counts: np.ndarray


def _purity(counts: np.ndarray) -> np.ndarray:
    """Return the row count times one minus the Gini impurity."""
    ones = np.ones(counts.shape[-1])
    return counts**2 @ ones / np.maximum(counts @ ones, 1)


def _bit_patterns(num_bits: int) -> np.ndarray:
    """Return all patterns of `num_bits` bits as a `[pattern, bit]` matrix, most significant bit first."""
    return (np.arange(1 << num_bits)[:, None] >> np.arange(num_bits)[::-1] & 1).astype(
        float
    )


def _concat_blocks(blocks: Sequence[Block], parts: tuple[int, ...]) -> Block:
    """Filter the blocks to the given parts and concatenate them in column-major layout."""
    x, labels, part_ids, seeds = zip(*(block.only(parts) for block in blocks))
    return Block(
        np.asfortranarray(np.vstack(x)),
        np.concatenate(labels),
        np.concatenate(part_ids),
        seeds[0],
    )


class _SplitCandidates(NamedTuple):
    """Class counts, candidate features and thresholds for each of a tree's active `nodes`."""

    fit: FitSpec
    tree: Tree
    nodes: np.ndarray
    counts: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray

    @property
    def question(self) -> tuple:
        """Deduplication key: equal keys yield equal counts, e.g. for two specs whose trees have not diverged yet."""
        return (
            self.fit.parts,
            self.tree.layout,
            self.nodes.tobytes(),
            self.feature.tobytes(),
            self.threshold.tobytes(),
        )

    def count_right(self, blocks: Sequence[Block]) -> np.ndarray:
        """Count the rows above each threshold, indexed by `[node, candidate, class]`.

        A row's split directions for a group of candidates are packed into a bitmask, so one update covers the group.
        """
        # Rows in inactive leaves are counted under an extra dummy node, which is dropped at the end.
        features, thresholds = (
            np.vstack([arr, arr[:1]]).T.copy() for arr in (self.feature, self.threshold)
        )
        groups = list(
            batched(
                range(len(features)), _FEATURES_PER_HISTOGRAM * _THRESHOLDS_PER_FEATURE
            )
        )
        num_classes = self.counts.shape[1]
        histograms = [
            np.zeros((len(self.nodes) + 1) * num_classes << len(group))
            for group in groups
        ]
        for block in blocks:
            num_rows = len(block.x)
            flat_x = block.x.T.ravel()
            slot = self.tree.slot_of(block.x, self.nodes)
            node_class_idx = slot * num_classes + block.label
            row_indices = np.arange(num_rows)
            for group, hist in zip(groups, histograms):
                bitmask = np.zeros(num_rows, np.uint8)
                for candidate in group:
                    if candidate % _THRESHOLDS_PER_FEATURE == 0:
                        offsets = take_unchecked(features[candidate] * num_rows, slot)
                        values = take_unchecked(
                            flat_x, np.add(offsets, row_indices, out=offsets)
                        )
                    bitmask += bitmask
                    bitmask += (
                        values > take_unchecked(thresholds[candidate], slot)
                    ).view(np.uint8)
                np.left_shift(node_class_idx, len(group), out=offsets)
                np.add.at(hist, np.add(offsets, bitmask, out=offsets), 1.0)
        right = [
            hist.reshape(-1, 1 << len(group)) @ _bit_patterns(len(group))
            for group, hist in zip(groups, histograms)
        ]
        return (
            np.hstack(right)
            .reshape(-1, num_classes, len(features))[:-1]
            .transpose(0, 2, 1)
            .copy()
        )

    def best(self, right: np.ndarray) -> _Splits:
        params = self.fit.setting
        child_counts = np.stack([self.counts[:, None] - right, right], axis=2)
        large_enough = (
            child_counts @ np.ones(child_counts.shape[-1]) >= params["min_leaf_rows"]
        ).all(axis=2)
        gains = np.where(
            large_enough,
            _purity(child_counts) @ np.ones(2) - _purity(self.counts)[:, None],
            0,
        )
        max_splits = (
            params["max_leaves"] - len(self.tree.leaves)
            if params["max_leaves"]
            else len(self.nodes)
        )
        slots = top_gain_indices(gains.max(axis=1), max_splits)
        best_idx = slots, gains[slots].argmax(axis=1)
        return _Splits(*best_idx, gains[best_idx], child_counts[best_idx])


class _TreeBuilder:
    """Builds a tree level by level, tracking the class counts and quantile ranges of its splittable leaves."""

    def __init__(
        self,
        spec: FitSpec,
        tree_idx: int,
        class_sizes: np.ndarray,
        quantiles: np.ndarray,
    ):
        self.fit = spec
        self.quantiles = quantiles
        self.random = np.random.default_rng([SEED, tree_idx])
        self.number = tree_idx
        self.tree = Tree.single_leaf(class_sizes / class_sizes.sum())
        self.nodes = np.zeros(1, np.intp)
        self.counts = class_sizes[None].astype(float)
        self.ranges = np.tile([0.0, 1.0], (1, len(quantiles), 1))

    def propose(self) -> tuple[_SplitCandidates, np.ndarray]:
        """Sample candidate splits and return them with the quantile level of each threshold."""
        num_features = len(self.quantiles)
        subsets = self.random.random((len(self.nodes), num_features)).argsort()[
            :, : math.ceil(math.sqrt(num_features))
        ]
        feature = subsets.repeat(_THRESHOLDS_PER_FEATURE, axis=1)
        bounds = np.take_along_axis(self.ranges, feature[..., None], axis=1)
        quantile_levels = self.random.uniform(bounds[..., 0], bounds[..., 1])
        bin_idx = np.minimum(quantile_levels * BINS, BINS - 1).astype(int)
        low = self.quantiles[feature, bin_idx]
        high = self.quantiles[feature, bin_idx + 1]
        threshold = low + (quantile_levels * BINS - bin_idx) * (high - low)
        return (
            _SplitCandidates(
                self.fit, self.tree, self.nodes, self.counts, feature, threshold
            ),
            quantile_levels,
        )

    def grow(
        self, candidates: _SplitCandidates, quantile_levels: np.ndarray, splits: _Splits
    ) -> None:
        best_idx = (splits.slot, splits.candidate)
        first_child = self.tree.size
        feature = candidates.feature[best_idx]
        probs = splits.counts / splits.counts.sum(axis=2, keepdims=True)
        self.tree = self.tree.split(
            self.nodes[splits.slot],
            feature,
            candidates.threshold[best_idx],
            splits.gain,
            probs,
        )

        ranges = self.ranges[splits.slot].repeat(2, axis=0)
        left = 2 * np.arange(len(feature))
        ranges[left, feature, 1] = ranges[left + 1, feature, 0] = quantile_levels[
            best_idx
        ]
        counts = splits.counts.reshape(-1, self.counts.shape[1])
        sizes = counts.sum(axis=1)
        splittable = np.flatnonzero(
            (counts.max(axis=1) < sizes) & (sizes >= self.fit.setting["min_split_rows"])
        )
        self.nodes, self.counts, self.ranges = (
            first_child + splittable,
            counts[splittable],
            ranges[splittable],
        )


def _grow_level(data: TrainingData, builders: Sequence[_TreeBuilder]) -> None:
    proposals, quantile_levels = zip(*(builder.propose() for builder in builders))
    first_idx_by_key: dict[tuple, int] = {}
    first_indices = [
        first_idx_by_key.setdefault(proposal.question, idx)
        for idx, proposal in enumerate(proposals)
    ]
    unique_proposals = {idx: proposals[idx] for idx in first_indices}

    def count_partition(partition: Iterator[Block]) -> Iterator[list[np.ndarray]]:
        for chunk in batched(partition, _BLOCKS_PER_HISTOGRAM):
            counts = {}
            for parts in {proposal.fit.parts for proposal in proposals}:
                blocks = [
                    _concat_blocks(batch, parts)
                    for batch in batched(chunk, _BLOCKS_PER_BATCH)
                ]
                counts |= {
                    idx: p.count_right(blocks)
                    for idx, p in unique_proposals.items()
                    if p.fit.parts == parts
                }
            yield [counts[idx] for idx in unique_proposals]

    def select_best_splits(counts: list[np.ndarray]) -> list[_Splits]:
        right = dict(zip(unique_proposals, counts))
        return [
            proposal.best(right[idx]) for proposal, idx in zip(proposals, first_indices)
        ]

    num_values = sum(
        proposal.feature.size for proposal in unique_proposals.values()
    ) * len(data.classes)
    splits = merge_all(
        data.blocks.mapPartitions(count_partition),
        conclude=select_best_splits,
        numbers=num_values,
        from_cache=True,
    )
    for builder, *grow_args in zip(builders, proposals, quantile_levels, splits):
        builder.grow(*grow_args)


def fit_extra_trees(
    data: TrainingData, specs: Sequence[FitSpec]
) -> list[ExtraTreesModel]:
    """Fit `trees` trees per spec without bootstrapping, limited by `max_depth` and, if set, `max_leaves`."""
    edges = data.edges(specs)
    forests = [
        [
            _TreeBuilder(spec, idx, data.class_sizes(spec.parts), edges[spec.parts])
            for idx in range(spec.setting["trees"])
        ]
        for spec in specs
    ]
    counts_per_node = (
        math.ceil(math.sqrt(data.width)) * _THRESHOLDS_PER_FEATURE * len(data.classes)
    )
    for depth in range(max(spec.setting["max_depth"] for spec in specs)):
        active_builders = [
            b
            for forest in forests
            for b in forest
            if len(b.nodes) and depth < b.fit.setting["max_depth"]
        ]
        # Trees with the same index start out identical, so group them in one pass to share their counts.
        active_builders.sort(key=lambda b: (b.fit.parts, b.number))
        pass_ids = (
            np.cumsum([len(b.nodes) for b in active_builders])
            * counts_per_node
            // _MOST_COUNTS_PER_PASS
        )
        for pass_id in np.unique(pass_ids):
            _grow_level(data, list(compress(active_builders, pass_ids == pass_id)))
    return [
        ExtraTreesModel([builder.tree for builder in forest], data.width)
        for forest in forests
    ]
