"""Multiclass gradient-boosted trees; MLlib's classifier only supports binary labels.

All classes are boosted jointly to minimise log loss, using trees whose leaves hold one score per class.
Tasks aggregate gradients and Hessians into histograms over binned features, and splits are chosen from
the merged histograms. During training, thresholds are bin indices, so tasks store one byte per value.

A tree needs one pass per level, so several trees are pipelined, each one level behind the previous one.
Once the pipeline is full, every pass completes a tree. Its upper splits use gradients that are a few iterations
stale, but its final splits and all its leaf values use the exact gradients after all earlier trees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, count
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from skytab.catalog import SEED
from skytab.learning.data import BINS, Block, FitSpec, Hyperparameters, TrainingData
from skytab.learning.model import ArrayModel, log_loss, softmax
from skytab.learning.trees import (
    Tree,
    top_gain_indices,
    gain_importances,
    take_unchecked,
    sum_leaf_values,
)
from skytab.operators.blocks import cached, merge_all

_MIN_HESSIAN = 1e-3
_MIN_PASSES_PER_REFRESH = 4
# Each refresh lengthens the lineage of the cached scores.
_MAX_REFRESHES = 25
_MAX_SUMS_PER_PASS = 4_000_000
# Batch blocks to amortise the fixed cost of allocating and merging a histogram.
_BLOCKS_PER_HISTOGRAM = 6
_MIN_ROWS_PER_CELL = 256


@dataclass(frozen=True)
class BoostedModel(ArrayModel):
    """A boosted tree ensemble. `losses` holds the mean training log loss after each tree."""

    base_scores: np.ndarray
    trees: Sequence[Tree]
    losses: Sequence[float]
    width: int

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return softmax(sum_leaf_values(self.trees, x, self.base_scores))

    def importances(self) -> np.ndarray:
        return gain_importances(self.trees, self.width)


class _BinnedBlock(NamedTuple):
    """A batch of one booster's rows: `bins[feature, row]`, labels, and `scores[class, row]` as of the last refresh.

    `origins` holds the seed and row count of each source block.
    """

    bins: np.ndarray
    labels: np.ndarray
    scores: np.ndarray
    origins: Sequence[tuple[int, int]]

    def scores_after(self, trees: Sequence[Tree]) -> np.ndarray:
        scores = np.broadcast_to(
            self.scores, (len(self.scores), len(self.labels))
        ).copy()
        for tree in trees:
            leaf = tree.leaf_of(self.bins.T)
            for class_scores, values in zip(scores, tree.value.T):
                class_scores += take_unchecked(values, leaf)
        return scores


class _TreeOverlay(NamedTuple):
    """Rows grouped into cells by the combination of leaves they reach across several trees.

    `cell` holds each row's cell index, and `covers` holds a `[leaf, cell]` indicator matrix per tree. Consecutive
    trees have similar splits, so there are few cells. Rows are aggregated once by cell instead of once per tree.
    """

    cell: np.ndarray
    covers: Sequence[np.ndarray]

    def refined(self, slot: np.ndarray, num_leaves: int) -> _TreeOverlay | None:
        """Return the overlay with one more tree added, or None if that would create too many cells."""
        pair_ids = self.cell * num_leaves + slot
        has_rows = np.bincount(pair_ids) > 0
        cell, leaf = np.divmod(np.flatnonzero(has_rows), num_leaves)
        if not 0 < len(cell) * _MIN_ROWS_PER_CELL <= len(pair_ids):
            return None
        indicators = [
            *(indicator[:, cell] for indicator in self.covers),
            np.eye(num_leaves)[:, leaf],
        ]
        return _TreeOverlay(take_unchecked(has_rows.cumsum() - 1, pair_ids), indicators)

    def histograms(self, bins: np.ndarray, grad_hess: np.ndarray) -> list[np.ndarray]:
        """Return a `[feature, statistic, leaf, bin]` histogram per tree.

        Gradients (real parts) come first on the statistic axis, followed by Hessians (imaginary parts).
        """
        indicators = np.vstack(self.covers)
        num_classes = len(grad_hess)
        cell_offsets = self.cell * BINS
        histogram = np.empty(
            (len(bins), 2 * num_classes, len(indicators), BINS), np.float32
        )
        cell_sums = np.empty((indicators.shape[1], BINS), complex)
        for feature_histogram, feature_bins in zip(histogram, bins):
            indices = cell_offsets + feature_bins
            for label, values in enumerate(grad_hess):
                cell_sums.fill(0)
                np.add.at(cell_sums.ravel(), indices, values)
                leaf_sums = (
                    (indicators @ cell_sums.view(float)).view(complex)
                    if len(self.covers) > 1
                    else cell_sums
                )
                feature_histogram[label], feature_histogram[num_classes + label] = (
                    leaf_sums.real,
                    leaf_sums.imag,
                )
        return np.split(
            histogram,
            np.cumsum([len(indicator) for indicator in self.covers[:-1]], dtype=int),
            axis=2,
        )


def _build_overlays(trees: Sequence[Tree], bins: np.ndarray) -> list[_TreeOverlay]:
    overlays: list[_TreeOverlay] = []
    for tree in trees:
        slot = tree.slot_of_bins(bins)
        num_leaves = len(tree.leaves)
        if overlays and (refined := overlays[-1].refined(slot, num_leaves)):
            overlays[-1] = refined
        else:
            overlays.append(_TreeOverlay(slot, [np.eye(num_leaves)]))
    return overlays


def _split_leaves(
    tree: Tree, histogram: np.ndarray, tree_index: int, params: Hyperparameters
) -> Tree:
    """Apply the best split to each leaf, up to `max_leaves`, and set all leaf values with a Newton step."""
    num_features = len(histogram)
    num_classes = tree.value.shape[1]
    cumulative = histogram.transpose(1, 2, 0, 3).cumsum(axis=3, dtype=float)
    left = cumulative[..., :-1]
    parent = cumulative[..., -1:]
    right = parent - left

    def newton_step(sums: np.ndarray) -> np.ndarray:
        return -sums[:num_classes] / (
            sums[num_classes:] + max(params["leaf_penalty"], _MIN_HESSIAN)
        )

    def leaf_gain(sums: np.ndarray) -> np.ndarray:
        return -(sums[:num_classes] * newton_step(sums)).sum(axis=0)

    def leaf_values(sums: np.ndarray) -> np.ndarray:
        return params["rate"] * (num_classes - 1) / num_classes * newton_step(sums).T

    feature_mask = np.random.default_rng([SEED, tree_index]).permutation(
        num_features
    ) < max(1, params["feature_share"] * num_features)
    has_min_hessian = (
        np.minimum(left[num_classes:].sum(axis=0), right[num_classes:].sum(axis=0))
        > _MIN_HESSIAN
    )
    gains = np.where(
        has_min_hessian & feature_mask[:, None],
        leaf_gain(left) + leaf_gain(right) - leaf_gain(parent),
        0,
    )

    leaves = tree.leaves
    slots = top_gain_indices(gains.max(axis=(1, 2)), params["max_leaves"] - len(leaves))
    feature, split_bin = np.divmod(
        gains.reshape(len(leaves), -1).argmax(axis=1)[slots], BINS - 1
    )
    child_values = np.stack(
        [leaf_values(side[:, slots, feature, split_bin]) for side in (left, right)],
        axis=1,
    )
    new_tree = tree.split(
        leaves[slots],
        feature,
        split_bin,
        gains[slots, feature, split_bin],
        child_values,
    )
    new_tree.value[leaves] = leaf_values(parent[:, :, 0, 0])
    return new_tree


class _PassRequest(NamedTuple):
    """One booster's work for a pass. `recent` holds the finished trees not yet applied to the cached scores."""

    booster: int
    fit: FitSpec
    finished: int
    recent: Sequence[Tree]
    growing: Sequence[Tree]

    def answer(self, blocks: Sequence[_BinnedBlock], step: int) -> list:
        """Return the current loss and a `[feature, statistic, leaf, bin]` histogram per in-progress tree."""
        block = blocks[self.booster]
        class_probs = softmax(block.scores_after(self.recent).T).T
        # Pack each gradient and Hessian into a complex number so both are summed in a single operation.
        grad_hess = np.empty(class_probs.shape, complex)
        np.subtract(
            class_probs,
            block.labels == np.arange(len(class_probs), dtype=np.int16)[:, None],
            out=grad_hess.real,
        )
        np.multiply(class_probs, 1 - class_probs, out=grad_hess.imag)
        if self.fit.setting["row_share"] < 1:
            draws = [
                np.random.default_rng([SEED, seed, step]).random(num_rows)
                for seed, num_rows in block.origins
            ]
            grad_hess *= np.concatenate(draws) < self.fit.setting["row_share"]

        overlays = _build_overlays(self.growing, block.bins)
        histograms = [
            histogram
            for overlay in overlays
            for histogram in overlay.histograms(block.bins, grad_hess)
        ]
        return [log_loss(class_probs.T, block.labels), histograms]

    def conclude(
        self, loss: float, histograms: Sequence[np.ndarray]
    ) -> tuple[float, list[Tree]]:
        split_args = zip(self.growing, histograms, count(self.finished))
        return loss, [_split_leaves(*args, self.fit.setting) for args in split_args]


class _Booster:
    """Training state for one fit: its finished and in-progress trees."""

    def __init__(self, fit: FitSpec, class_counts: np.ndarray):
        self.fit, self.rows = fit, int(class_counts.sum())
        self.base_scores = np.log(np.maximum(class_counts / self.rows, 1e-12))
        self.finished: list[Tree] = []
        self.growing = [self._seedling()]
        self.losses: list[float] = []
        self._cached_trees = 0

    def _seedling(self) -> Tree:
        return Tree.single_leaf(np.zeros_like(self.base_scores))

    @property
    def done(self) -> bool:
        return len(self.losses) == self.fit.setting["iterations"]

    @property
    def most_sums_per_feature(self) -> int:
        params = self.fit.setting
        num_leaves = sum(
            min(2**depth, params["max_leaves"]) for depth in range(params["max_depth"])
        )
        return num_leaves * BINS * 2 * len(self.base_scores)

    def request(self, booster_index: int) -> _PassRequest:
        return _PassRequest(
            booster_index,
            self.fit,
            len(self.finished),
            self.finished[self._cached_trees :],
            self.growing,
        )

    def take_recent(self) -> list[Tree]:
        new_trees, self._cached_trees = self.finished[self._cached_trees :], len(
            self.finished
        )
        return new_trees

    def advance(self, step: int, loss: float, updated_trees: list[Tree]) -> None:
        if self.finished:
            self.losses.append(loss / self.rows)
        self.growing = updated_trees
        if self.growing and step + 1 >= self.fit.setting["max_depth"]:
            self.finished.append(self.growing.pop(0))
        if len(self.finished) + len(self.growing) < self.fit.setting["iterations"]:
            self.growing.append(self._seedling())


def _run_boosting_step(
    blocks: RDD[list[_BinnedBlock]],
    boosters: Sequence[_Booster],
    num_features: int,
    step: int,
) -> None:
    requests = [
        booster.request(i) for i, booster in enumerate(boosters) if not booster.done
    ]
    results = merge_all(
        blocks.map(
            lambda binned_blocks: [
                request.answer(binned_blocks, step) for request in requests
            ]
        ),
        conclude=lambda aggregates: [
            request.conclude(*aggregate)
            for request, aggregate in zip(requests, aggregates)
        ],
        numbers=num_features
        * sum(booster.most_sums_per_feature for booster in boosters),
        from_cache=True,
    )
    for request, result in zip(requests, results):
        boosters[request.booster].advance(step, *result)


def _train_boosters(
    data: TrainingData, boosters: Sequence[_Booster], edges: dict[tuple, np.ndarray]
) -> None:
    """Train the boosters together, sharing passes over the data.

    Every few passes, newly finished trees are applied to the cached scores. A lost block is
    recomputed from the checkpointed rows through the same short lineage.
    """
    parts_and_scores = [
        (booster.fit.parts, booster.base_scores) for booster in boosters
    ]

    def bin_blocks(blocks: Sequence[Block], parts: tuple[int, ...]) -> _BinnedBlock:
        x, labels, _, seeds = zip(*(block.only(parts) for block in blocks))
        bins = [
            np.searchsorted(feature_edges[1:-1], values)
            for feature_edges, values in zip(edges[parts], np.vstack(x).T)
        ]
        origins = list(zip(seeds, map(len, labels)))
        return _BinnedBlock(
            np.array(bins, np.uint8),
            np.concatenate(labels).astype(np.int16),
            np.empty(0),
            origins,
        )

    def init_partition(partition: Iterator[Block]) -> Iterator[list[_BinnedBlock]]:
        for batch in batched(partition, _BLOCKS_PER_HISTOGRAM):
            block_by_parts = {
                parts: bin_blocks(batch, parts) for parts in dict(parts_and_scores)
            }
            yield [
                block_by_parts[parts]._replace(scores=base_scores[:, None])
                for parts, base_scores in parts_and_scores
            ]

    def refresh_scores(
        new_trees: Sequence[Sequence[Tree]], blocks: Sequence[_BinnedBlock]
    ) -> list[_BinnedBlock]:
        return [
            block._replace(scores=block.scores_after(trees))
            for trees, block in zip(new_trees, blocks)
        ]

    max_iterations = max(booster.fit.setting["iterations"] for booster in boosters)
    passes_per_refresh = max(_MIN_PASSES_PER_REFRESH, max_iterations // _MAX_REFRESHES)
    cached_rdds = [cached(data.blocks.mapPartitions(init_partition))]
    step = 0
    try:
        while not all(booster.done for booster in boosters):
            if step and step % passes_per_refresh == 0:
                new_trees = [booster.take_recent() for booster in boosters]
                cached_rdds.append(
                    cached(cached_rdds[-1].map(partial(refresh_scores, new_trees)))
                )
            _run_boosting_step(cached_rdds[-1], boosters, data.width, step)
            step += 1
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def fit_boosting(data: TrainingData, fits: Sequence[FitSpec]) -> list[BoostedModel]:
    """Train `iterations` boosted trees per fit. Fits that differ only in `iterations` share their trees."""
    edges = data.edges(fits)

    def get_booster_key(fit: FitSpec) -> tuple:
        return fit.parts, tuple(sorted({**fit.setting, "iterations": 0}.items()))

    longest_fits = {
        get_booster_key(fit): fit
        for fit in sorted(fits, key=lambda fit: fit.setting["iterations"])
    }
    boosters = {
        key: _Booster(fit, data.class_sizes(fit.parts))
        for key, fit in longest_fits.items()
    }
    pending = list(boosters.values())
    batch_size = max(
        1,
        _MAX_SUMS_PER_PASS
        // data.width
        // max(booster.most_sums_per_feature for booster in pending),
    )
    for start in range(0, len(pending), batch_size):
        _train_boosters(data, pending[start : start + batch_size], edges)

    def build_model(fit: FitSpec) -> BoostedModel:
        booster = boosters[get_booster_key(fit)]
        num_trees = fit.setting["iterations"]
        trees = [
            tree.over_values(edges[fit.parts]) for tree in booster.finished[:num_trees]
        ]
        return BoostedModel(
            booster.base_scores, trees, booster.losses[:num_trees], data.width
        )

    return [build_model(fit) for fit in fits]
