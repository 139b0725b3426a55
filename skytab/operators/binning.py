"""Compute exact equal-frequency bin edges for multiple series at once, without sampling.

Each edge is bracketed by a lower and an upper bound. Each pass splits the unconverged brackets into intervals,
counts the values in them, and narrows each bracket to the min and max of the interval containing the edge's rank.
Intervals have equal width in floating-point sort key space, so any input converges within 17 passes, and typical
input in about six. Only counts, minima and maxima are merged, so the result is the same on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from skytab.operators.blocks import merge_all

_INTERVALS_PER_EDGE = 16
_SIGN_BIT = np.uint64(1 << 63)
_MAX_KEY = np.uint64((1 << 64) - 1)


def _to_sort_keys(values: np.ndarray) -> np.ndarray:
    """Encode floats as order-preserving unsigned integers, dropping non-finite values."""
    bits = (values[np.isfinite(values)] + 0.0).view(np.uint64)
    return np.where(bits & _SIGN_BIT, ~bits, bits | _SIGN_BIT)


def _from_sort_keys(keys: np.ndarray) -> np.ndarray:
    return np.where(keys & _SIGN_BIT, keys ^ _SIGN_BIT, ~keys).view(float)


class _IntervalStats(NamedTuple):
    """Count, min and max of the sort keys in each interval ending at a cut point, and above the last cut point."""

    counts: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, cut_points: np.ndarray) -> _IntervalStats:
        keys = np.sort(_to_sort_keys(values))
        bounds = np.concatenate(
            [[0], np.searchsorted(keys, cut_points, "right"), [len(keys)]]
        )
        counts = np.diff(bounds)
        padded_keys = np.append(keys, _MAX_KEY)
        return cls(
            counts,
            padded_keys[bounds[:-1]],
            np.where(counts, padded_keys[bounds[1:] - 1], 0),
        )

    def merged(self, other: _IntervalStats) -> _IntervalStats:
        min_max = np.minimum(self.least, other.least), np.maximum(
            self.greatest, other.greatest
        )
        return _IntervalStats(self.counts + other.counts, *min_max)

    def brackets(self, num_bins: int) -> np.ndarray:
        """Return the lower and upper bound of each edge as sort keys. If there are no values, all encode zero."""
        if not self.counts.any():
            return np.full((2, num_bins + 1), _SIGN_BIT)
        ranks = np.maximum(
            (np.arange(num_bins + 1) * self.counts.sum() - 1) // num_bins, 0
        )
        interval_indices = np.searchsorted(self.counts.cumsum(), ranks, "right")
        return np.array([self.least[interval_indices], self.greatest[interval_indices]])


def _compute_cut_points(brackets: np.ndarray) -> np.ndarray:
    (lows, highs), edge_counts = np.unique(brackets, axis=1, return_counts=True)
    interval_counts = np.where(lows < highs, edge_counts * _INTERVALS_PER_EDGE, 1)
    bracket_indices = np.repeat(np.arange(len(interval_counts)), interval_counts)
    steps = (
        np.arange(len(bracket_indices))
        - np.searchsorted(bracket_indices, bracket_indices)
    ).astype(np.uint64)
    widths = (highs - lows)[bracket_indices]
    offsets = np.minimum(
        steps * (widths // interval_counts[bracket_indices].astype(np.uint64) + 1),
        widths,
    )
    return np.unique(np.concatenate([lows - 1, lows[bracket_indices] + offsets, highs]))


def _refine_brackets(
    blocks: RDD[Sequence[np.ndarray]],
    cuts_by_series: dict[int, np.ndarray],
    num_bins: int,
) -> list[np.ndarray] | None:
    return merge_all(
        blocks.map(
            lambda block: [
                _IntervalStats.of(block[i], cut_points)
                for i, cut_points in cuts_by_series.items()
            ]
        ),
        merge=lambda left, right: list(map(_IntervalStats.merged, left, right)),
        conclude=lambda merged_stats: [
            stats.brackets(num_bins) for stats in merged_stats
        ],
        numbers=len(_IntervalStats._fields) * sum(map(len, cuts_by_series.values())),
    )


def compute_bin_edges(
    blocks: RDD[Sequence[np.ndarray]], num_series: int, num_bins: int
) -> np.ndarray:
    """Return the bin edges of each series: its minimum finite value, followed by the maximum of each bin.

    Each block contains a slice of every series. Blocks are scanned multiple times, so they should be cached.
    """
    brackets = np.tile(
        np.array([[1], [_MAX_KEY]], np.uint64), (num_series, 1, num_bins + 1)
    )
    while unconverged := [
        i for i, (lows, highs) in enumerate(brackets) if (lows < highs).any()
    ]:
        brackets[unconverged] = (
            _refine_brackets(
                blocks,
                {i: _compute_cut_points(brackets[i]) for i in unconverged},
                num_bins,
            )
            or _SIGN_BIT
        )
    return _from_sort_keys(brackets[:, 0])
