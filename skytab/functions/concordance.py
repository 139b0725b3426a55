"""Count concordant and discordant pairs of points within a single task."""

from __future__ import annotations

import numpy as np


def _count_untied_pairs(ranks: np.ndarray, weights: np.ndarray) -> float:
    group_weights = np.bincount(ranks, weights)
    return float(group_weights @ (np.cumsum(group_weights) - group_weights))


def _count_inversions(ranks: np.ndarray, weights: np.ndarray) -> float:
    """Count weighted inversions, detecting each at the most significant bit where the two ranks differ."""
    inversions = 0.0
    for bit in reversed(range(int(ranks.max()).bit_length())):
        is_set = (ranks >> bit & 1).astype(bool)
        preceding_set_weight = np.cumsum(weights * is_set) - weights * is_set
        is_group_start = np.diff(ranks >> bit + 1, prepend=-1) != 0
        preceding_set_weight -= np.maximum.accumulate(
            preceding_set_weight * is_group_start
        )
        inversions += float((weights * ~is_set) @ preceding_set_weight)
        # A stable partition keeps ranks with the same higher bits contiguous and in their original order.
        order = np.argsort(is_set, kind="stable")
        ranks, weights = ranks[order], weights[order]
    return inversions


def concordance(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return two weighted counts: concordant minus discordant pairs, and pairs not tied in `x`."""
    if not len(x):
        return 0.0, 0.0
    x_ranks, y_ranks = (np.unique(values, return_inverse=True)[1] for values in (x, y))
    joint_keys = x_ranks * len(x) + y_ranks
    order = np.argsort(joint_keys)
    joint_ranks = np.cumsum(np.diff(joint_keys[order], prepend=-1) != 0)

    untied_x = _count_untied_pairs(x_ranks, weights)
    untied_both = (
        untied_x
        + _count_untied_pairs(y_ranks, weights)
        - _count_untied_pairs(joint_ranks, weights[order])
    )
    return untied_both - 2 * _count_inversions(y_ranks[order], weights[order]), untied_x
