"""Assign blocks from multiple sources to shards as a global shuffle would, without performing one.

The root of a binary tree over the shards holds each source's block quota. Every node assigns a multivariate
hypergeometric sample of its blocks to its left child and the rest to its right child, so quotas and shard
sizes are both exact. Each node is seeded by its shard range, so tasks can compute their shards independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# NumPy's hypergeometric sampler requires a population of fewer than one billion items.
MAX_BLOCKS = 900_000_000

_FEISTEL_ROUNDS = 4


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of [0, size) selected by its key.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results.
    """
    values, sizes, keys = (array.astype(np.uint64) for array in (indices, sizes, keys))
    pending = np.arange(len(values))
    while pending.size:
        half_bits = ((np.frexp(sizes[pending])[1] + 1) // 2).astype(np.uint64)
        mask = (1 << half_bits) - 1
        round_key = keys[pending]
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            round_key = _splitmix64(round_key + 1)
            left, right = right, left ^ (_splitmix64(right + round_key) & mask)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class SplittingTree:
    """Distributes `quotas[s]` blocks from each source s across `shards` whose sizes differ by at most one block."""

    quotas: tuple[int, ...]
    shards: int
    seed: int

    def _leaves(
        self,
        shard_range: range,
        low: int,
        high: int,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the leaves in `shard_range` under the node holding `counts` samples per source at offsets `starts`."""
        if high <= shard_range.start or shard_range.stop <= low:
            return
        if high - low == 1:
            yield low, starts, counts
            return
        mid = (low + high) // 2
        total_blocks = sum(self.quotas)
        left_size = (
            total_blocks * mid // self.shards - total_blocks * low // self.shards
        )
        left_counts = np.random.default_rng(
            [self.seed, low, high]
        ).multivariate_hypergeometric(counts, left_size)
        yield from self._leaves(shard_range, low, mid, starts, left_counts)
        yield from self._leaves(
            shard_range, mid, high, starts + left_counts, counts - left_counts
        )

    def blocks(
        self, shard_range: range
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (shard, source indices, block indices) for each shard in `shard_range`. Shards are disjoint."""
        quotas = np.array(self.quotas, np.int64)
        keys = np.random.default_rng(self.seed).integers(1 << 63, size=len(quotas))
        for shard, starts, counts in self._leaves(
            shard_range, 0, self.shards, np.zeros_like(quotas), quotas
        ):
            sources = np.repeat(np.arange(len(quotas)), counts)
            sample_indices = (starts - np.cumsum(counts) + counts)[sources] + np.arange(
                len(sources)
            )
            yield shard, sources, permute_indices(
                sample_indices, quotas[sources], keys[sources]
            )
