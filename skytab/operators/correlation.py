"""Pearson correlation between columns, and reports derived from it.

Each pair of columns uses the rows where both are finite. One scan covers all pairs: a block of
rows is summarised by a few matrix products, whereas SQL would need an aggregate for every pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from skytab.operators.blocks import to_column_blocks, merge_all
from skytab.operators.distributions import histogram
from skytab.runtime import create_small_table

STRONG_CORRELATION = 0.5


class CoMoments(NamedTuple):
    """Pairwise moment matrices. Entry `[a, b]` describes column `a` over the rows where `a` and `b` are finite."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of_block(cls, values: np.ndarray) -> CoMoments:
        finite_mask = np.isfinite(values)
        weights = finite_mask.astype(float)
        shift = np.where(finite_mask, values, 0).sum(1, keepdims=True) / np.maximum(
            weights.sum(1, keepdims=True), 1
        )
        centered = np.where(finite_mask, values - shift, 0)

        n = weights @ weights.T
        offset = centered @ weights.T / np.maximum(n, 1)
        raw_squares = centered**2 @ weights.T
        mean = shift + offset
        squares = raw_squares - n * offset**2
        products = centered @ centered.T - n * offset * offset.T

        # Recompute pairs with (nearly) constant values, where the subtraction above suffers catastrophic cancellation.
        unstable = (n > 0) & (raw_squares > 0) & (squares < 1e-6 * raw_squares)
        for a, b in zip(*np.nonzero(np.triu(unstable | unstable.T))):
            pair = values[[a, b]][:, finite_mask[a] & finite_mask[b]]
            pair_mean = pair[:, 0] + (pair - pair[:, :1]).mean(1)
            scatter_matrix = (pair - pair_mean[:, None]) @ (pair - pair_mean[:, None]).T
            mean[a, b], mean[b, a] = pair_mean
            squares[a, b], squares[b, a] = scatter_matrix.diagonal()
            products[a, b] = products[b, a] = scatter_matrix[0, 1]
        return cls(n, np.where(n > 0, mean, 0), squares, products)

    def merged(self, other: CoMoments) -> CoMoments:
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        other_fraction = other.n / np.maximum(n, 1)
        delta = other.mean - self.mean
        return CoMoments(
            n,
            self.mean + delta * other_fraction,
            self.squares + other.squares + delta * delta * self.n * other_fraction,
            self.products + other.products + delta * delta.T * self.n * other_fraction,
        )


def compute_co_moments(df: DataFrame, columns: Sequence[str]) -> CoMoments:
    moments = merge_all(
        to_column_blocks(df, columns, CoMoments.of_block), CoMoments.merged
    )
    return moments or CoMoments(*np.zeros((4, len(columns), len(columns))))


@dataclass(frozen=True)
class Correlations:
    """A symmetric correlation matrix (NaN where undefined) with the row count for each pair."""

    spark: SparkSession
    columns: Sequence[str]
    n: np.ndarray
    values: np.ndarray

    @classmethod
    def from_sums(
        cls,
        spark: SparkSession,
        columns: Sequence[str],
        n: np.ndarray,
        squares: np.ndarray,
        products: np.ndarray,
    ) -> Correlations:
        """Divide `products[a, b]` by the geometric mean of `squares[a, b]` and `squares[b, a]`."""
        scale = np.sqrt(squares) * np.sqrt(squares.T)
        upper = np.triu(np.clip(products / np.where(scale > 0, scale, 1), -1, 1), 1)
        return cls(
            spark,
            columns,
            n,
            np.where(scale > 0, upper + upper.T + np.eye(len(columns)), np.nan),
        )

    def table(self) -> DataFrame:
        """Return one row per ordered pair: `(feature_a, feature_b, n, correlation)`."""
        rows = [
            (
                self.columns[a],
                self.columns[b],
                int(self.n[a, b]),
                None if np.isnan(value) else value,
            )
            for (a, b), value in np.ndenumerate(self.values)
        ]
        return create_small_table(
            self.spark,
            rows,
            "feature_a string, feature_b string, n bigint, correlation double",
        )

    def distances(self) -> DataFrame:
        """Return `table()` with a `distance` column, which is 0 for perfectly correlated or anticorrelated pairs."""
        return self.table().selectExpr("*", "1 - abs(correlation) AS distance")

    def _defined_pairs(self) -> list[tuple[str, str, float]]:
        return [
            (self.columns[a], self.columns[b], float(self.values[a, b]))
            for a, b in combinations(range(len(self.columns)), 2)
            if not np.isnan(self.values[a, b])
        ]

    def strongest(
        self, limit: int = 10, threshold: float = STRONG_CORRELATION
    ) -> DataFrame:
        """Return the top pairs by absolute correlation. Ties (to 9 decimals) stay in column order."""
        strong_pairs = [
            (a, b, value, abs(value))
            for a, b, value in self._defined_pairs()
            if abs(value) > threshold
        ]
        strong_pairs.sort(key=lambda pair: -round(pair[-1], 9))
        return create_small_table(
            self.spark,
            [(*pair, rank) for rank, pair in enumerate(strong_pairs[:limit], 1)],
            "feature_a string, feature_b string, correlation double, strength double, position int",
        )

    def distribution(self, bins: int = 30) -> DataFrame:
        """Return a histogram of the coefficients of all pairs of distinct columns, along with their mean."""
        values_df = create_small_table(
            self.spark,
            [pair[-1:] for pair in self._defined_pairs()],
            "correlation double",
        )
        mean = values_df.selectExpr("avg(correlation)").scalar()
        return histogram(values_df, "correlation", bins).withColumn(
            "mean_correlation", mean
        )

    def hierarchy(self) -> DataFrame:
        """Cluster the columns by correlation distance using Ward linkage and return one row per merge."""
        sq_dist = (1 - np.abs(np.nan_to_num(self.values))) ** 2
        clusters = {index: [index] for index in range(len(self.columns))}
        merges, height = [], 0.0
        while len(clusters) > 1:
            s, t = min(
                combinations(clusters, 2), key=lambda pair: round(sq_dist[pair], 14)
            )
            left, right = clusters[s], clusters.pop(t)
            for v in clusters.keys() - {s}:
                ns = len(left)
                nt = len(right)
                nv = len(clusters[v])
                weighted_sum = (
                    (nv + ns) * sq_dist[v, s]
                    + (nv + nt) * sq_dist[v, t]
                    - nv * sq_dist[s, t]
                )
                sq_dist[v, s] = sq_dist[s, v] = weighted_sum / (nv + ns + nt)
            clusters[s] = sorted(left + right)
            height = max(height, float(np.sqrt(sq_dist[s, t])))
            members = ",".join(self.columns[index] for index in clusters[s])
            merges.append((len(merges) + 1, height, len(clusters[s]), members))
        return create_small_table(
            self.spark, merges, "step int, height double, size int, members string"
        )


def pearson(df: DataFrame, columns: Sequence[str]) -> Correlations:
    moments = compute_co_moments(df, columns)
    return Correlations.from_sums(
        df.sparkSession, columns, moments.n, moments.squares, moments.products
    )
