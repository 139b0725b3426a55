"""K-means over a range of k, with the elbow method to suggest a value.

Nine values of k with ten initialisations each make ninety runs. MLlib would scan the table
separately for each run; here all runs are updated in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytab.catalog import SEED
from skytab.functions.arrays import to_matrix
from skytab.functions.expressions import all_finite
from skytab.operators.blocks import cached, repartition_randomly, map_batches, merge_all
from skytab.operators.scaling import Scaler
from skytab.runtime import create_small_table

ROWS_PER_CLUSTER = 5

_CONVERGENCE_TOLERANCE = 0.02
_MOST_PASSES = 300


class _Points(NamedTuple):
    x: np.ndarray
    weight: np.ndarray
    seed: int

    def squared_distances(self, centers: np.ndarray) -> np.ndarray:
        """Return squared Euclidean distances, with one row per point and one column per center."""
        return np.einsum("ij,ij->i", self.x, self.x)[:, None] + self.relative_costs(
            centers
        )

    def relative_costs(self, centers: np.ndarray) -> np.ndarray:
        return self.x @ (-2 * centers.T) + (centers**2).sum(axis=1)


class Clustering(NamedTuple):
    centers: np.ndarray
    sizes: np.ndarray
    inertia: float


def _init_centers(
    blocks: RDD[_Points], num_inits: int, num_centers: int, num_features: int, seed: int
) -> np.ndarray:
    """Return a k-means++ sequence of centers per initialisation; the first k initialise a run with k clusters.

    Weighted sampling picks the point with the largest ratio of its weight to an exponential
    random variable, which needs just one pass per center.
    """

    def sample_candidates(points: _Points, selected_centers: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng([seed, points.seed, selected_centers.shape[1]])
        candidates = []
        for centers in selected_centers:
            min_sq_distances = (
                points.squared_distances(centers).min(axis=1) if len(centers) else 1
            )
            scores = (
                points.weight * min_sq_distances / rng.exponential(size=len(points.x))
            )
            candidates.append([scores.max(), *points.x[scores.argmax()]])
        return np.array(candidates)

    selected_centers = np.empty((num_inits, 0, num_features))
    for _ in range(num_centers):
        candidates = blocks.map(
            lambda points, current=selected_centers: sample_candidates(points, current)
        )
        best_candidates = merge_all(
            candidates, lambda a, b: np.where(a[:, :1] >= b[:, :1], a, b)
        )
        selected_centers = np.concatenate(
            [selected_centers, best_candidates[:, None, 1:]], axis=1
        )
    return selected_centers


def _cluster_sums(points: _Points, runs: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return the total weight and the weighted sums of squared norms and coordinates for each run and cluster."""
    terms = (
        np.vstack([np.ones(len(points.x)), (points.x**2).sum(axis=1), points.x.T])
        * points.weight
    )
    sums = []
    for centers in runs:
        assignments = points.relative_costs(centers).argmin(axis=1)
        sums.append(
            np.column_stack(
                [np.bincount(assignments, term, len(centers)) for term in terms]
            )
        )
    return sums


def _run_lloyd(blocks: RDD[_Points], runs: list[np.ndarray]) -> list[Clustering]:
    """Run Lloyd's algorithm, stopping each run once its centers are within tolerance of their cluster means."""
    converged = []
    for _ in range(_MOST_PASSES):
        totals = merge_all(
            blocks.map(lambda points, current=runs: _cluster_sums(points, current))
        )
        active_runs = []
        for centers, total in zip(runs, totals):
            sizes = total[:, :1]
            squared_norms = total[:, 1]
            sums = total[:, 2:]
            means = np.where(sizes > 0, sums / np.maximum(sizes, 1), centers)
            if np.linalg.norm(means - centers, axis=1).max() > _CONVERGENCE_TOLERANCE:
                active_runs.append(means)
            else:
                inertia = (
                    squared_norms.sum() + (centers * (sizes * centers - 2 * sums)).sum()
                )
                converged.append(
                    Clustering(
                        centers, sizes[:, 0].astype(np.int64), max(0.0, float(inertia))
                    )
                )
        if not active_runs:
            return converged
        runs = active_runs
    raise RuntimeError(
        f"{len(runs)} clusterings have not settled after {_MOST_PASSES} passes."
    )


def fit_best_clusterings(
    vectors: DataFrame,
    rows: int,
    num_features: int,
    k_values: Sequence[int],
    num_inits: int = 10,
    seed: int = SEED,
) -> list[Clustering]:
    """Fit k-means on the `features` column and return the run with the lowest inertia for each k."""
    if not k_values:
        return []

    def to_points(batch: pa.RecordBatch) -> _Points:
        return _Points(
            to_matrix(batch["features"], num_features),
            batch["count"].to_numpy(),
            abs(batch["id"][0].as_py()),
        )

    weighted_df = (
        vectors.groupBy("features").count().withColumn("id", F.xxhash64("features"))
    )
    blocks = cached(
        map_batches(repartition_randomly(weighted_df, rows, num_features), to_points)
    )
    try:
        initial_centers = _init_centers(
            blocks, num_inits, max(k_values), num_features, seed
        )
        results = _run_lloyd(
            blocks, [centers[:k] for k in k_values for centers in initial_centers]
        )
    finally:
        blocks.unpersist()
    return [
        min(
            (run for run in results if len(run.centers) == k),
            key=lambda run: run.inertia,
        )
        for k in k_values
    ]


def find_elbow(k_values: Sequence[int], inertias: Sequence[float]) -> int | None:
    """Return the k just after the sharpest bend of the inertia curve, or None with fewer than three points."""
    return (
        k_values[int(np.diff(inertias, 2).argmax()) + 2] if len(k_values) >= 3 else None
    )


def build_elbow_table(
    df: DataFrame, columns: Sequence[str], max_clusters: int = 10
) -> DataFrame:
    """Run k-means on the standardised complete rows for k = 2, 3, ... and flag the `suggested` k."""
    complete_df = df.filter(all_finite(columns))
    num_rows = complete_df.count()
    k_values = range(2, min(max_clusters, num_rows // ROWS_PER_CLUSTER - 1) + 1)
    vectors = complete_df.selectExpr(Scaler.standard(complete_df, columns).vector())
    best_runs = fit_best_clusterings(vectors, num_rows, len(columns), k_values)
    elbow_k = find_elbow(k_values, [run.inertia for run in best_runs])
    return create_small_table(
        df.sparkSession,
        [
            (k, num_rows, run.centers.tolist(), run.sizes, run.inertia, k == elbow_k)
            for k, run in zip(k_values, best_runs)
        ],
        "k int, n bigint, centers array<array<double>>, sizes array<bigint>, inertia double, suggested boolean",
    )
