"""Kohonen's batch self-organizing map (SOM): a 2D embedding that keeps similar rows close together.

A square grid of prototypes is initialized on the plane of the first two principal components. Each epoch assigns
every row to its nearest prototype (best matching unit), then updates each prototype to the weighted mean of the
rows assigned to it or its grid neighbors. As the neighborhood radius shrinks, the grid adapts to the data. An epoch
returns one sum per prototype, so unlike t-SNE this trains on all rows without pairwise comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytab.functions.arrays import to_arrow_array, to_matrix
from skytab.functions.expressions import all_finite
from skytab.operators.blocks import cached, map_batches, merge_all
from skytab.operators.components import PrincipalComponents
from skytab.operators.scaling import Scaler
from skytab.runtime import ensure_parallelism

_FINAL_RADIUS = 0.7
_BATCH_ROWS = 1000


def _find_best_matching_units(prototypes: np.ndarray, x: np.ndarray) -> np.ndarray:
    flat_prototypes = prototypes.reshape(-1, x.shape[1])
    batches = np.array_split(x, len(x) // _BATCH_ROWS + 1)
    return np.concatenate(
        [
            (batch @ flat_prototypes.T - (flat_prototypes**2).sum(axis=1) / 2).argmax(
                axis=1
            )
            for batch in batches
        ]
    )


def _sum_by_prototype(prototypes: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return the count and feature sums of the samples assigned to each prototype, as `[statistic, row, column]`."""
    grid_size = len(prototypes)
    bmu_indices = _find_best_matching_units(prototypes, x)
    return np.reshape(
        [
            np.bincount(bmu_indices, weights, grid_size * grid_size)
            for weights in (np.ones(len(x)), *x.T)
        ],
        (-1, grid_size, grid_size),
    )


def _update_prototypes(
    prototypes: np.ndarray, sums: np.ndarray, radius: float
) -> np.ndarray:
    grid_indices = np.arange(len(prototypes))
    kernel = np.exp(
        -0.5 * (np.subtract.outer(grid_indices, grid_indices) / radius) ** 2
    )
    weights, *totals = kernel @ sums @ kernel
    return np.where(
        weights[..., None] > 1e-9,
        np.dstack(totals) / np.maximum(weights, 1e-9)[..., None],
        prototypes,
    )


@dataclass(frozen=True)
class SelfOrganizingMap:
    """A fitted SOM, where `prototypes[row, column]` is a vector in standardized feature space."""

    scaler: Scaler
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        grid_size: int = 32,
        epochs: int = 30,
    ) -> SelfOrganizingMap:
        """Fit a `grid_size` by `grid_size` map on rows where all `columns` are finite. Needs at least two columns."""
        components = PrincipalComponents.fit(df, columns)
        num_features = len(columns)
        grid_coordinates = np.linspace(-2, 2, grid_size)
        loadings = components.directions[:2] * np.sqrt(components.variances[:2, None])
        prototypes = (
            np.dstack(np.meshgrid(grid_coordinates, grid_coordinates, indexing="ij"))
            @ loadings
        )

        vectors_df = (
            ensure_parallelism(df)
            .filter(all_finite(columns))
            .selectExpr(components.scaler.vector())
        )
        blocks = cached(
            map_batches(
                vectors_df, lambda batch: to_matrix(batch["features"], num_features)
            )
        )
        try:
            for radius in np.geomspace(grid_size / 4, _FINAL_RADIUS, epochs):
                sums = merge_all(
                    blocks.map(
                        lambda x, current=prototypes: _sum_by_prototype(current, x)
                    )
                )
                if sums is None:
                    break
                prototypes = _update_prototypes(prototypes, sums, radius)
        finally:
            blocks.unpersist()
        return cls(components.scaler, prototypes)

    def _places(self, x: np.ndarray) -> np.ndarray:
        """Return best matching unit coordinates, offset within each cell by projecting the residual onto the grid axes."""
        cell = np.divmod(
            _find_best_matching_units(self.prototypes, x), len(self.prototypes)
        )
        tangents = np.stack(
            [gradient[cell] for gradient in np.gradient(self.prototypes, axis=(0, 1))],
            axis=1,
        )
        offsets = np.einsum(
            "ijk,ik->ij", tangents, x - self.prototypes[cell]
        ) / np.maximum((tangents**2).sum(axis=2), 1e-12)
        return np.column_stack(cell) + np.arctan(np.pi * offsets) / np.pi

    def project(self, df: DataFrame) -> DataFrame:
        """Keep rows whose features are all finite and add their `x` and `y` coordinates in grid units."""

        def project_batch(features: pa.Array) -> pa.Array:
            return to_arrow_array(
                self._places(to_matrix(features, len(self.scaler.columns)))
            )

        coordinates = F.arrow_udf(project_batch, "array<double>")(
            F.expr(self.scaler.vector())
        )
        return df.filter(all_finite(self.scaler.columns)).withColumns(
            {"x": coordinates[0], "y": coordinates[1]}
        )
