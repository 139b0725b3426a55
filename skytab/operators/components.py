"""Principal component analysis (PCA) of standardised columns.

The correlation matrix is computed in one scan. Its eigenvectors are the components, and projecting
onto them is a plain SQL expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from skytab.functions.expressions import all_finite, number
from skytab.operators.correlation import Correlations, compute_co_moments
from skytab.operators.scaling import Scaler
from skytab.runtime import create_small_table


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model.

    `directions` holds one unit vector per row, in descending order of variance. Signs are chosen
    so that the largest loading (by magnitude) of each vector is positive.
    """

    scaler: Scaler
    directions: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> PrincipalComponents:
        """Fit on the rows in which all columns are finite."""
        moments = compute_co_moments(df.filter(all_finite(columns)), columns)
        stddevs = np.sqrt(
            moments.squares.diagonal() / np.maximum(moments.n.diagonal(), 1)
        )
        scaler = Scaler(
            dict(zip(columns, moments.mean.diagonal().tolist())),
            dict(zip(columns, stddevs.tolist())),
        )

        correlations = Correlations.from_sums(
            df.sparkSession, columns, moments.n, moments.squares, moments.products
        )
        variances, eigenvectors = np.linalg.eigh(np.nan_to_num(correlations.values))
        directions = eigenvectors.T[::-1]
        max_loading_indices = np.abs(directions).round(12).argmax(axis=1, keepdims=True)
        signs = np.sign(np.take_along_axis(directions, max_loading_indices, axis=1))
        return cls(scaler, directions * signs, np.maximum(variances[::-1], 0))

    def _share(self, variance: float) -> float | None:
        total = self.variances.sum()
        return min(1.0, float(variance / total)) if total else None

    def project(self, df: DataFrame, num_components: int = 2) -> DataFrame:
        """Add the coordinates `pc1`, `pc2`, ... and their total explained variance ratio as `explained`."""
        projection_exprs = [
            " + ".join(
                f"{number(w)} * {self.scaler.scaled(name)}"
                for name, w in zip(self.scaler.columns, weights)
            )
            for weights in self.directions[:num_components]
        ]
        return df.selectExpr(
            "*",
            *(
                f"{expr} AS pc{component}"
                for component, expr in enumerate(projection_exprs, 1)
            ),
            f"{number(self._share(self.variances[:num_components].sum()))} AS explained",
        )

    def scree(self, spark: SparkSession, num_components: int = 20) -> DataFrame:
        """Return the individual and cumulative explained variance ratios of the leading components."""
        top_variances = self.variances[:num_components]
        rows = [
            (component, self._share(variance), self._share(cumulative))
            for component, (variance, cumulative) in enumerate(
                zip(top_variances, top_variances.cumsum()), 1
            )
        ]
        return create_small_table(
            spark, rows, "component int, variance_ratio double, cumulative_ratio double"
        )
