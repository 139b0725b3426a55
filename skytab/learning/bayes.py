"""Gaussian naive Bayes: fitted by one aggregation and applied as a plain expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from skytab.functions.expressions import array_of, number
from skytab.learning.data import FitSpec, TrainingData
from skytab.learning.model import ArrayModel, FitError, softmax
from skytab.operators.moments import grouped_moments

MIN_PROBABILITY = 1e-12


@dataclass(frozen=True)
class NaiveBayesModel(ArrayModel):
    """Each class's share of the rows, and its mean and variance of each feature."""

    priors: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def _log_peaks(self) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return (
                np.log(self.priors) - np.log(2 * np.pi * self.variances).sum(axis=1) / 2
            )

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        falls = [
            (x - mean) ** 2 @ (0.5 / variance)
            for mean, variance in zip(self.means, self.variances)
        ]
        return softmax(self._log_peaks() - np.column_stack(falls))

    def transform(self, df: DataFrame) -> DataFrame:
        def log_density(code: int, peak: float) -> str:
            terms = (
                f"pow(features[{axis}] - {number(mean)}, 2) * {number(0.5 / variance)}"
                for axis, (mean, variance) in enumerate(
                    zip(self.means[code], self.variances[code])
                )
            )
            return f"{number(peak)} - least({' + '.join(terms)}, 1e300D)"

        codes = range(len(self.priors))
        # Subtracting the largest logarithm keeps the ratios defined far from every class.
        weights = array_of(f"exp(_logs[{code}] - array_max(_logs))" for code in codes)
        shares = (
            f"_weights[{code}] / ({' + '.join(f'_weights[{other}]' for other in codes)})"
            for code in codes
        )
        probability = array_of(
            f"IF({share} < {number(MIN_PROBABILITY)}, 0D, {share})" for share in shares
        )
        return (
            df.selectExpr(
                "*", f"{array_of(map(log_density, codes, self._log_peaks()))} AS _logs"
            )
            .selectExpr("*", f"{weights} AS _weights")
            .selectExpr("* EXCEPT (_logs, _weights)", f"{probability} AS probability")
        )


def _merge_moments(
    n: np.ndarray, mean: np.ndarray, squares: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge moments along the first axis; equal means give exactly that mean and add no spread."""
    anchor = np.take_along_axis(mean, n.argmax(axis=0, keepdims=True), axis=0)[0]
    center = anchor + (n * (mean - anchor)).sum(axis=0) / np.maximum(n.sum(axis=0), 1)
    return n.sum(axis=0), center, (squares + n * (mean - center) ** 2).sum(axis=0)


def fit_naive_bayes(
    data: TrainingData, fits: Sequence[FitSpec]
) -> list[NaiveBayesModel]:
    """Every variance is raised by `smoothing` times the largest variance of any feature."""
    axes = [f"_{axis}" for axis in range(data.width)]
    values = data.source.selectExpr(
        "part", "label", *(f"features[{place}] AS {a}" for place, a in enumerate(axes))
    )
    found = grouped_moments(values, axes, ["part", "label"]).collect()

    models = []
    for fit in fits:
        moments = np.zeros((3, len(fit.parts), len(data.classes), data.width))
        for row in found:
            if row.part in fit.parts:
                moments[:, fit.parts.index(row.part), row.label, row.feature_no] = (
                    row.n,
                    row.mean,
                    row.squares,
                )
        n, means, squares = _merge_moments(*moments)
        total, _, total_squares = _merge_moments(n, means, squares)
        if not total_squares.any():
            raise FitError("Naive Bayes needs a feature that varies.")
        raised = (
            squares / np.maximum(n, 1)
            + fit.setting["smoothing"] * (total_squares / total).max()
        )
        models.append(NaiveBayesModel(n[:, 0] / total[0], means, raised))
    return models
