"""Bounded-size sampling.

Most samples only determine how work is partitioned and do not affect results. The two that affect a model are
hyperparameters: `landmarks` for the support vector machine and `max_points` for the nearest-neighbor classifier.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytab.catalog import SEED
from skytab.functions.arrays import to_matrix
from skytab.functions.expressions import number, text, uniform


def sample_rows(
    df: DataFrame, row_count: int, sample_size: int, seed: int = SEED
) -> pd.DataFrame:
    """Collect a random sample of about `sample_size` out of `row_count` rows, capped at `2 * sample_size`."""
    return (
        df.sample(sample_size / max(row_count, sample_size), seed)
        .limit(2 * sample_size)
        .toArrow()
        .to_pandas()
    )


def sample_deterministically(
    df: DataFrame, row_count: int, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Sample up to `sample_size` rows, in a random order that depends only on the seed and `id`.

    `row_count` is the approximate number of rows in `df`.
    """
    random_expr = uniform(seed, text("sample"), "id")
    fraction = (1.25 * sample_size + 50) / max(row_count, 1)
    return (
        df.where(f"{random_expr} < {number(fraction)}")
        .orderBy(F.expr(random_expr))
        .limit(sample_size)
    )


def sample_vectors(
    df: DataFrame, num_features: int, row_count: int, sample_size: int, seed: int = SEED
) -> np.ndarray:
    """Collect a deterministic sample of the `features` arrays as a matrix. Null elements become NaN."""
    return to_matrix(
        sample_deterministically(
            df.select("id", "features"), row_count, sample_size, seed
        ).toArrow()["features"],
        num_features,
    )


def equal_frequency_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the `num_bins - 1` ascending edges that split the finite values into equal-frequency bins.

    A value's bin index is the number of edges strictly below it. Duplicate values can produce duplicate edges.
    """
    finite_values = np.sort(values[np.isfinite(values)])
    if not len(finite_values):
        return np.zeros(num_bins - 1)
    return finite_values[(np.arange(1, num_bins) * len(finite_values) - 1) // num_bins]
