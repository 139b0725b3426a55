"""Synthetic catalog generator for running the jobs without real data."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from skytab.catalog import KEY, SEED, TARGET
from skytab.functions.expressions import number, text, uniform

# Mean and standard deviation of each band, mean redshift, and class proportions.
_BAND_MEAN_STD = {
    "u": (20, 2),
    "g": (19, 1.5),
    "r": (18, 1.5),
    "i": (17, 1.5),
    "z": (16, 1.5),
}
_MEAN_REDSHIFT = 0.5
_CLASS_PROPORTIONS = {"STAR": 0.4, "GALAXY": 0.4, "QSO": 0.2}


def generate_synthetic_catalog(
    spark: SparkSession, num_rows: int = 1000, seed: int = SEED
) -> DataFrame:
    """Generate objects with normally distributed bands, exponential redshifts and independent class labels.

    Values are derived from the object ID, so they are deterministic regardless of partitioning.
    """

    def uniform_expr(salt: str) -> str:
        return uniform(seed, text(salt), "id")

    def normal_expr(band: str) -> str:
        return f"sqrt(-2 * ln(1 - {uniform_expr(f'{band} radius')})) * cos(2 * pi() * {uniform_expr(f'{band} angle')})"

    band_exprs = [
        f"{number(mean)} + {number(std)} * {normal_expr(band)} AS {band}"
        for band, (mean, std) in _BAND_MEAN_STD.items()
    ]
    when_clauses = [
        f"WHEN {uniform_expr(TARGET)} < {number(threshold)} THEN {text(label)}"
        for label, threshold in zip(
            _CLASS_PROPORTIONS, accumulate(_CLASS_PROPORTIONS.values())
        )
    ]
    return spark.range(num_rows).selectExpr(
        f"id AS {KEY}",
        *band_exprs,
        f"-{number(_MEAN_REDSHIFT)} * ln(1 - {uniform_expr('redshift')}) AS redshift",
        f"CASE {' '.join(when_clauses)} END AS {TARGET}",
    )
