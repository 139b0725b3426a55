"""Counts, means and dispersion statistics for many columns at once, overall or per class.

Columns are unpivoted into `(feature_no, value)` rows and aggregated by `feature_no`. This keeps the
generated code small regardless of table width, and only partial aggregates are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytab.functions.expressions import array_of, finite_or_null, name_at, quoted

# Use the value itself as the mean of a constant column, since avg() can introduce rounding error.
_MOMENT_AGGREGATES = (
    "count(*) AS rows",
    "count(value) AS n",
    "IF(min(value) = max(value), min(value), avg(value)) AS mean",
    "var_pop(value) * count(value) AS squares",
    "min(value) AS low",
    "max(value) AS high",
)
SAMPLE_STD = "IF(n > 1, sqrt(squares / (n - 1)), NULL)"


class Moments(NamedTuple):
    """Column statistics: `rows` counts all rows, `n` finite values; `squares` is the sum of squared deviations."""

    rows: int = 0
    n: int = 0
    mean: float | None = None
    squares: float | None = None
    low: float | None = None
    high: float | None = None

    @property
    def sample_std(self) -> float | None:
        return math.sqrt(self.squares / (self.n - 1)) if self.n > 1 else None

    @property
    def population_std(self) -> float | None:
        return math.sqrt(self.squares / self.n) if self.n else None


def unpivot_features(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into `(id_columns..., feature_no, value)` rows, replacing non-finite values with null."""
    quoted_ids = [quoted(name) for name in id_columns]
    values_expr = array_of(f"double({quoted(name)})" for name in columns)
    exploded_df = df.selectExpr(
        *quoted_ids, f"posexplode({values_expr}) AS (feature_no, value)"
    )
    return exploded_df.selectExpr(
        *quoted_ids, "feature_no", f"{finite_or_null('value')} AS value"
    )


def feature_name_expr(columns: Sequence[str]) -> str:
    """Return a SQL expression that maps `feature_no` to its column name, aliased as `feature`."""
    return f"{name_at(columns, 'feature_no')} AS feature"


def grouped_moments(
    df: DataFrame, columns: Sequence[str], group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and `feature_no`, with the fields of `Moments`."""
    return (
        unpivot_features(df, columns, group_columns)
        .groupBy(*group_columns, "feature_no")
        .agg(*map(F.expr, _MOMENT_AGGREGATES))
    )


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    moments_by_feature = {
        row.feature_no: Moments(*row[1:])
        for row in grouped_moments(df, columns).collect()
    }
    return {
        name: moments_by_feature.get(i, Moments()) for i, name in enumerate(columns)
    }


def filter_labelled(df: DataFrame, target: str) -> DataFrame:
    return df.filter(f"{quoted(target)} IS NOT NULL")


def with_class_offsets(class_moments: DataFrame) -> DataFrame:
    """Add `offset`, the class mean minus the overall mean, to moments grouped by class and feature."""
    overall_means_df = class_moments.groupBy("feature_no").agg(
        F.expr(
            "IF(min(mean) = max(mean), min(mean), try_divide(sum(n * mean), sum(n))) AS overall_mean"
        )
    )
    return class_moments.join(overall_means_df, "feature_no").selectExpr(
        "*", "mean - overall_mean AS `offset`"
    )
