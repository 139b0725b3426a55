"""Exact quantiles of columns too large for one task, and the outlier fences derived from them.

Spark's exact `percentile` collects every distinct value of a column in one task. This module instead
estimates a narrow interval around each quantile from a sample (Floyd and Rivest, 1975). A single scan
counts the values outside the intervals, and only the few inside are shuffled and ranked. The counts also
verify that each interval contains its quantile; if one does not, all values are ranked as a fallback.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytab.functions.expressions import array_of, finite_columns, number, quoted
from skytab.operators.moments import unpivot_features
from skytab.operators.ordering import with_running_totals
from skytab.operators.sampling import sample_rows
from skytab.operators.sketches import build_quantile_sketch, quantiles_from_sketch
from skytab.runtime import checkpointed, materialize_if_small, create_small_table

QUARTILES = (0.25, 0.5, 0.75)
FENCE_PROBABILITIES = (0.25, 0.75)
IQR_MULTIPLIER = 1.5

_SAMPLE_ROWS = (2_000, 100_000)
_WINDOW_DEVIATIONS = 5


class Quantiles(NamedTuple):
    """A column's finite value count and quantiles. Each quantile is None if there are no finite values."""

    n: int
    values: Sequence[float | None]


class Fences(NamedTuple):
    """Tukey's fences: values strictly outside these bounds are outliers."""

    lower: float | None
    upper: float | None

    @classmethod
    def around(cls, q1: float | None, q3: float | None) -> Fences:
        if q1 is None:
            return cls(None, None)
        return cls(q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1))

    def contain(self, value: str) -> str:
        return f"({value} >= {number(self.lower)} AND {value} <= {number(self.upper)})"


def _estimate_quantile_bounds(
    sample: pd.Series, probabilities: Sequence[float]
) -> list[float]:
    """Return a flat list of lower and upper bounds that bracket each true quantile with high confidence."""
    padded_values = np.concatenate([[-np.inf], np.sort(sample), [np.inf]])
    bounds = []
    for probability in probabilities:
        margin = _WINDOW_DEVIATIONS * (
            1 + math.sqrt(len(sample) * probability * (1 - probability))
        )
        indices = (
            math.floor(probability * len(sample) - margin),
            math.ceil(probability * len(sample) + margin) + 1,
        )
        bounds += padded_values.take(indices, mode="clip").tolist()
    return bounds


def _quantiles_from_ranks(
    df: DataFrame,
    group_columns: Sequence[str],
    probabilities: Sequence[float],
    rows_per_group: int,
) -> DataFrame:
    """Compute quantiles from `(group_columns..., zone, value)` rows. A quantile that falls on a masked value is null."""
    counts_df = df.groupBy(*group_columns, "zone", "value").agg(F.expr("count(*) AS n"))
    cumulative_df = with_running_totals(
        counts_df, group_columns, ["zone", "value"], ["n"], rows_per_group
    )
    quantile_exprs = []
    for probability in probabilities:
        rank = f"({number(probability)} * (total_n - 1))"
        lower, upper = (
            f"max(IF(running_n - n <= {round_fn}({rank}) AND {round_fn}({rank}) < running_n, value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        quantile_exprs.append(f"{lower} + ({upper} - {lower}) * max({rank} % 1)")
    return cumulative_df.groupBy(*group_columns).agg(
        F.expr("max(total_n) AS n"), F.expr(f"{array_of(quantile_exprs)} AS quantiles")
    )


def _estimate_group_bounds(
    values: DataFrame,
    keys: Sequence[str],
    sample: pd.DataFrame,
    probabilities: Sequence[float],
) -> DataFrame:
    """Return quantile bounds as `(keys..., edges)` rows. The capped sample keeps them small enough to broadcast."""
    grouped_sample = (
        sample.melt(keys[:-1], var_name="feature_no").dropna().groupby(keys)["value"]
    )
    rows = [
        (*key, _estimate_quantile_bounds(group_values, probabilities))
        for key, group_values in grouped_sample
    ]
    ddl = f"{values.drop('value').schema.toDDL()}, edges array<double>"
    return F.broadcast(create_small_table(values.sparkSession, rows, ddl))


def grouped_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    group_columns: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Return linearly interpolated quantiles of the finite values as `(group_columns..., feature_no, n, quantiles)`.

    Supports any number of groups. Pass the row count as `rows` to avoid an extra count job.
    """
    rows = df.count() if rows is None else rows
    sample_size = int(np.clip(2 * rows ** (2 / 3), *_SAMPLE_ROWS))
    sample = sample_rows(
        df.selectExpr(*map(quoted, group_columns), *finite_columns(columns)),
        rows,
        sample_size,
    )
    sample.columns = [*group_columns, *range(len(columns))]
    keys = [*group_columns, "feature_no"]
    values_df = unpivot_features(df, columns, group_columns).where("value IS NOT NULL")

    # `zone` indexes the bins between interval bounds. A value past equally many lower and upper bounds is
    # outside every interval and is masked with null. Groups absent from the sample keep all their values.
    lower_bounds_passed = " + ".join(
        f"int(value >= edges[{2 * i}])" for i in range(len(probabilities))
    )
    upper_bounds_passed = " + ".join(
        f"int(value > edges[{2 * i + 1}])" for i in range(len(probabilities))
    )
    binned_df = values_df.join(
        _estimate_group_bounds(values_df, keys, sample, probabilities), keys, "left"
    ).selectExpr(
        *map(quoted, keys),
        f"{lower_bounds_passed} + {upper_bounds_passed} AS zone",
        f"IF({lower_bounds_passed} = {upper_bounds_passed}, NULL, value) AS value",
    )
    estimated_candidates = rows * min(
        1.0, len(probabilities) * _WINDOW_DEVIATIONS / math.sqrt(sample_size)
    )
    quantiles_df = _quantiles_from_ranks(
        binned_df, keys, probabilities, math.ceil(estimated_candidates)
    )
    quantiles_df = materialize_if_small(quantiles_df) or checkpointed(quantiles_df)
    if not quantiles_df.where("exists(quantiles, quantile -> quantile IS NULL)").take(
        1
    ):
        return quantiles_df
    return _quantiles_from_ranks(
        values_df.selectExpr("*", "0 AS zone"), keys, probabilities, rows
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rows: int | None = None,
) -> dict[str, Quantiles]:
    """Compute exact quantiles of each column's finite values, sharing the scan across all columns."""
    quantile_rows = (
        grouped_quantiles(df, columns, probabilities, rows=rows).collect()
        if columns
        else []
    )
    quantiles_by_feature = {
        feature_no: Quantiles(n, values) for feature_no, n, values in quantile_rows
    }
    return {
        name: quantiles_by_feature.get(i, Quantiles(0, [None] * len(probabilities)))
        for i, name in enumerate(columns)
    }


def exact_medians(
    df: DataFrame, columns: Sequence[str], rows: int | None = None
) -> dict[str, float | None]:
    return {
        name: quantiles.values[0]
        for name, quantiles in exact_quantiles(df, columns, [0.5], rows).items()
    }


def exact_fences(df: DataFrame, columns: Sequence[str]) -> dict[str, Fences]:
    """Compute each column's Tukey fences from exact quartiles over the whole table."""
    return {
        name: Fences.around(*quantiles.values)
        for name, quantiles in exact_quantiles(df, columns, FENCE_PROBABILITIES).items()
    }


def approximate_fences(
    df: DataFrame, columns: Sequence[str], rank_error: float = 5e-4
) -> dict[str, Fences]:
    """Approximate `exact_fences` in a single pass using quantile sketches."""
    sketches_df = build_quantile_sketch(
        unpivot_features(df, columns).where("value IS NOT NULL"),
        ["feature_no"],
        rank_error,
    )
    quartiles = dict(
        sketches_df.groupBy("feature_no")
        .agg(quantiles_from_sketch(FENCE_PROBABILITIES))
        .collect()
    )
    return {
        name: Fences.around(*quartiles.get(i, (None, None)))
        for i, name in enumerate(columns)
    }
