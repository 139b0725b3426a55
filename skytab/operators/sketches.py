"""Single-pass quantile sketches that avoid a single-task merge bottleneck.

Spark merges a group's partial sketches in a single task, and a large scan can produce a million of them. Here
input partitions are assigned to buckets, called lanes. Each lane merges its own sketches and emits evenly spaced
quantiles, weighted by its row count. This bounds the input to the final aggregation regardless of the task count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytab.functions.expressions import double_array_literal

_LANES = 256
_NEIGHBORS_IN_A_LANE = 64


def build_quantile_sketch(
    df: DataFrame, group_cols: Sequence[str], rank_error: float, **partial_aggs: Column
) -> DataFrame:
    """Build a compact sketch `(group_cols..., value, weight)` that approximates `value` ranks within `rank_error`.

    Values must not be null. Quantile spacing uses half the error budget and `percentile_approx` uses a quarter.
    `partial_aggs` are computed in the same pass: each is emitted once per group and lane, and is null in other rows.
    """
    num_quantiles = math.ceil(1 / rank_error)
    probabilities = F.expr(
        double_array_literal((i + 0.5) / num_quantiles for i in range(num_quantiles))
    )
    lane_id = F.expr(f"(spark_partition_id() DIV {_NEIGHBORS_IN_A_LANE}) % {_LANES}")
    first_row_aggs = (
        F.when(F.col("step") == 0, F.col(name)).alias(name) for name in partial_aggs
    )
    return (
        df.withColumn("_lane", lane_id)
        .groupBy(*group_cols, "_lane")
        .agg(
            F.count("*").alias("weight"),
            F.percentile_approx("value", probabilities, 4 * num_quantiles).alias(
                "quantiles"
            ),
            *(agg_expr.alias(name) for name, agg_expr in partial_aggs.items()),
        )
        .select(
            *group_cols,
            "weight",
            *partial_aggs,
            F.posexplode("quantiles").alias("step", "value"),
        )
        .select(*group_cols, "value", "weight", *first_row_aggs)
    )


def quantiles_from_sketch(probabilities: Sequence[float]) -> Column:
    """Return an aggregate expression that computes the given quantiles from `build_quantile_sketch` output."""
    return F.expr(f"percentile(value, {double_array_literal(probabilities)}, weight)")
