"""Data profiling: table shape, missing values, class distribution and summary statistics.

Null, NaN and infinite values count as missing. Rows are not deduplicated.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytab.catalog import TARGET
from skytab.functions.columns import is_missing
from skytab.functions.expressions import array_of, finite_or_null, quoted
from skytab.functions.labels import display_name
from skytab.operators.moments import column_moments, filter_labelled, unpivot_features
from skytab.operators.ordering import with_global_row_number
from skytab.operators.quantiles import (
    FENCE_PROBABILITIES,
    QUARTILES,
    Fences,
    exact_quantiles,
)
from skytab.operators.sketches import build_quantile_sketch, quantiles_from_sketch
from skytab.runtime import create_small_table, run_concurrently

HIGH_SEVERITY_PERCENT = 5


class MissingCounts(NamedTuple):
    rows: int
    complete_rows: int
    missing: dict[str, int]


def count_missing(df: DataFrame) -> MissingCounts:
    """Count total rows, complete rows, and missing values per column."""
    flags = [f"_{i}" for i in range(len(df.columns))]
    row_count, incomplete_count, missing_counts = (
        df.selectExpr(
            *(f"{is_missing(field)} AS {flag}" for field, flag in zip(df.schema, flags))
        )
        .selectExpr(
            "count(*) AS rows",
            f"count_if(array_contains({array_of(flags)}, true)) AS incomplete",
            f"{array_of(f'count_if({flag})' for flag in flags)} AS missing",
        )
        .first()
    )
    return MissingCounts(
        row_count, row_count - incomplete_count, dict(zip(df.columns, missing_counts))
    )


def classify_severity(missing_count: str, row_count: str) -> str:
    """Return a SQL expression that classifies a missing value count as `high`, `low` or `none`."""
    return f"""CASE WHEN 100 * {missing_count} > {HIGH_SEVERITY_PERCENT} * {row_count} THEN 'high'
                    WHEN {missing_count} > 0 THEN 'low' ELSE 'none' END"""


def missing_values(df: DataFrame) -> DataFrame:
    """Return each column's missing count, percentage and severity. Position 1 has the most missing values."""
    missing_stats = count_missing(df)
    sorted_counts = sorted(missing_stats.missing.items(), key=lambda entry: -entry[1])
    rows = [
        (name, count, missing_stats.rows, position)
        for position, (name, count) in enumerate(sorted_counts, 1)
    ]
    counts_df = create_small_table(
        df.sparkSession,
        rows,
        "column_name string, missing_count bigint, n bigint, position int",
    )
    return counts_df.selectExpr(
        "column_name",
        "missing_count",
        "try_divide(100D * missing_count, n) AS missing_pct",
        f"{classify_severity('missing_count', 'n')} AS severity",
        "position",
    )


def class_proportions(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Return the class distribution as `(target, n, share)` rows, ignoring null labels."""
    counts_df = filter_labelled(df, target).groupBy(target).agg(F.expr("count(*) AS n"))
    return counts_df.withColumn(
        "share", F.col("n") / counts_df.agg(F.sum("n")).scalar()
    )


def class_table(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Return each class with its display name, class code, count, proportion and rank by frequency."""
    encoded_df = with_global_row_number(
        class_proportions(df, target), [target], "code", start=0
    )
    return with_global_row_number(encoded_df, [F.desc("n"), "code"]).selectExpr(
        quoted(target),
        f"{display_name(f'string({quoted(target)})')} AS display_name",
        "int(code) AS code",
        "n",
        "share",
        "int(position) AS position",
    )


def summarize_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's missing count, mean, sample standard deviation, range and exact distinct count."""
    distinct_counts_df = (
        unpivot_features(df, columns)
        .groupBy("feature_no")
        .agg(F.count_distinct("value"))
    )
    jobs = (
        lambda: dict(distinct_counts_df.collect()),
        lambda: column_moments(df, columns),
    )
    distinct_counts, moments = run_concurrently(df.sparkSession, *jobs)
    rows = []
    for i, (name, stats) in enumerate(moments.items()):
        missing_count = stats.rows - stats.n
        missing_pct = 100 * missing_count / stats.rows if stats.rows else None
        summary = (stats.mean, stats.sample_std, stats.low, stats.high)
        rows.append(
            (
                name,
                stats.rows,
                missing_count,
                missing_pct,
                *summary,
                distinct_counts.get(i, 0),
            )
        )
    return create_small_table(
        df.sparkSession,
        rows,
        "feature string, n bigint, missing_count bigint, missing_pct double, mean double, std double, "
        "min_value double, max_value double, distinct_count bigint",
    )


def sketch_features(
    df: DataFrame, columns: Sequence[str], rank_error: float = 5e-4
) -> DataFrame:
    """Profile columns in one pass: exact count, mean and range; approximate quartiles and distinct counts (+/-1%)."""
    partial_sketches_df = build_quantile_sketch(
        unpivot_features(df, columns).filter("value IS NOT NULL"),
        ["feature_no"],
        rank_error,
        n=F.count("*"),
        total=F.sum("value"),
        low=F.min("value"),
        high=F.max("value"),
        seen=F.hll_sketch_agg(F.xxhash64("value"), 14),
    )
    stats_df = partial_sketches_df.groupBy("feature_no").agg(
        F.expr("struct(sum(n), sum(total) / sum(n), min(low)) AS head"),
        quantiles_from_sketch(QUARTILES).alias("quartiles"),
        F.expr("struct(max(high), hll_sketch_estimate(hll_union_agg(seen))) AS tail"),
    )
    stats_by_feature = {
        row.feature_no: (*row.head, *row.quartiles, *row.tail)
        for row in stats_df.collect()
    }
    empty_stats = (0, None, None, None, None, None, None, 0)
    return create_small_table(
        df.sparkSession,
        [
            (name, *stats_by_feature.get(i, empty_stats))
            for i, name in enumerate(columns)
        ],
        "feature string, n bigint, mean double, min_value double, q25 double, q50 double, q75 double, "
        "max_value double, distinct_estimate bigint",
    )


def count_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact quartiles, Tukey fences and outlier count."""
    quartiles = exact_quantiles(df, columns, FENCE_PROBABILITIES)
    fences = {
        name: Fences.around(*quantiles.values) for name, quantiles in quartiles.items()
    }
    count_exprs = (
        f"count_if(NOT {fences[name].contain(finite_or_null(quoted(name)))})"
        for name in columns
    )
    counts = df.selectExpr(f"{array_of(count_exprs)} AS counts").first().counts
    return create_small_table(
        df.sparkSession,
        [
            (name, quartiles[name].n, *quartiles[name].values, *fences[name], count)
            for name, count in zip(columns, counts)
        ],
        "feature string, n bigint, q1 double, q3 double, lower_fence double, upper_fence double, "
        "outliers bigint",
    )


def profile_table(
    df: DataFrame,
    numeric_columns: Sequence[str],
    target: str = TARGET,
    row_key: Sequence[str] | None = None,
) -> DataFrame:
    """Return the full table profile as `(section, item, statistic, value)` rows.

    Pass `row_key` if rows that share it are known to be duplicates; only the key is then shuffled to count them.
    """
    jobs = (
        lambda: count_missing(df),
        lambda: (df.select(*row_key) if row_key else df).distinct().count(),
        lambda: column_moments(df, numeric_columns),
        lambda: exact_quantiles(df, numeric_columns, QUARTILES),
    )
    missing_stats, distinct_count, moments, quartiles = run_concurrently(
        df.sparkSession, *jobs
    )

    shape = {
        "rows": missing_stats.rows,
        "columns": len(df.columns),
        "complete_rows": missing_stats.complete_rows,
        "duplicate_rows": missing_stats.rows - distinct_count,
    }
    rows = [("table", "all", statistic, value) for statistic, value in shape.items()]
    rows += [
        ("type", dtype, "columns", count)
        for dtype, count in Counter(dict(df.dtypes).values()).items()
    ]
    rows += [
        ("missing", name, "count", count)
        for name, count in missing_stats.missing.items()
        if count
    ]
    for name, stats in moments.items():
        statistic_names = ("count", "mean", "std", "min", "q25", "q50", "q75", "max")
        values = (
            stats.n,
            stats.mean,
            stats.sample_std,
            stats.low,
            *quartiles[name].values,
            stats.high,
        )
        rows += [
            ("describe", name, statistic, value)
            for statistic, value in zip(statistic_names, values)
        ]

    profile_df = create_small_table(
        df.sparkSession,
        rows,
        "section string, item string, statistic string, value double",
    )
    if target not in df.columns:
        return profile_df
    class_stats_df = class_proportions(df, target).selectExpr(
        "'class'",
        f"string({quoted(target)})",
        "stack(2, 'count', double(n), 'share', share)",
    )
    return profile_df.union(class_stats_df)


def preview(df: DataFrame, order: Sequence[str], limit: int = 50) -> DataFrame:
    """Return the first `limit` rows in the given order. Each task keeps only its local top N."""
    return df.orderBy(*order).limit(limit)
