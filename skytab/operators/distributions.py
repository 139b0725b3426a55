"""Value distributions, overall and per class: histograms, box plots, kernel density estimates and profiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytab.catalog import TARGET
from skytab.functions.expressions import (
    all_finite,
    is_finite,
    number,
    quoted,
    ratio_or_zero,
    text,
)
from skytab.functions.photometry import REDSHIFT_CATEGORIES, redshift_category
from skytab.operators.joins import join_lookup
from skytab.operators.moments import (
    SAMPLE_STD,
    feature_name_expr,
    grouped_moments,
    filter_labelled,
    unpivot_features,
)
from skytab.operators.quantiles import IQR_MULTIPLIER, QUARTILES, grouped_quantiles
from skytab.operators.scaling import Scaler
from skytab.runtime import checkpointed

# Binning at 1/64 of a bandwidth and truncating the kernel at ten bandwidths keeps the density error below 0.3%.
_CELLS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 10


def histogram(
    df: DataFrame,
    value_expr: str,
    bins: int,
    by: str | None = None,
    own_range: bool = False,
) -> DataFrame:
    """Count the finite values of `value_expr` in equal-width bins, including empty bins.

    With `by`, compute one histogram per class. Classes share bin edges unless `own_range` is set.
    The last bin includes its upper edge, and constant data gets a range of width 1.
    """
    group_cols = [quoted(by)] if by else []
    values_df = (
        (filter_labelled(df, by) if by else df)
        .selectExpr(*group_cols, f"double({value_expr}) AS x")
        .filter(is_finite("x"))
    )
    margin = "IF(min(x) = max(x), 0.5D, 0D)"
    bounds = [F.expr(f"min(x) - {margin} AS lo"), F.expr(f"max(x) + {margin} AS hi")]
    if by and own_range:
        with_bounds_df = join_lookup(
            values_df, values_df.groupBy(group_cols).agg(*bounds), [by], spread_by=["x"]
        )
    else:
        lo, hi = values_df.agg(*bounds).first()
        with_bounds_df = values_df.selectExpr(
            "*", f"{number(lo)} AS lo", f"{number(hi)} AS hi"
        )

    return (
        with_bounds_df.selectExpr(
            "*", f"int(least({bins - 1}, floor({bins} * (x - lo) / (hi - lo)))) AS bin"
        )
        .groupBy(*group_cols, "lo", "hi", "bin")
        .count()
        .groupBy(*group_cols, "lo", "hi")
        .agg(F.expr("map_from_entries(collect_list(struct(bin, count))) AS counts"))
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
        .selectExpr(
            *group_cols,
            "bin",
            f"lo + bin * (hi - lo) / {bins} AS bin_low",
            f"lo + (bin + 1) * (hi - lo) / {bins} AS bin_high",
            "coalesce(counts[bin], 0) AS n",
        )
    )


def log_histogram(
    df: DataFrame, column: str, bins: int, by: str | None = None
) -> DataFrame:
    """Return a histogram of the base-10 logarithm of a column's positive values."""
    return histogram(
        df.filter(f"{quoted(column)} > 0"), f"log10({quoted(column)})", bins, by
    )


def redshift_categories(df: DataFrame, column: str = "redshift") -> DataFrame:
    """Count all objects, and those with a positive redshift, in each redshift category."""
    redshift = quoted(column)
    category_exprs = (
        f"""struct({text(name)} AS category, {ordinal} AS ordinal, count_if(category = {text(name)}) AS n,
                   count_if(category = {text(name)} AND positive) AS n_positive)"""
        for ordinal, name in enumerate(REDSHIFT_CATEGORIES)
    )
    return (
        df.filter(is_finite(redshift))
        .selectExpr(
            f"{redshift_category(redshift)} AS category", f"{redshift} > 0 AS positive"
        )
        .selectExpr(f"array({', '.join(category_exprs)}) AS categories")
        .selectExpr("inline(categories)")
    )


def _unpivot_by_class(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    return unpivot_features(filter_labelled(df, target), columns, [target]).filter(
        "value IS NOT NULL"
    )


def box_statistics(
    df: DataFrame, columns: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each feature and class."""
    group_cols = ["feature_no", target]
    quartiles = grouped_quantiles(
        filter_labelled(df, target), columns, QUARTILES, [target]
    )
    box_stats = quartiles.selectExpr(
        *map(quoted, group_cols),
        "n",
        "quantiles[0] AS q1",
        "quantiles[1] AS median",
        "quantiles[2] AS q3",
    )

    above_lower = f"value >= q1 - {number(IQR_MULTIPLIER)} * (q3 - q1)"
    below_upper = f"value <= q3 + {number(IQR_MULTIPLIER)} * (q3 - q1)"
    return (
        join_lookup(
            _unpivot_by_class(df, columns, target),
            box_stats,
            group_cols,
            spread_by=["value"],
        )
        .groupBy(box_stats.columns)
        .agg(
            F.expr(f"least(min(IF({above_lower}, value, NULL)), q1) AS whisker_low"),
            F.expr(
                f"greatest(max(IF({below_upper}, value, NULL)), q3) AS whisker_high"
            ),
            F.expr(f"count_if(NOT ({above_lower} AND {below_upper})) AS outliers"),
        )
        .selectExpr(feature_name_expr(columns), "* EXCEPT (feature_no)")
    )


def kernel_densities(
    df: DataFrame, columns: Sequence[str], target: str = TARGET, num_points: int = 100
) -> DataFrame:
    """Compute a Gaussian kernel density estimate (Scott's rule) for each feature and class whose values vary.

    Values are first aggregated into narrow bins, so the kernel is evaluated per bin, not per row.
    """
    group_cols = ["feature_no", target]
    kde_params = checkpointed(
        grouped_moments(filter_labelled(df, target), columns, [target])
        .filter("low < high AND squares > 0")
        .selectExpr("*", f"{SAMPLE_STD} * pow(n, -0.2D) AS bandwidth")
        .selectExpr(
            *map(quoted, group_cols),
            "n",
            "bandwidth",
            "low - 2 * bandwidth AS origin",
            f"(high - low + 4 * bandwidth) / {num_points - 1} AS step",
        )
    )
    grid_pos = "(center - origin) / step"
    radius = f"{_KERNEL_RADIUS} * bandwidth / step"
    first = f"greatest(0, floor({grid_pos} - {radius}))"
    last = f"least({num_points - 1}, ceil({grid_pos} + {radius}))"
    kernel_sums = (
        join_lookup(
            _unpivot_by_class(df, columns, target),
            kde_params,
            group_cols,
            spread_by=["value"],
        )
        .groupBy(
            *kde_params.columns,
            F.expr(f"floor({_CELLS_PER_BANDWIDTH} * (value - origin) / bandwidth)"),
        )
        .agg(F.expr("count(*) AS weight"), F.expr("avg(value) AS center"))
        .selectExpr("*", f"explode(sequence(int({first}), int({last}))) AS point")
        .groupBy(*group_cols, "point")
        .agg(
            F.expr(
                "sum(weight * exp(-0.5D * pow((origin + point * step - center) / bandwidth, 2))) AS mass"
            )
        )
    )
    return (
        kde_params.selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS point")
        .join(kernel_sums, [*group_cols, "point"], "left")
        .selectExpr(
            feature_name_expr(columns),
            quoted(target),
            "point",
            "n",
            "bandwidth",
            "origin + point * step AS x",
            f"coalesce(mass, 0D) / (n * bandwidth * {number(math.sqrt(2 * math.pi))}) AS density",
        )
    )


def class_profiles(
    df: DataFrame,
    columns: Sequence[str],
    target: str = TARGET,
    within_class: bool = False,
) -> DataFrame:
    """Compute the per-class mean and population standard deviation of standardised features over complete rows.

    Features are standardised over all classes together. With `within_class`, each class is
    standardised separately, which only shows which features are constant within a class.
    """
    complete_df = filter_labelled(df, target).filter(all_finite(columns))
    if within_class:
        profile_exprs = ["0D AS mean", "double(low < high) AS std"]
    else:
        complete_df = Scaler.standard(complete_df, columns).transform(complete_df)
        profile_exprs = ["mean", "sqrt(squares / n) AS std"]
    moments = grouped_moments(complete_df, columns, [target])
    return moments.selectExpr(
        quoted(target), feature_name_expr(columns), "n", *profile_exprs
    )


def class_variation(
    df: DataFrame, columns: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Compute the coefficient of variation (sample standard deviation / mean) for each feature and class."""
    return grouped_moments(filter_labelled(df, target), columns, [target]).selectExpr(
        quoted(target),
        feature_name_expr(columns),
        "n",
        "mean",
        f"{SAMPLE_STD} AS std",
        f"{ratio_or_zero(SAMPLE_STD, 'mean')} AS variation",
    )


def feature_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and mean of each column's finite values."""
    return grouped_moments(df, columns).selectExpr(
        feature_name_expr(columns), "n", "mean"
    )
