"""Exact Spearman and Kendall correlations, without a global sort or a self-join.

Each column is range-partitioned into ordered buckets of bounded size, called stripes. Every split
point gets its own odd-numbered stripe, which isolates skewed values: their rows are all tied and
need no sorting. Ordering within a stripe is computed in one task; ordering between stripes is derived
from counts. Each pair of columns uses the rows where both are finite.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytab.functions.concordance import concordance
from skytab.functions.expressions import array_of, finite_or_null, quoted
from skytab.operators.correlation import Correlations
from skytab.operators.joins import salted_join, join_lookup
from skytab.operators.ordering import with_running_totals
from skytab.operators.sampling import equal_frequency_edges, sample_rows
from skytab.runtime import checkpointed, ship_library, ensure_parallelism, task_count

# Smaller stripes balance tasks better, but Kendall's contingency table grows quadratically with the stripe count.
SPEARMAN_STRIPE_ROWS = 100_000
KENDALL_STRIPE_ROWS = 500_000

_MIN_STRIPE_ROWS = 5_000
_MOST_SAMPLED_RANGES = 100_000
_SAMPLES_PER_RANGE = 20
_PAIR_COUNTS_SCHEMA = "a int, b int, balance double, untied double"


def _assign_stripes_by_sample(
    values_df: DataFrame, rows: int, num_ranges: int
) -> DataFrame:
    sample = sample_rows(values_df, rows, max(1_000, _SAMPLES_PER_RANGE * num_ranges))
    col_indices = range(len(values_df.columns))

    def compute_splits(column: str) -> list[float]:
        edges = [-math.inf]
        for point in equal_frequency_edges(
            sample[column].to_numpy(), num_ranges
        ).tolist():
            if point > edges[-1] and math.nextafter(point, math.inf) < math.inf:
                edges += [point, math.nextafter(point, math.inf)]
        return [*edges, math.inf]

    bucketizer = Bucketizer(
        splitsArray=[compute_splits(column) for column in values_df.columns],
        inputCols=values_df.columns,
        outputCols=[f"stripe{a}" for a in col_indices],
    )
    striped_df = bucketizer.transform(ensure_parallelism(values_df))
    return striped_df.selectExpr(
        *values_df.columns, *(f"int(stripe{a}) AS stripe{a}" for a in col_indices)
    )


def _assign_stripes_by_rank(values_df: DataFrame, stripe_rows: int) -> DataFrame:
    """Assign stripes by rank when there are too many split points to fit in a task.

    A value whose running count reaches a stripe boundary becomes a split point.
    """
    indexed_df = checkpointed(
        values_df.withColumn("row_id", F.monotonically_increasing_id())
    )
    long_df = indexed_df.selectExpr(
        "row_id", f"posexplode({array_of(values_df.columns)}) AS (a, value)"
    ).dropna()
    counts_df = with_running_totals(
        long_df.groupBy("a", "value").agg(F.count("*").alias("n")),
        ["a"],
        ["value"],
        ["n"],
    )
    start_bucket = f"(running_n - n) DIV {stripe_rows}"
    end_bucket = f"running_n DIV {stripe_rows}"
    stripes_df = counts_df.selectExpr(
        "a",
        "value",
        f"int(2 * ({start_bucket})) + int({end_bucket} > {start_bucket}) AS stripe",
    )
    pivot_exprs = (
        F.expr(f"max(IF(a = {a}, {name}, NULL)) AS {name}{a}")
        for name in ("value", "stripe")
        for a in range(len(values_df.columns))
    )
    joined_df = salted_join(long_df, stripes_df, ["a", "value"], spread_by=["row_id"])
    return joined_df.groupBy("row_id").agg(*pivot_exprs).drop("row_id")


def _assign_stripes(
    df: DataFrame, columns: Sequence[str], stripe_rows: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame with `value<i>` and `stripe<i>` for each column, and the number of ranges per column."""
    # Adding zero normalizes -0.0 to 0.0.
    values_df = df.selectExpr(
        *(
            f"{finite_or_null(quoted(name))} + 0D AS value{a}"
            for a, name in enumerate(columns)
        )
    )
    row_count = df.count()
    num_ranges = max(
        2, task_count(df.sparkSession, row_count, _MIN_STRIPE_ROWS, stripe_rows)
    )
    if num_ranges <= _MOST_SAMPLED_RANGES:
        return _assign_stripes_by_sample(values_df, row_count, num_ranges), num_ranges
    return _assign_stripes_by_rank(values_df, stripe_rows), num_ranges


def _pairs_to_matrices(pairs_df: DataFrame, size: int) -> np.ndarray:
    """Collect each value column into a matrix indexed by the first two columns, `a` and `b`."""
    matrices = np.zeros((len(pairs_df.columns) - 2, size, size))
    for a, b, *entries in pairs_df.collect():
        matrices[:, a, b] = [entry or 0 for entry in entries]
    return matrices


def _centered_ranks(rows: DataFrame, size: int, num_ranges: int) -> DataFrame:
    """Return `(row_id, a, rank<b>...)`: the mean-centered midrank of column `a` among rows where `b` is not null."""
    col_indices = range(size)
    cells_expr = array_of(
        f"struct({a} AS a, stripe{a} AS stripe, value{a} AS value)" for a in col_indices
    )
    non_null_mask = " + ".join(
        f"IF(value{b} IS NULL, 0L, {1 << b}L)" for b in col_indices
    )
    has_value = [f"getbit(presence, {b})" for b in col_indices]
    flagged_df = rows.selectExpr("*", f"{non_null_mask} AS presence")
    long_df = flagged_df.selectExpr(
        "row_id", "presence", f"inline({cells_expr})"
    ).dropna()

    offset_exprs = (
        f"sum(n{b}) OVER (PARTITION BY a ORDER BY stripe) - n{b} - sum(n{b}) OVER (PARTITION BY a) / 2 AS base{b}"
        for b in col_indices
    )
    counts_df = long_df.groupBy("a", "stripe").agg(
        *(F.expr(f"sum({has_value[b]}) AS n{b}") for b in col_indices)
    )
    offsets_df = counts_df.selectExpr("*", *offset_exprs)

    # All rows in a single-value stripe share the same midrank, so they can be salted across tasks.
    window_spec = "PARTITION BY a, stripe, salt ORDER BY value RANGE"
    local_rank_exprs = (
        f"sum({has_value[b]}) OVER ({window_spec} UNBOUNDED PRECEDING) - sum({has_value[b]}) OVER ({window_spec} CURRENT ROW) / 2 AS within{b}"
        for b in col_indices
    )
    rank_exprs = (
        f"base{b} + IF(stripe % 2 = 1, n{b} / 2, within{b}) AS rank{b}"
        for b in col_indices
    )
    salted_df = long_df.selectExpr(
        "*", f"IF(stripe % 2 = 1, pmod(hash(row_id), {num_ranges}), 0) AS salt"
    )
    joined_df = join_lookup(
        salted_df.selectExpr("*", *local_rank_exprs),
        offsets_df,
        ["a", "stripe"],
        spread_by=["row_id"],
    )
    return joined_df.selectExpr("row_id", "a", *rank_exprs)


def spearman(
    df: DataFrame, columns: Sequence[str], stripe_rows: int = SPEARMAN_STRIPE_ROWS
) -> Correlations:
    """Compute Spearman correlations for up to 63 columns, using average ranks for ties."""
    striped_df, num_ranges = _assign_stripes(df, columns, stripe_rows)
    indexed_df = checkpointed(
        striped_df.withColumn("row_id", F.monotonically_increasing_id())
    )
    pair_exprs = (
        f"struct({a} AS a, {b} AS b, max(IF(a = {a}, rank{b}, NULL)) AS x, max(IF(a = {b}, rank{a}, NULL)) AS y)"
        for a, b in combinations_with_replacement(range(len(columns)), 2)
    )
    sums_df = (
        _centered_ranks(indexed_df, len(columns), num_ranges)
        .repartition("row_id")
        .groupBy("row_id")
        .agg(F.expr(f"{array_of(pair_exprs)} AS pairs"))
        .selectExpr("inline(pairs)")
        .dropna()
        .groupBy("a", "b")
        .agg(*map(F.expr, ["count(*)", "sum(x * x)", "sum(y * y)", "sum(x * y)"]))
    )
    n, x_squares, y_squares, products = _pairs_to_matrices(sums_df, len(columns))
    squares = np.maximum(x_squares, y_squares.T)
    return Correlations.from_sums(
        df.sparkSession, columns, np.maximum(n, n.T), squares, products
    )


def _count_within_stripes(rows: DataFrame, size: int, num_ranges: int) -> DataFrame:
    """For each `(a, b)`, compute concordance counts over the row pairs that share a stripe of column `a`."""
    col_indices = range(size)

    def count_pairs(key: tuple, stripe: pa.Table) -> pa.Table:
        a = key[0].as_py()
        a_values = stripe[f"axis{a}"].to_numpy()
        counts = []
        for b in col_indices:
            b_values = stripe[f"axis{b}"].to_numpy()
            valid_mask = ~np.isnan(b_values)
            counts.append(
                concordance(
                    a_values[valid_mask],
                    b_values[valid_mask],
                    np.ones(valid_mask.sum()),
                )
            )
        net_concordant, untied = zip(*counts)
        b_indices = np.arange(size, dtype=np.int32)
        return pa.table(
            {
                "a": np.full_like(b_indices, a),
                "b": b_indices,
                "balance": net_concordant,
                "untied": untied,
            }
        )

    # Pairs that share a stripe in both columns count toward the lower-indexed column; the other treats them as ties.
    axis_exprs = (f"IF(a <= {b}, value{b}, stripe{b}) AS axis{b}" for b in col_indices)
    return (
        rows.selectExpr(
            "*",
            f"posexplode({array_of(f'stripe{a}' for a in col_indices)}) AS (a, stripe)",
        )
        .filter("stripe % 2 = 0")
        .selectExpr("a", "stripe", *axis_exprs)
        .repartition(2 * num_ranges, "a", "stripe")
        .groupBy("a", "stripe")
        .applyInArrow(count_pairs, _PAIR_COUNTS_SCHEMA)
    )


def _count_between_stripes(
    cells_df: DataFrame, grid_size: int, stripe_rows: int
) -> list[DataFrame]:
    """Compute concordance counts for row pairs in different stripes, from grid cells `(a, b, x, y, weight)`.

    This applies the same algorithm at a coarser resolution. The grid is repeatedly partitioned into
    bands that fit in a task and then coarsened, until one band remains.
    """

    def count_pairs(band: pa.Table) -> pa.Table:
        net_concordant, untied = concordance(
            *(band[name].to_numpy() for name in ("x", "y", "weight"))
        )
        return pa.table(
            {
                "a": band["a"][:1],
                "b": band["b"][:1],
                "balance": [net_concordant],
                "untied": [untied],
            }
        )

    level_counts = []
    while grid_size > 1:
        band_width = max(2, stripe_rows // grid_size)
        bands_df = cells_df.selectExpr(
            "a",
            "b",
            f"x DIV {band_width} AS band",
            "x",
            f"IF(a <= b, y, y DIV {band_width}) AS y",
            "weight",
        )
        level_counts.append(
            bands_df.groupBy("a", "b", "band").applyInArrow(
                count_pairs, _PAIR_COUNTS_SCHEMA
            )
        )
        coarsened_df = cells_df.selectExpr(
            "a", "b", f"x DIV {band_width} AS x", f"y DIV {band_width} AS y", "weight"
        )
        cells_df = coarsened_df.groupBy("a", "b", "x", "y").agg(
            F.sum("weight").alias("weight")
        )
        grid_size = math.ceil(grid_size / band_width)
    return level_counts


def kendall(
    df: DataFrame, columns: Sequence[str], stripe_rows: int = KENDALL_STRIPE_ROWS
) -> Correlations:
    """Compute Kendall's tau-b in O(n log n) time."""
    ship_library(df.sparkSession)
    num_cols = len(columns)
    striped_df, num_ranges = _assign_stripes(df, columns, stripe_rows)
    checkpointed_df = checkpointed(striped_df)
    pairs_expr = array_of(
        f"struct({a} AS a, {b} AS b, stripe{a} AS x, stripe{b} AS y)"
        for a, b in combinations_with_replacement(range(num_cols), 2)
    )
    upper_triangle_df = (
        checkpointed_df.selectExpr(f"inline({pairs_expr})")
        .dropna()
        .groupBy("a", "b", "x", "y")
        .count()
    )
    symmetric_expr = "array_distinct(array(struct(a, b, x, y), struct(b AS a, a AS b, y AS x, x AS y)))"
    cells_df = checkpointed(
        upper_triangle_df.selectExpr(
            f"inline({symmetric_expr})", "double(count) AS weight"
        )
    )

    partial_counts = [
        _count_within_stripes(checkpointed_df, num_cols, num_ranges),
        *_count_between_stripes(cells_df, 2 * num_ranges, stripe_rows),
    ]
    counts_df = (
        reduce(DataFrame.union, partial_counts)
        .groupBy("a", "b")
        .sum("balance", "untied")
    )
    net_concordant, untied = _pairs_to_matrices(counts_df, num_cols)
    (n,) = _pairs_to_matrices(cells_df.groupBy("a", "b").sum("weight"), num_cols)
    return Correlations.from_sums(
        df.sparkSession, columns, n, untied, net_concordant + net_concordant.T
    )
