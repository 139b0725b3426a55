"""Row numbers and running totals within groups of any size.

A window partitioned by group sorts each group in one task, which causes skew: one class or model can
be a third of the table. Instead, each group is split into ordered slices. Windows run within a slice,
and the totals of preceding slices are joined from an offset table with one row per group and slice.

Group columns must not be null, and the sort order must not leave ties between distinct rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytab.functions.expressions import quoted, seeded_hash
from skytab.runtime import checkpointed, materialize_if_small, get_shuffle_partitions

SortOrder = Sequence[Column | str]
Materializer = Callable[[DataFrame], DataFrame]

UNSLICED_GROUP_ROWS = 500_000

_SLICE_COLUMN = "_slice"
_RANDOM_SLICES_PER_PARTITION = 8


def _slice_by_range(
    df: DataFrame,
    group_columns: Sequence[str],
    order: SortOrder,
    store: Materializer = checkpointed,
) -> DataFrame:
    # Range bounds are resampled on every evaluation, so materialize the rows to keep the slices stable.
    return store(
        df.repartitionByRange(*group_columns, *order).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )


def _add_running_totals(
    df: DataFrame,
    group_columns: Sequence[str],
    slice_column: str,
    order: SortOrder,
    weights: Sequence[str],
) -> DataFrame:
    keys = [*group_columns, slice_column]
    group_window = Window.partitionBy(*group_columns)
    preceding_slices_window = group_window.orderBy(slice_column).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    offsets_df = (
        df.groupBy(keys)
        .agg(*(F.sum(weight).alias(weight) for weight in weights))
        .select(
            *keys,
            *(
                F.sum(weight).over(preceding_slices_window).alias(f"_before_{weight}")
                for weight in weights
            ),
            *(
                F.sum(weight).over(group_window).alias(f"total_{weight}")
                for weight in weights
            ),
        )
    )
    return (
        df.select(
            "*",
            *(
                F.sum(weight).over(running_window).alias(f"_within_{weight}")
                for weight in weights
            ),
        )
        .join(offsets_df, keys)
        .selectExpr(
            *map(quoted, df.columns),
            *(
                f"coalesce(_before_{weight}, 0) + _within_{weight} AS running_{weight}"
                for weight in weights
            ),
            *(f"total_{weight}" for weight in weights),
        )
    )


def with_running_totals(
    df: DataFrame,
    group_columns: Sequence[str],
    order: SortOrder,
    weights: Sequence[str],
    rows_per_group: int | None = None,
    store: Materializer = checkpointed,
) -> DataFrame:
    """Add `running_<weight>`, the cumulative sum including the current row, and the group's `total_<weight>`.

    Slicing is skipped if `rows_per_group` is known and small enough. Otherwise `store` materializes the sliced rows.
    """
    if rows_per_group is None or rows_per_group > UNSLICED_GROUP_ROWS:
        return _add_running_totals(
            _slice_by_range(df, group_columns, order, store),
            group_columns,
            _SLICE_COLUMN,
            order,
            weights,
        ).drop(_SLICE_COLUMN)
    window = Window.partitionBy(*group_columns).orderBy(*order)
    frame_ends = {"running": Window.currentRow, "total": Window.unboundedFollowing}
    return df.withColumns(
        {
            f"{prefix}_{weight}": F.sum(weight).over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )
            for prefix, end in frame_ends.items()
            for weight in weights
        }
    )


def with_row_number_by_slice(
    df: DataFrame, group_columns: Sequence[str], slice_column: str, order: SortOrder
) -> DataFrame:
    """Like `with_row_number`, for rows already assigned to ordered slices of bounded size."""
    cumulative_df = _add_running_totals(
        df.selectExpr("*", "1 AS _row"), group_columns, slice_column, order, ["_row"]
    )
    return cumulative_df.selectExpr(
        *map(quoted, df.columns),
        "running__row - 1 AS place",
        "total__row AS group_size",
    )


def with_row_number(
    df: DataFrame, group_columns: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add `place`, the 0-based row number within each group, and `group_size`."""
    return with_row_number_by_slice(
        _slice_by_range(df, group_columns, order), group_columns, _SLICE_COLUMN, order
    ).drop(_SLICE_COLUMN)


def with_random_row_number(
    df: DataFrame, group_columns: Sequence[str], key: Sequence[str], seed: int
) -> DataFrame:
    """Like `with_row_number`, in a pseudorandom order that depends only on the seed and the key.

    Hashing distributes rows evenly across slices, so this needs neither range bounds nor a checkpoint.
    """
    num_slices = _RANDOM_SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    hash_expr = seeded_hash(seed, *map(quoted, key))
    leading_bits = f"shiftright({hash_expr}, {64 - num_slices.bit_length()})"
    sliced_df = df.selectExpr(
        "*", f"{hash_expr} AS _draw", f"{leading_bits} AS {_SLICE_COLUMN}"
    )
    return with_row_number_by_slice(
        sliced_df, group_columns, _SLICE_COLUMN, ["_draw", *key]
    ).drop("_draw", _SLICE_COLUMN)


def with_global_row_number(
    df: DataFrame, order: SortOrder, name: str = "position", start: int = 1
) -> DataFrame:
    """Add a global row number. Optimized for small tables, such as a class list, but also handles large ones."""
    small_df = materialize_if_small(df)
    source_df = (df if small_df is None else small_df).selectExpr("*", "0 AS _all")
    if small_df is None:
        numbered_df = with_row_number(source_df, ["_all"], order)
    else:
        sorted_df = source_df.coalesce(1).sortWithinPartitions(*order)
        numbered_df = sorted_df.selectExpr(
            "*", "monotonically_increasing_id() AS place"
        )
    return numbered_df.selectExpr(
        *map(quoted, df.columns), f"place + {start} AS {quoted(name)}"
    )
