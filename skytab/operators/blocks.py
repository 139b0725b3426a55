"""Convert DataFrame rows to NumPy blocks for linear algebra and iterative algorithms.

This is the only place where the library drops from DataFrames to RDDs. An iterative fit would otherwise
plan a query and convert every row to Arrow again on each pass. Blocks are converted once and
cached, and each pass returns only fixed-size summaries, which are combined by tree reduction.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, reduce
from operator import itemgetter
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytab.functions.expressions import quoted
from skytab.runtime import (
    checkpointed,
    round_up_to_full_waves,
    ship_library,
    task_count,
)

Value = TypeVar("Value")

_MERGE_FAN_IN = 8
_MAX_VALUES_AT_DOUBLE_FAN_IN = 1_000_000
_MAX_COLLECTED_VALUES = 50_000
_LEAST_ROWS_PER_TASK = 4_000
_MOST_VALUES_PER_TASK = 16_000_000


def map_batches(
    df: DataFrame, convert: Callable[[pa.RecordBatch], Value]
) -> RDD[Value]:
    """Apply `convert` to each Arrow batch of `df` and return an RDD of the results."""
    ship_library(df.sparkSession)

    def convert_and_pickle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"packed": [pickle.dumps(convert(batch))]})

    return df.mapInArrow(convert_and_pickle, "packed binary").rdd.map(
        lambda row: pickle.loads(row.packed)
    )


def to_column_blocks(
    df: DataFrame, columns: Sequence[str], convert: Callable = np.asarray
) -> RDD:
    """Build a matrix from each batch, with one row per column and nulls as NaN, and apply `convert` to it."""
    numeric_df = df.selectExpr(
        *(f"double({quoted(name)}) AS _{i}" for i, name in enumerate(columns))
    )
    return map_batches(
        numeric_df,
        lambda batch: convert(
            np.array([c.to_numpy(zero_copy_only=False) for c in batch])
        ),
    )


def repartition_randomly(df: DataFrame, rows: int, values_per_row: int) -> DataFrame:
    """Repartition rows evenly by their unique `id`, sort them in a deterministic pseudorandom order, and checkpoint.

    If an executor is lost, its blocks are rebuilt identically from the checkpoint.
    """
    num_tasks = task_count(
        df.sparkSession,
        rows,
        _LEAST_ROWS_PER_TASK,
        _MOST_VALUES_PER_TASK // values_per_row,
    )
    return checkpointed(
        df.repartition(num_tasks, "id").sortWithinPartitions(F.xxhash64("id"))
    )


def map_random_groups(
    df: DataFrame,
    rows: int,
    values_per_row: int,
    num_groups: int,
    convert: Callable[[pa.Table], Value],
) -> RDD[Value]:
    """Hash rows into `num_groups` groups by their unique `id` and apply `convert` to each group, sorted by `id`.

    Unlike Arrow batches, the groups depend only on the ids, regardless of the number of tasks.
    """
    ship_library(df.sparkSession)

    def convert_and_pickle(group: pa.Table) -> pa.Table:
        return pa.table({"packed": [pickle.dumps(convert(group.sort_by("id")))]})

    required_tasks = task_count(
        df.sparkSession,
        rows,
        _LEAST_ROWS_PER_TASK,
        _MOST_VALUES_PER_TASK // values_per_row,
    )
    num_tasks = min(num_groups, round_up_to_full_waves(df.sparkSession, required_tasks))
    partitioned_df = df.withColumn(
        "_group", F.pmod(F.hash("id"), F.lit(num_groups))
    ).repartitionById(num_tasks, "_group")
    return (
        partitioned_df.groupBy("_group")
        .applyInArrow(convert_and_pickle, "packed binary")
        .rdd.map(lambda row: pickle.loads(row.packed))
    )


def cached(blocks: RDD[Value]) -> RDD[Value]:
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)


def add(left, right):
    """Add numbers or arrays, recursing into lists or tuples with matching structure."""
    if isinstance(left, (list, tuple)):
        return [add(*pair) for pair in zip(left, right, strict=True)]
    return left + right


@cache
def _exclude_loaded_modules_from_gc() -> None:
    """Freeze loaded objects: workers run GC after every task, and scanning modules takes longer than a short pass."""
    gc.freeze()


def merge_all(
    summaries: RDD[Value],
    merge: Callable[[Value, Value], Value] = add,
    conclude: Callable[[Value], Any] = lambda total: total,
    numbers: int = 0,
    from_cache: bool = False,
):
    """Tree-reduce summaries with `merge` in a deterministic order and finalize the result with `conclude`.

    `numbers` is the number of values per summary. Large summaries are fully reduced and finalized on executors.
    For small ones, the last few are collected to the driver, which saves a stage. Returns None for an empty RDD.

    Spark keeps shuffle files until garbage collection runs, so they accumulate over many passes. If the
    summaries are computed `from_cache`, no other job shares their shuffles, so the files are released immediately.
    """

    def reduce_values(values: Iterable[Value]) -> list[Value]:
        iterator = iter(values)
        first = next(iterator, None)
        return [] if first is None else [reduce(merge, iterator, first)]

    def reduce_in_order(indexed_partials: Iterable[tuple[int, Value]]) -> list[Value]:
        return reduce_values(
            value for _, value in sorted(indexed_partials, key=itemgetter(0))
        )

    def reduce_partition(values: Iterable[Value]) -> list[Value]:
        _exclude_loaded_modules_from_gc()
        return reduce_values(values)

    is_large = numbers > _MAX_COLLECTED_VALUES
    fan_in = _MERGE_FAN_IN * (
        2 if is_large and numbers <= _MAX_VALUES_AT_DOUBLE_FAN_IN else 1
    )
    partials = summaries.mapPartitions(reduce_partition)
    while partials.getNumPartitions() > (1 if is_large else fan_in):
        indexed_partials = partials.mapPartitionsWithIndex(
            lambda index, partition: ((index, value) for value in partition)
        )
        num_partitions = math.ceil(partials.getNumPartitions() / fan_in)
        partials = indexed_partials.partitionBy(
            num_partitions, lambda index: index // fan_in
        ).mapPartitions(reduce_in_order)
    final_rdd = partials.map(conclude) if is_large else partials
    results = (
        final_rdd.collect()
        if is_large
        else map(conclude, reduce_values(final_rdd.collect()))
    )
    if from_cache:
        final_rdd.cleanShuffleDependencies()
    return next(iter(results), None)
