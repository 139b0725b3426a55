"""Helpers for running NumPy code on each text in a DataFrame, as an Arrow UDF or a global sum aggregation."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from skytab.runtime import ship_library

SLAB_LENGTH = 1 << 16
_SUM_SLICES = 1024
_SLICE_SCHEMA = "slice int, sums array<bigint>"


def iter_chunks(values: np.ndarray, overlap: int) -> Iterator[np.ndarray]:
    """Yield overlapping chunks to keep temporaries small. Each window of `overlap` + 1 values is in exactly one."""
    for start in range(0, len(values) - overlap, SLAB_LENGTH):
        yield values[start : start + SLAB_LENGTH + overlap]


def _cells(column: pa.Array) -> Iterator:
    """Iterate over an Arrow column without converting the whole batch. List values are yielded as NumPy views."""
    if pa.types.is_list(column.type):
        return (scalar.values.to_numpy() for scalar in column)
    return (scalar.as_py() for scalar in column)


def make_arrow_udf(
    spark: SparkSession, function: Callable[[Any], Any], ddl: str
) -> Callable[[Column], Column]:
    """Wrap `function` as an element-wise Arrow UDF with return type `ddl`. The input must not contain nulls."""
    ship_library(spark)
    result_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(column: pa.Array) -> pa.Array:
        return pa.array([function(value) for value in _cells(column)], arrow_type)

    return F.arrow_udf(apply, result_type)


def _slice_batch(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    columns = [
        pa.array(list(sums), pa.int32()),
        pa.array(list(sums.values()), pa.list_(pa.int64())),
    ]
    return pa.record_batch(columns, names=["slice", "sums"])


def _merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for slice_id, partial_sums in zip(*map(_cells, batch.columns)):
            sums[slice_id] = sums.get(slice_id, 0) + partial_sums
    yield _slice_batch(sums)


def aggregate_counts(
    table: DataFrame, shape: tuple[int, ...], update_fn: Callable[..., None]
) -> np.ndarray:
    """Aggregate `table` into a fixed-shape integer array. `update_fn(counts, *row)` adds each row in place.

    Each task computes partial counts for its partition. These are shuffled in slices and summed incrementally,
    so no task needs memory for more than one array, and only the final array is collected to the driver.
    """
    ship_library(table.sparkSession)
    size = math.prod(shape)
    sliced_shape = _SUM_SLICES, math.ceil(size / _SUM_SLICES)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = np.zeros(sliced_shape, np.int64)
        counts = slices.ravel()[:size].reshape(shape)
        for batch in batches:
            for row in zip(*map(_cells, batch.columns)):
                update_fn(counts, *row)
        yield _slice_batch(
            {slice_id: sums for slice_id, sums in enumerate(slices) if sums.any()}
        )

    merged = (
        table.mapInArrow(count_partition, _SLICE_SCHEMA)
        .repartition("slice")
        .mapInArrow(_merge_slices, _SLICE_SCHEMA)
    )
    totals = np.zeros(sliced_shape, np.int64)
    for slice_id, sums in zip(*map(_cells, merged.toArrow().columns)):
        totals[slice_id] = sums
    return totals.ravel()[:size].reshape(shape)
