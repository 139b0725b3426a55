"""Helpers for comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from skytab.plans import all_queries
from skytab.sources.tables import SCHEMAS


def data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def load(input_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{input_dir}/{table_name}.parquet")


def run_queries(
    spark, input_dir: str, names: Iterable[str]
) -> Callable[[str], pa.Table]:
    """Run queries concurrently, since small jobs mostly wait. Errors are deferred until the result is requested."""
    queries = all_queries()
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(
                lambda query: query(spark, input_dir).toArrow(), queries[name]
            )
            for name in names
        }
    return lambda name: futures[name].result()


def list_query_names(module) -> list[str]:
    return [
        name
        for name, query in all_queries().items()
        if query.__module__ == module.__name__
    ]


def run_sql(statement: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{input_dir}/{name}.parquet')"
            )
        return pa.table(conn.sql(statement))


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=97)
    return str(output_dir)


def _order(row: Sequence) -> tuple:
    """Return a sort key with non-float values first, so floating-point error cannot reorder keyed rows."""
    non_floats = [
        str(v.timestamp() if isinstance(v, datetime) else v)
        for v in row
        if not isinstance(v, float)
    ]
    return non_floats, [
        math.inf if math.isnan(v) else v for v in row if isinstance(v, float)
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a relative tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sorted_tables = (
        sorted(zip(*table.to_pydict().values()), key=_order)
        for table in (actual, expected)
    )
    for left, right in zip(*sorted_tables):
        differences = {
            name: (a, b)
            for name, a, b in zip(actual.column_names, left, right)
            if not _values_match(a, b, tolerance)
        }
        assert not differences, f"in the row starting with {left[:3]}: {differences}"
