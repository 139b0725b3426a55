"""Column selection and validation helpers that inspect only the schema."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from skytab.functions.expressions import finite_or_null, quoted


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def string_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in exclude
    ]


def available_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    return [name for name in columns if name in df.columns]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"Required columns {missing_columns} are absent; the table has {df.columns}."
        )


def is_missing(field: StructField) -> str:
    """Build a predicate matching null, NaN and infinite values, but not empty strings or numeric sentinels."""
    name = quoted(field.name)
    return f"{finite_or_null(name) if isinstance(field.dataType, (DoubleType, FloatType)) else name} IS NULL"
