"""Spark SQL expression builders shared by the operators.

Operators that apply an expression to dozens of columns use SQL strings: one `selectExpr`
is a single JVM call, whereas building the equivalent `Column` tree would take thousands.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_literal_list(values: Iterable[str]) -> str:
    return ", ".join(map(text, values))


def number(value: float | None) -> str:
    """Build a SQL double literal without loss of precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def double_array_literal(values: Iterable[float]) -> str:
    """Build a constant array of doubles, encoded as one string to keep query analysis fast for large arrays."""
    return f"CAST(split('{','.join(repr(float(value)) for value in values)}', ',') AS array<double>)"


def is_finite(value: str) -> str:
    """Build a predicate that excludes infinities and NaN (which Spark sorts last). Supports Parquet pushdown."""
    return f"({value} > {number(-math.inf)} AND {value} < {number(math.inf)})"


def all_finite(columns: Iterable[str]) -> str:
    return " AND ".join(is_finite(quoted(name)) for name in columns)


def finite_or_null(value: str) -> str:
    """Cast a value to double, replacing NaN and infinities with null."""
    return f"IF(abs(double({value})) < {number(math.inf)}, double({value}), NULL)"


def finite_columns(columns: Iterable[str]) -> list[str]:
    """Apply `finite_or_null` to each column, preserving the column names."""
    return [f"{finite_or_null(quoted(name))} AS {quoted(name)}" for name in columns]


def ratio_or_zero(dividend: str, divisor: str) -> str:
    return f"IF(({divisor}) = 0, 0D, ({dividend}) / ({divisor}))"


def array_of(values: Iterable[str]) -> str:
    return f"array({', '.join(values)})"


def name_at(names: Sequence[str], index: str) -> str:
    """Build an expression that looks up a name by its zero-based index."""
    return f"array({string_literal_list(names)})[{index}]"


def index_of(names: Sequence[str], value: str) -> str:
    """Build an expression for the zero-based index of `value` in `names`, or null if not found."""
    return f"CASE {value} {' '.join(f'WHEN {text(name)} THEN {index}' for index, name in enumerate(names))} END"


def array_argmax(array_expr: str) -> str:
    """Build an expression for the zero-based index of an array's maximum, taking the first on ties."""
    return f"int(array_position({array_expr}, array_max({array_expr})) - 1)"


def seeded_hash(seed: int, *values: str) -> str:
    """Hash the seed and values to a deterministic pseudorandom bigint, so task retries give the same result."""
    return f"xxhash64({int(seed)}L, {', '.join(values)})"


def uniform(seed: int, *values: str) -> str:
    """Map `seeded_hash` to a uniformly distributed double in [0, 1)."""
    return f"(shiftrightunsigned({seeded_hash(seed, *values)}, 11) / {number(2.0**53)})"
