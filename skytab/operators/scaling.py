"""Feature scaling with parameters fitted on one DataFrame and reusable on others."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skytab.functions.expressions import array_of, finite_or_null, number, quoted
from skytab.operators.moments import column_moments


@dataclass(frozen=True)
class Scaler:
    """Scales each column as `(value - offset) / divisor`.

    Columns that were constant during fitting map to 0, and non-finite values map to null.
    MLlib's scalers differ: they use the sample standard deviation, map constants to 0.5 and reject nulls.
    Convert to a JSON-serializable dict with `dataclasses.asdict` and restore with `Scaler(**values)`.
    """

    offsets: dict[str, float | None]
    divisors: dict[str, float | None]

    @classmethod
    def standard(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit a scaler that standardizes to mean 0 and population standard deviation 1."""
        moments = column_moments(df, columns).items()
        return cls(
            {name: m.mean for name, m in moments},
            {name: m.population_std for name, m in moments},
        )

    @classmethod
    def min_max(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit a scaler that rescales to the range [0, 1]."""
        moments = column_moments(df, columns).items()
        ranges = {name: m.high - m.low if m.n else None for name, m in moments}
        return cls({name: m.low for name, m in moments}, ranges)

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], method: str = "standard"
    ) -> Scaler:
        methods = {"standard": cls.standard, "minmax": cls.min_max}
        if method not in methods:
            raise ValueError(
                f"Unknown scaling method {method!r}; choose from {sorted(methods)}."
            )
        return methods[method](df, columns)

    @classmethod
    def identity(cls, columns: Sequence[str]) -> Scaler:
        return cls(dict.fromkeys(columns, 0.0), dict.fromkeys(columns, 1.0))

    @property
    def columns(self) -> list[str]:
        return list(self.offsets)

    def only(self, columns: Sequence[str]) -> Scaler:
        return Scaler(
            {name: self.offsets[name] for name in columns},
            {name: self.divisors[name] for name in columns},
        )

    def scaled(self, column: str) -> str:
        value_expr = finite_or_null(quoted(column))
        divisor = self.divisors[column]
        if not divisor:
            return f"IF({value_expr} IS NULL, NULL, 0D)"
        return f"(({value_expr} - {number(self.offsets[column])}) / {number(divisor)})"

    def vector(self) -> str:
        """Return a SQL expression that assembles the scaled columns into the `features` array."""
        return f"{array_of(map(self.scaled, self.columns))} AS features"

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale the fitted columns and leave the others unchanged."""
        scaled_exprs = {
            name: f"{self.scaled(name)} AS {quoted(name)}" for name in self.columns
        }
        return df.selectExpr(
            *(scaled_exprs.get(name, quoted(name)) for name in df.columns)
        )
