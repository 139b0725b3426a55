"""Build the tables for color diagrams, sky maps and scatter plots.

Point tables have one row per object and include the columns in `names`. Density tables are aggregates of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytab.catalog import KEY, TARGET
from skytab.functions.expressions import (
    all_finite,
    finite_or_null,
    is_finite,
    number,
    quoted,
)
from skytab.functions.labels import display_name, hover_text

MARKER_SCALE = 10


class _Axis(NamedTuple):
    """The range of one coordinate, divided into `cells` equal-width bins."""

    low: float | None
    high: float | None
    cells: int

    def to_cells(self, value_expr: str) -> str:
        if self.low == self.high:
            return "0D"
        return f"{self.cells} * ({value_expr} - {number(self.low)}) / {number(self.high - self.low)}"

    def to_units(self, cell_expr: str) -> str:
        return f"{number(self.low)} + {cell_expr} * ({number(self.high)} - {number(self.low)}) / {self.cells}"


def _to_grid_coordinates(
    df: DataFrame, x: str, y: str, across: int, y_bins: int
) -> tuple[DataFrame, _Axis, _Axis]:
    """Return the finite points as `(a, b)`, in cell units from the grid's lower left corner, and both axes."""
    points = df.selectExpr(f"double({x}) AS x", f"double({y}) AS y").filter(
        all_finite(["x", "y"])
    )
    x_min, x_max, y_min, y_max = points.selectExpr(
        "min(x)", "max(x)", "min(y)", "max(y)"
    ).first()
    x_axis = _Axis(x_min, x_max, across)
    y_axis = _Axis(y_min, y_max, y_bins)
    return (
        points.selectExpr(
            f"{x_axis.to_cells('x')} AS a", f"{y_axis.to_cells('y')} AS b"
        ),
        x_axis,
        y_axis,
    )


def hexagon_density(df: DataFrame, x: str, y: str, across: int = 30) -> DataFrame:
    """Count points per hexagonal bin of the expressions `x` and `y`, returning `(cell_x, cell_y, x, y, n)`.

    Hexagon centers form two interleaved rectangular grids, so cells are numbered in half steps.
    """
    points, x_axis, y_axis = _to_grid_coordinates(
        df, x, y, across, int(across / math.sqrt(3))
    )
    on_integer_grid = """pow(a - rint(a), 2) + 3 * pow(b - rint(b), 2)
                       < pow(a - (floor(a) + 0.5D), 2) + 3 * pow(b - (floor(b) + 0.5D), 2)"""
    return (
        points.selectExpr("*", f"{on_integer_grid} AS whole")
        .groupBy(
            F.expr("int(IF(whole, 2 * rint(a), 2 * floor(a) + 1)) AS cell_x"),
            F.expr("int(IF(whole, 2 * rint(b), 2 * floor(b) + 1)) AS cell_y"),
        )
        .count()
        .selectExpr(
            "cell_x",
            "cell_y",
            f"{x_axis.to_units('cell_x / 2')} AS x",
            f"{y_axis.to_units('cell_y / 2')} AS y",
            "count AS n",
        )
    )


def square_density(df: DataFrame, x: str, y: str, across: int = 30) -> DataFrame:
    """Count points per square bin of the expressions `x` and `y`, returning `(cell_x, cell_y, x, y, n)`."""
    points, x_axis, y_axis = _to_grid_coordinates(df, x, y, across, across)
    return (
        points.groupBy(
            F.expr(f"int(least({across - 1}, floor(a))) AS cell_x"),
            F.expr(f"int(least({across - 1}, floor(b))) AS cell_y"),
        )
        .count()
        .selectExpr(
            "cell_x",
            "cell_y",
            f"{x_axis.to_units('(cell_x + 0.5D)')} AS x",
            f"{y_axis.to_units('(cell_y + 0.5D)')} AS y",
            "count AS n",
        )
    )


def _column_or_null(df: DataFrame, column: str | None, data_type: str) -> str:
    """Return SQL that casts an optional column to `data_type`, or a typed null if the column is missing."""
    return f"CAST({quoted(column) if column in df.columns else 'NULL'} AS {data_type})"


def color_points(
    df: DataFrame, names: Sequence[str] = (KEY,), target: str = TARGET
) -> DataFrame:
    """Return each object's coordinates in the color-color and color-magnitude diagrams."""
    return df.filter(all_finite(["g", "r"])).selectExpr(
        *map(quoted, names),
        "g - r AS g_r",
        f"r - {finite_or_null(_column_or_null(df, 'i', 'double'))} AS r_i",
        "r",
        f"{display_name(_column_or_null(df, target, 'string'))} AS display_name",
    )


def scatter_points(
    df: DataFrame,
    axes: Sequence[str],
    size: str | None = None,
    names: Sequence[str] = (KEY,),
    target: str = TARGET,
) -> DataFrame:
    """Return the objects that are finite on all axes, with class name, marker size and hover text."""
    label_expr = display_name(_column_or_null(df, target, "string"))
    return df.filter(all_finite(axes)).selectExpr(
        *map(quoted, names),
        *map(quoted, axes),
        f"{label_expr} AS display_name",
        f"{MARKER_SCALE} * {finite_or_null(_column_or_null(df, size, 'double'))} AS marker_size",
        f"{hover_text(label_expr, axes)} AS hover_text",
    )


def _filter_valid_positions(df: DataFrame) -> DataFrame:
    return df.filter(f"{is_finite('ra')} AND `dec` BETWEEN -90 AND 90")


def sky_points(
    df: DataFrame,
    magnitude: str = "r",
    names: Sequence[str] = (KEY,),
    target: str = TARGET,
) -> DataFrame:
    """Return the coordinates, magnitude and class name of every object with a valid position."""
    return _filter_valid_positions(df).selectExpr(
        *map(quoted, names),
        "ra",
        "`dec`",
        f"{finite_or_null(_column_or_null(df, magnitude, 'double'))} AS magnitude",
        f"{display_name(_column_or_null(df, target, 'string'))} AS display_name",
    )


def sky_density(df: DataFrame, magnitude: str = "r", target: str = TARGET) -> DataFrame:
    """Return the object count and mean magnitude per class and one-degree cell. Right ascension wraps at 360."""
    return (
        _filter_valid_positions(df)
        .groupBy(
            F.expr("int(pmod(floor(ra % 360), 360)) AS ra_cell"),
            F.expr("int(least(floor(`dec`), 89)) AS dec_cell"),
            F.expr(
                f"coalesce({_column_or_null(df, target, 'string')}, 'unlabelled') AS {quoted(target)}"
            ),
        )
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                f"avg({finite_or_null(_column_or_null(df, magnitude, 'double'))})"
            ).alias(f"mean_{magnitude}"),
        )
    )
