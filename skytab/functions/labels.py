"""SQL expressions for display text: class names and hover labels."""

from __future__ import annotations

from collections.abc import Sequence

from skytab.catalog import DISPLAY_NAMES
from skytab.functions.expressions import quoted, text


def display_name(label: str) -> str:
    """Map a class label to its display name, leaving unknown labels unchanged."""
    cases = " ".join(
        f"WHEN {text(name)} THEN {text(display_label)}"
        for name, display_label in DISPLAY_NAMES.items()
    )
    return f"CASE {label} {cases} ELSE {label} END"


def format_three_decimals(value: str) -> str:
    """Format a double to three decimal places, applying half-even rounding to its exact binary value.

    Spark's formatters start from the shortest decimal representation, which can round differently.
    """
    magnitude = f"abs({value})"
    fraction = f"(abs({value}) % 1)"
    scaled = f"({fraction} * 1000)"
    # 1000 = 1024 - 16 - 8 and each operation is exact, so this recovers the rounding error in `scaled`.
    rounding_error = f"{fraction} * 1024 - {scaled} - {fraction} * 16 - {fraction} * 8"
    thousandths = (
        f"int(rint({scaled} + IF({scaled} % 1 = 0.5D, sign({rounding_error}) / 4, 0D)))"
    )
    int_part = f"IF({magnitude} < 9e18D, string(bigint({magnitude}) + {thousandths} DIV 1000), format_number({magnitude}, '0'))"
    sign = f"IF({value} <= 0 AND startswith(string({value}), '-'), '-', '')"
    return (
        f"concat({sign}, {int_part}, '.', lpad(string({thousandths} % 1000), 3, '0'))"
    )


def hover_text(display_label: str, axes: Sequence[str]) -> str:
    """Build an expression for a hover label such as `Type: Star<br>u: 19.250<br>g: 18.000`."""
    lines = (
        f"{text(f'<br>{axis}: ')}, {format_three_decimals(quoted(axis))}"
        for axis in axes
    )
    return f"concat('Type: ', coalesce({display_label}, 'nan'), {', '.join(lines)})"
