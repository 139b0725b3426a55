"""Exactly stratified holdout splits and cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skytab.catalog import CLASSES, KEY, MAIN_FEATURES, SEED, TARGET
from skytab.functions.columns import require_columns
from skytab.functions.expressions import all_finite, number, quoted, string_literal_list
from skytab.operators.ordering import with_row_number, with_random_row_number

HOLDOUT_FRACTION = 0.2
DEFAULT_FOLDS = 5


def select_training_objects(
    df: DataFrame,
    features: Sequence[str] = MAIN_FEATURES,
    classes: Sequence[str] = CLASSES,
    key_col: str = KEY,
    target_col: str = TARGET,
) -> DataFrame:
    """Return deduplicated key, class and feature rows for objects with a known class and all features finite."""
    require_columns(df, [key_col, target_col, *features])
    valid_df = df.filter(
        f"{quoted(target_col)} IN ({string_literal_list(classes)}) AND {all_finite(features)}"
    )
    return valid_df.selectExpr(
        *map(quoted, [key_col, target_col, *features])
    ).distinct()


def split_expr(test_share: float, validation_share: float = 0.0) -> str:
    """Build the `split` expression from the row index `place` and `group_size`. Split sizes are rounded half up."""
    test_size = f"floor(group_size * {number(test_share)} + 0.5D)"
    validation_size = (
        f"floor((group_size - {test_size}) * {number(validation_share)} + 0.5D)"
    )
    return f"""CASE WHEN place < {test_size} THEN 'test'
                    WHEN place < {test_size} + {validation_size} THEN 'validation' ELSE 'train' END AS split"""


def with_split(
    df: DataFrame,
    test_share: float = HOLDOUT_FRACTION,
    validation_share: float = 0.0,
    key_col: str = KEY,
    target_col: str = TARGET,
    seed: int = SEED,
) -> DataFrame:
    """Add a `split` column: `test` for a fraction of each class, `validation` for a fraction of the rest, else `train`.

    Keys must be unique. The assignment is independent of row order and partitioning.
    """
    numbered_df = with_random_row_number(df, [target_col], [key_col], seed)
    return numbered_df.selectExpr(
        *map(quoted, df.columns), split_expr(test_share, validation_share)
    )


def with_folds(
    df: DataFrame,
    folds: int = DEFAULT_FOLDS,
    key_col: str = KEY,
    target_col: str = TARGET,
) -> DataFrame:
    """Add a `fold` column that splits each class, in key order, into contiguous folds differing by at most one row."""
    numbered_df = with_row_number(df, [target_col], [key_col])
    return numbered_df.selectExpr(
        *map(quoted, df.columns), f"int({folds} * place DIV group_size) AS fold"
    )
