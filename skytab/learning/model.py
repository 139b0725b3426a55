"""What all fitted models have in common."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytab.functions.arrays import to_arrow_array, to_matrix
from skytab.functions.columns import require_columns
from skytab.functions.expressions import (
    array_of,
    finite_or_null,
    name_at,
    number,
    array_argmax,
    quoted,
)
from skytab.operators.scaling import Scaler
from skytab.runtime import ship_library


class FitError(ValueError):
    """The rows don't allow this model."""


class EmptyTrainingSetError(FitError):
    def __init__(self):
        super().__init__("There are no training rows.")


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities from one row of class scores per object."""
    by_class = np.ascontiguousarray(scores.T)
    weights = np.exp(by_class - by_class.max(axis=0))
    return (weights / weights.sum(axis=0)).T


def log_loss(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """The summed negative logarithm of the true classes' probabilities."""
    of_truth = probabilities[np.arange(len(labels)), labels]
    return -float(
        np.log(np.maximum(of_truth, np.finfo(of_truth.dtype).tiny)).sum(dtype=float)
    )


def with_output_column(
    df: DataFrame,
    name: str,
    ddl: str,
    compute: Callable[[np.ndarray], np.ndarray | dict[str, np.ndarray]],
) -> DataFrame:
    """Add a column computed from batches of `features`; a dict of arrays becomes a struct."""
    ship_library(df.sparkSession)

    def apply(features: pa.Array) -> pa.Array:
        result = compute(to_matrix(features, len(features[0])))
        if isinstance(result, dict):
            return pa.StructArray.from_arrays(
                [to_arrow_array(values) for values in result.values()], list(result)
            )
        return to_arrow_array(result)

    return df.withColumn(name, F.arrow_udf(apply, ddl)("features"))


class Model(ABC):
    """A fitted model over the array column `features`."""

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Add `probability`, an array with one entry per class code."""

    def explain(self, df: DataFrame) -> DataFrame:
        """Like `transform`, with further columns that only this kind of model has."""
        return self.transform(df)

    def importances(self) -> np.ndarray | None:
        """Each feature's share of the impurity decrease, for models that split on features."""
        return None


class ArrayModel(Model):
    """A model that can score a block of rows inside a task, so that many share one pass."""

    @abstractmethod
    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One row of class probabilities for each row of `x`."""

    def transform(self, df: DataFrame) -> DataFrame:
        return with_output_column(
            df, "probability", "array<double>", self.probabilities
        )


def class_probability_columns(classes: Sequence[str]) -> list[str]:
    return [f"p_{name.lower()}" for name in classes]


@dataclass(frozen=True)
class Classifier:
    """A model with what it takes to apply it to a plain table: scaling, class names and fills for gaps."""

    model: Model
    scaler: Scaler
    classes: Sequence[str]
    fills: dict[str, float | None] = field(default_factory=dict)

    def gap_count(self) -> str:
        """An expression for the number of a row's features that have to be filled."""
        return " + ".join(
            f"int({finite_or_null(quoted(name))} IS NULL)"
            for name in self.scaler.columns
        )

    def _input(self, name: str) -> str:
        """A scaled feature. A gap takes its fill value or, without one, the value that scales to 0."""
        fill = self.fills.get(name)
        divisor = self.scaler.divisors[name]
        scaled_fill = (
            (fill - self.scaler.offsets[name]) / divisor
            if fill is not None and divisor
            else 0
        )
        return f"coalesce({self.scaler.scaled(name)}, {number(scaled_fill)})"

    def classify(self, df: DataFrame, explain: bool = False) -> DataFrame:
        """Add `p_<class>` for each class and `predicted`, the most probable one, the first on ties."""
        require_columns(df, self.scaler.columns)
        inputs = df.selectExpr(
            "*", f"{array_of(map(self._input, self.scaler.columns))} AS features"
        )
        scored = self.model.explain(inputs) if explain else self.model.transform(inputs)
        names = class_probability_columns(self.classes)
        return scored.selectExpr(
            *map(quoted, df.columns),
            *(
                f"probability[{code}] AS {quoted(name)}"
                for code, name in enumerate(names)
            ),
            f"{name_at(self.classes, array_argmax('probability'))} AS predicted",
            *(
                name
                for name in scored.columns
                if name not in {*inputs.columns, "probability"}
            ),
        )
