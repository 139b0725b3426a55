"""Registry of classical learners, with their default hyperparameters and search grids."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

from skytab.learning.bayes import fit_naive_bayes
from skytab.learning.boosting import fit_boosting
from skytab.learning.data import FitSpec, Parts, Hyperparameters, TrainingData
from skytab.learning.extra_trees import fit_extra_trees
from skytab.learning.forests import fit_decision_tree, fit_random_forest
from skytab.learning.knn import fit_neighbors, validate_neighbors
from skytab.learning.logistic import fit_logistic
from skytab.learning.model import Model, EmptyTrainingSetError
from skytab.learning.svm import fit_svm

ParamGrid = Mapping[str, Sequence]


@dataclass(frozen=True)
class Learner:
    """A training algorithm with a `short_grid` for routine tuning and a `full_grid` for a thorough search.

    Both grids include the defaults, so tuning never selects a model with a worse validation score than theirs.
    `validate` is set when the confusion matrices of all folds can be computed more cheaply than by fitting each fold.
    """

    algorithm: Callable[[TrainingData, Sequence[FitSpec]], Sequence[Model]]
    defaults: Hyperparameters
    short_grid: ParamGrid
    full_grid: ParamGrid
    needs_scaling: bool = True
    validate: Callable[[TrainingData, Sequence[Hyperparameters]], np.ndarray] | None = (
        None
    )

    def complete(self, params: Hyperparameters) -> Hyperparameters:
        unknown = params.keys() - self.defaults.keys()
        if unknown:
            raise ValueError(
                f"Unknown parameters {sorted(unknown)}; choose from {list(self.defaults)}."
            )
        return {**self.defaults, **params}

    def fit_many(self, data: TrainingData, specs: Sequence[FitSpec]) -> Sequence[Model]:
        """Fit one model per spec, using the defaults for any hyperparameters it omits."""
        if not all(data.size(spec.parts) for spec in specs):
            raise EmptyTrainingSetError
        return (
            self.algorithm(
                data,
                [FitSpec(self.complete(spec.setting), spec.parts) for spec in specs],
            )
            if specs
            else []
        )

    def fit(self, data: TrainingData, parts: Parts | None = None, **params) -> Model:
        """Fit a single model on the given parts, or on all parts by default."""
        return self.fit_many(
            data, [FitSpec(params, tuple(data.parts if parts is None else parts))]
        )[0]


def expand_grid(grid: ParamGrid) -> list[Hyperparameters]:
    """Return every parameter combination in the grid, with the last parameter varying fastest."""
    return [dict(zip(grid, values)) for values in product(*grid.values())]


_ENSEMBLE_SIZES = [100, 200, 300]
_SAMPLING_FRACTIONS = [0.8, 0.9, 1.0]


def _make_boosting_learner(full_grid: ParamGrid, **overrides) -> Learner:
    base_params = {
        "iterations": 100,
        "rate": 0.1,
        "max_depth": 3,
        "max_leaves": 256,
        "row_share": 1.0,
        "feature_share": 1.0,
        "leaf_penalty": 1.0,
    }
    return Learner(
        fit_boosting,
        base_params | overrides,
        short_grid={"rate": [0.1, 0.2]},
        full_grid={
            "iterations": _ENSEMBLE_SIZES,
            "rate": [0.01, 0.1, 0.2],
            **full_grid,
        },
        needs_scaling=False,
    )


# Each learner's default hyperparameters, followed by its two search grids.
LEARNERS = {
    "logistic_regression": Learner(
        fit_logistic,
        {"c": 1.0, "penalty": "l2"},
        short_grid={"c": [0.1, 1.0, 10.0]},
        full_grid={
            "c": [0.001, 0.01, 0.1, 1.0, 10.0, 100.0],
            "penalty": ["l1", "l2", "elasticnet"],
        },
    ),
    "svm": Learner(
        fit_svm,
        {"c": 1.0, "kernel": "rbf", "gamma": None, "landmarks": 128},
        short_grid={"c": [1.0, 10.0]},
        full_grid={
            "c": [0.1, 1.0, 10.0, 100.0],
            "kernel": ["rbf", "poly", "sigmoid"],
            "gamma": [None, 0.001, 0.01, 0.1],
        },
    ),
    "knn": Learner(
        fit_neighbors,
        {"metric": "euclidean", "k": 5, "weights": "uniform", "max_points": None},
        short_grid={"k": [5, 11], "weights": ["uniform", "distance"]},
        full_grid={
            "metric": ["euclidean", "manhattan"],
            "k": [3, 5, 7, 9, 11],
            "weights": ["uniform", "distance"],
        },
        validate=validate_neighbors,
    ),
    "naive_bayes": Learner(
        fit_naive_bayes,
        {"smoothing": 1e-9},
        short_grid={"smoothing": [1e-9, 1e-6]},
        full_grid={"smoothing": [1e-10, 1e-9, 1e-8, 1e-7, 1e-6]},
        needs_scaling=False,
    ),
    "decision_tree": Learner(
        fit_decision_tree,
        {"max_depth": 10, "min_leaf_rows": 1, "impurity": "gini", "bins": 128},
        short_grid={"max_depth": [5, 10]},
        full_grid={
            "max_depth": [5, 10, 20, 30],
            "min_leaf_rows": [1, 2, 5, 10],
            "impurity": ["gini", "entropy"],
        },
        needs_scaling=False,
    ),
    "random_forest": Learner(
        fit_random_forest,
        {
            "trees": 100,
            "max_depth": 10,
            "min_leaf_rows": 1,
            "split_features": "sqrt",
            "impurity": "gini",
            "bins": 32,
        },
        short_grid={"min_leaf_rows": [1, 4]},
        full_grid={
            "trees": _ENSEMBLE_SIZES,
            "max_depth": [10, 20, 30],
            "min_leaf_rows": [1, 2, 4],
            "split_features": ["sqrt", "log2"],
        },
        needs_scaling=False,
    ),
    "extra_trees": Learner(
        fit_extra_trees,
        {
            "trees": 100,
            "max_depth": 10,
            "max_leaves": None,
            "min_split_rows": 2,
            "min_leaf_rows": 1,
        },
        short_grid={"min_leaf_rows": [1, 4]},
        full_grid={
            "trees": _ENSEMBLE_SIZES,
            "max_depth": [10, 20, 30],
            "min_split_rows": [2, 5, 10],
            "min_leaf_rows": [1, 2, 4],
        },
        needs_scaling=False,
    ),
    "gradient_boosting": _make_boosting_learner(
        {"max_depth": [3, 5, 7], "row_share": _SAMPLING_FRACTIONS}
    ),
    "column_sampled_boosting": _make_boosting_learner(
        {
            "max_depth": [3, 5, 7],
            "row_share": _SAMPLING_FRACTIONS,
            "feature_share": _SAMPLING_FRACTIONS,
        },
        max_depth=5,
        feature_share=0.8,
    ),
    "leaf_limited_boosting": _make_boosting_learner(
        {
            "max_depth": [6, 10, 15],
            "max_leaves": [31, 50, 100],
            "row_share": _SAMPLING_FRACTIONS,
        },
        max_depth=6,
        max_leaves=31,
    ),
    "penalized_boosting": _make_boosting_learner(
        {"max_depth": [4, 6, 8], "leaf_penalty": [1, 3, 5]}, max_depth=6, leaf_penalty=3
    ),
}

BOOSTING_VARIANTS = (
    "column_sampled_boosting",
    "leaf_limited_boosting",
    "penalized_boosting",
)
STANDARD_MODELS = tuple(name for name in LEARNERS if name not in BOOSTING_VARIANTS)


def get_learners(names: Sequence[str] | None = None) -> dict[str, Learner]:
    """Look up learners by name, defaulting to all except the boosting variants."""
    names = STANDARD_MODELS if names is None else names
    unknown = [name for name in names if name not in LEARNERS]
    if unknown:
        raise ValueError(f"Unknown models {unknown}; choose from {list(LEARNERS)}.")
    return {name: LEARNERS[name] for name in names}
