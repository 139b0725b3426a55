"""Multinomial logistic regression, fitted for all hyperparameter combinations and folds at once.

The bands are so strongly correlated that MLlib's first-order solver needs sixty or more passes per
model. With tens of features the Hessian is cheap, and Newton's method fits the entire grid in about ten passes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from skytab.learning.data import Block, FitSpec, Hyperparameters, TrainingData
from skytab.learning.model import ArrayModel, log_loss, softmax
from skytab.learning.newton import TaylorExpansion, ElasticNetProblem, minimize

L1_RATIOS = {"l1": 1.0, "l2": 0.0, "elasticnet": 0.5}


def with_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


@dataclass(frozen=True)
class LogisticModel(ArrayModel):
    """A logistic regression model with one row of `weights` per class and the intercept in the last column."""

    weights: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return softmax(with_intercept(x) @ self.weights.T)


def _log_loss_expansion(
    inputs: np.ndarray, labels: np.ndarray, flat_weights: np.ndarray
) -> TaylorExpansion:
    """Compute the log loss, its gradient and its Hessian.

    `inputs` has one row per feature, including the intercept, and one column per sample.
    """
    num_inputs = len(inputs)
    probabilities = softmax((flat_weights.reshape(-1, num_inputs) @ inputs).T)
    weighted_inputs = [class_probs * inputs for class_probs in probabilities.T]
    stacked = np.vstack(weighted_inputs)
    hessian = -(stacked @ stacked.T)
    for code, class_inputs in enumerate(weighted_inputs):
        class_slice = slice(code * num_inputs, (code + 1) * num_inputs)
        hessian[class_slice, class_slice] += class_inputs @ inputs.T
    residuals = probabilities.T - (labels == np.arange(len(weighted_inputs))[:, None])
    return log_loss(probabilities, labels), (residuals @ inputs.T).ravel(), hessian


def _build_problem(
    params: Hyperparameters, num_features: int, num_classes: int
) -> ElasticNetProblem:
    reg_strength = np.tile([*np.ones(num_features), 0], num_classes) / params["c"]
    l1_ratio = L1_RATIOS[params["penalty"]]
    return ElasticNetProblem(reg_strength * (1 - l1_ratio), reg_strength * l1_ratio)


def fit_on_inputs(
    data: TrainingData,
    specs: Sequence[FitSpec],
    num_features: int,
    featurize: Callable[[Block, list[int]], list[np.ndarray]],
) -> list[LogisticModel]:
    """Fit logistic models on derived features, which `featurize` computes from a block for each given spec index."""

    def evaluate_block(
        block: Block, trials: dict[int, np.ndarray]
    ) -> list[TaylorExpansion]:
        row_indices_by_parts = {
            parts: block.rows_in(parts)
            for parts in {specs[idx].parts for idx in trials}
        }
        expansions = []
        for (idx, weights), x in zip(trials.items(), featurize(block, list(trials))):
            row_indices = row_indices_by_parts[specs[idx].parts]
            inputs = np.ones((num_features + 1, len(row_indices)))
            inputs[:num_features] = x.take(row_indices, axis=0).T
            expansions.append(
                _log_loss_expansion(inputs, block.label[row_indices], weights)
            )
        return expansions

    problems = [
        _build_problem(spec.setting, num_features, len(data.classes)) for spec in specs
    ]
    solutions = minimize(data, problems, evaluate_block, tolerance=1e-5)
    return [
        LogisticModel(weights.reshape(len(data.classes), -1)) for weights in solutions
    ]


def fit_logistic(data: TrainingData, specs: Sequence[FitSpec]) -> list[LogisticModel]:
    """Fit each spec by minimising `c` times the total log loss plus the `penalty`. Intercepts are not regularised."""
    return fit_on_inputs(
        data,
        specs,
        data.width,
        lambda block, spec_indices: [block.x] * len(spec_indices),
    )
