"""Batched Newton's method for regularised convex losses, with one pass over the data per iteration."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from skytab.learning.data import Block, TrainingData
from skytab.learning.model import FitError
from skytab.operators.blocks import merge_all

# A problem's total loss, gradient and Hessian at the given weights.
TaylorExpansion = tuple[float, np.ndarray, np.ndarray]

_MOST_PASSES = 300
_LASSO_REFINEMENTS = 40


class ElasticNetProblem:
    """Solver state for minimising a loss plus `ridge * w ** 2 / 2 + lasso * |w|`, with per-weight penalties."""

    def __init__(self, ridge: np.ndarray, lasso: np.ndarray):
        self.ridge, self.lasso = ridge, lasso
        self.weights = self.trial = np.zeros(len(ridge))
        self.solved, self._objective = False, np.inf

    def _penalty(self, weights: np.ndarray) -> float:
        return self.ridge @ weights**2 / 2 + self.lasso @ np.abs(weights)

    def advance(self, expansion: TaylorExpansion, tolerance: float) -> None:
        """Take a Newton step from the expansion at `trial`, or backtrack if the objective got worse.

        The problem is marked as solved once the expected improvement is within `tolerance`.
        """
        loss, gradient, hessian = expansion
        objective = loss + self._penalty(self.trial)
        if not objective <= self._objective:
            self.trial = self.weights + (self.trial - self.weights) / 3
            return

        self.weights, self._objective = self.trial, objective
        self.trial = self._minimum_of_expansion(gradient, hessian)
        step = self.trial - self.weights
        expected_objective = (
            loss
            + step @ gradient
            + step @ hessian @ step / 2
            + self._penalty(self.trial)
        )
        self.solved = objective - expected_objective <= tolerance * (1 + objective)

    def _minimum_of_expansion(
        self, gradient: np.ndarray, hessian: np.ndarray
    ) -> np.ndarray:
        # Light damping stabilises directions in which the loss is flat, such as shifting all intercepts equally.
        damped_hessian = hessian + (1e-6 + 1e-10 * hessian.diagonal().max()) * np.eye(
            len(gradient)
        )
        lhs = damped_hessian + np.diag(self.ridge)
        rhs = damped_hessian @ self.weights - gradient
        weights = np.linalg.solve(lhs, rhs)
        if not self.lasso.any():
            return weights
        # Solve lasso as iteratively reweighted ridge, bounding |w| by a quadratic tangent at the previous solution.
        for _ in range(_LASSO_REFINEMENTS):
            weights = np.linalg.solve(
                lhs + np.diag(self.lasso / np.maximum(np.abs(weights), 1e-12)), rhs
            )
        return np.where(np.abs(weights) < 1e-8, 0.0, weights)


def minimize(
    data: TrainingData,
    problems: Sequence[ElasticNetProblem],
    evaluate_block: Callable[[Block, dict[int, np.ndarray]], list[TaylorExpansion]],
    tolerance: float,
) -> list[np.ndarray]:
    """Return the optimal weights for each problem.

    `evaluate_block` computes one block's Taylor expansions at the trial weights, which are keyed by problem index.
    """

    def run_iteration(
        unsolved: dict[int, ElasticNetProblem],
    ) -> dict[int, ElasticNetProblem]:
        def advance_all(
            expansions: list[TaylorExpansion],
        ) -> dict[int, ElasticNetProblem]:
            for problem, expansion in zip(unsolved.values(), expansions):
                problem.advance(expansion, tolerance)
            return unsolved

        trials = {idx: problem.trial for idx, problem in unsolved.items()}
        expansions_rdd = data.blocks.map(lambda block: evaluate_block(block, trials))
        num_values = sum(len(trial) ** 2 for trial in trials.values())
        return merge_all(
            expansions_rdd, conclude=advance_all, numbers=num_values, from_cache=True
        )

    problems_by_idx = dict(enumerate(problems))
    for _ in range(_MOST_PASSES):
        problems_by_idx |= run_iteration(
            {
                idx: problem
                for idx, problem in problems_by_idx.items()
                if not problem.solved
            }
        )
        if all(problem.solved for problem in problems_by_idx.values()):
            return [problem.weights for problem in problems_by_idx.values()]
    raise FitError(f"Newton's method has not converged after {_MOST_PASSES} passes.")
