"""Kernel support vector machines with calibrated probabilities.

The Nystroem method (Williams and Seeger, 2001) approximates the kernel from a configurable number
of landmark rows, giving a linear problem that still uses every training row. One-vs-rest classifiers
are trained with a smoothed hinge loss (Chapelle, 2007), and a logistic model fitted on the same
rows converts their margins to probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from skytab.learning.data import Block, FitSpec, TrainingData
from skytab.learning.logistic import LogisticModel, fit_on_inputs, with_intercept
from skytab.learning.model import ArrayModel
from skytab.learning.newton import TaylorExpansion, ElasticNetProblem, minimize

_HINGE_SMOOTHING = 0.5
_CALIBRATION_PARAMS = {"c": 1.0, "penalty": "l2"}
# Sized so that a batch's kernel matrix fits in the CPU cache.
_ROWS_PER_BATCH = 768


def _batch_slices(num_rows: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, max(num_rows, 1), _ROWS_PER_BATCH)
    ]


def _kernel(
    name: str, gamma: float, x: np.ndarray, landmarks: np.ndarray
) -> np.ndarray:
    if name == "rbf":
        # Augment rows and landmarks with their squared norms so one matrix product gives the scaled squared distances.
        augmented_x = np.column_stack([x, (x**2).sum(axis=1), np.ones(len(x))])
        augmented_landmarks = np.column_stack(
            [-2 * landmarks, np.ones(len(landmarks)), (landmarks**2).sum(axis=1)]
        )
        exponents = augmented_x @ np.ascontiguousarray(-gamma * augmented_landmarks.T)
        exponents[exponents > 0] = 0
        return np.exp(exponents, out=exponents)
    dot_products = x @ landmarks.T
    if name == "poly":
        return gamma**3 * dot_products * dot_products * dot_products
    if name == "sigmoid":
        return np.tanh(gamma * dot_products)
    raise ValueError(f"Unknown kernel {name!r}; choose 'rbf', 'poly' or 'sigmoid'.")


@dataclass(frozen=True, eq=False)
class KernelMap:
    """A Nystroem feature map whose dot products approximate the kernel, with a trailing 1 for the intercept."""

    kernel: str
    gamma: float
    landmarks: np.ndarray
    whitening: np.ndarray

    @classmethod
    def through(cls, landmarks: np.ndarray, kernel: str, gamma: float) -> KernelMap:
        eigenvalues, eigenvectors = np.linalg.eigh(
            _kernel(kernel, gamma, landmarks, landmarks)
        )
        above_cutoff = eigenvalues > 1e-8 * max(eigenvalues.max(), 1e-8)
        return cls(
            kernel,
            gamma,
            landmarks,
            eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff]),
        )

    def likeness(self, x: np.ndarray) -> np.ndarray:
        """Return the kernel matrix between the rows of `x` and the landmarks."""
        return _kernel(self.kernel, self.gamma, x, self.landmarks)

    def margins(self, kernel_matrix: np.ndarray, hyperplanes: np.ndarray) -> np.ndarray:
        """Compute each row's margin for each hyperplane, whitening the hyperplanes to avoid whitening every row."""
        return (
            kernel_matrix @ (self.whitening @ hyperplanes[:, :-1].T)
            + hyperplanes[:, -1]
        )

    def margins_of_rows(self, x: np.ndarray, hyperplanes: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                self.margins(self.likeness(x[batch]), hyperplanes)
                for batch in _batch_slices(len(x))
            ]
        )


@dataclass(frozen=True)
class SupportVectorModel(ArrayModel):
    """An SVM with one hyperplane per class and a calibration model that converts margins to probabilities."""

    kernel_map: KernelMap
    planes: np.ndarray
    calibration: LogisticModel

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return self.calibration.probabilities(
            self.kernel_map.margins_of_rows(x, self.planes)
        )


def _hinge_expansions(
    kernel_map: KernelMap, block: Block, codes: np.ndarray, hyperplanes: np.ndarray
) -> list[TaylorExpansion]:
    """Compute the smoothed hinge loss, gradient and Hessian per hyperplane; `codes` gives each one's positive class."""
    # At zero weights no row is in the quadratic region. Including all rows makes the first step a least-squares fit.
    is_initial = ~hyperplanes.any(axis=1)
    num_weights = hyperplanes.shape[1]
    shapes = [(), (len(kernel_map.landmarks),), (), (num_weights, num_weights)]
    losses, kernel_grads, intercept_grads, gram_matrices = (
        np.zeros((len(hyperplanes), *shape)) for shape in shapes
    )
    for batch in _batch_slices(len(block.x)):
        kernel_matrix = kernel_map.likeness(block.x[batch])
        y = np.where(block.label[batch] == codes[:, None], 1.0, -1.0)
        slack = (
            1 + _HINGE_SMOOTHING - y * kernel_map.margins(kernel_matrix, hyperplanes).T
        )
        slope = np.clip(slack / (2 * _HINGE_SMOOTHING), 0, 1)
        losses += (slope * (slack - _HINGE_SMOOTHING * slope)).sum(axis=1)
        kernel_grads -= (slope * y) @ kernel_matrix
        intercept_grads -= (slope * y).sum(axis=1)
        is_quadratic = (slope > 0) & ((slope < 1) | is_initial[:, None])
        row_indices = np.flatnonzero(is_quadratic.any(axis=0))
        features = with_intercept(kernel_matrix[row_indices] @ kernel_map.whitening)
        if is_initial.any():
            gram_matrices[is_initial] += features.T @ features
        for idx in np.flatnonzero(~is_initial):
            active_rows = features[is_quadratic[idx, row_indices]]
            gram_matrices[idx] += active_rows.T @ active_rows
    return list(
        zip(
            losses,
            np.column_stack([kernel_grads @ kernel_map.whitening, intercept_grads]),
            gram_matrices / (2 * _HINGE_SMOOTHING),
        )
    )


def _fit_kernel_maps(data: TrainingData, specs: Sequence[FitSpec]) -> list[KernelMap]:
    """Build each spec's kernel map from a random sample of its training rows. Specs differing only in `c` share a map."""

    @cache
    def build_map(
        parts: tuple[int, ...], num_landmarks: int, kernel: str, gamma: float | None
    ) -> KernelMap:
        return KernelMap.through(
            np.unique(data.sample(parts, num_landmarks), axis=0),
            kernel,
            gamma or 1 / data.width,
        )

    return [
        build_map(parts, params["landmarks"], params["kernel"], params["gamma"])
        for params, parts in specs
    ]


def fit_svm(data: TrainingData, specs: Sequence[FitSpec]) -> list[SupportVectorModel]:
    """Fit one SVM per spec with cost `c` and the given `kernel`; a `gamma` of None means 1 / number of features.

    More `landmarks` improve the kernel approximation, but the cost per row grows quadratically.
    """
    num_classes = len(data.classes)
    maps = _fit_kernel_maps(data, specs)

    def evaluate_block(
        block: Block, trials: dict[int, np.ndarray]
    ) -> list[TaylorExpansion]:
        expansions = {}
        for kernel_map, parts in {
            maps[idx // num_classes]: specs[idx // num_classes].parts for idx in trials
        }.items():
            indices = [idx for idx in trials if maps[idx // num_classes] is kernel_map]
            weights = np.array([trials[idx] for idx in indices])
            expansions |= zip(
                indices,
                _hinge_expansions(
                    kernel_map,
                    block.only(parts),
                    np.array(indices) % num_classes,
                    weights,
                ),
            )
        return [expansions[idx] for idx in trials]

    ridge_penalties = [
        np.append(np.ones(m.whitening.shape[1]), 0) / spec.setting["c"]
        for m, spec in zip(maps, specs)
    ]
    problems = [
        ElasticNetProblem(ridge, np.zeros_like(ridge))
        for ridge in ridge_penalties
        for _ in range(num_classes)
    ]
    solutions = minimize(data, problems, evaluate_block, tolerance=1e-3)
    hyperplanes = [
        np.array(solutions[start : start + num_classes])
        for start in range(0, len(solutions), num_classes)
    ]

    def compute_margins(block: Block, spec_indices: list[int]) -> list[np.ndarray]:
        margins_by_spec = {}
        for kernel_map in {maps[idx] for idx in spec_indices}:
            indices = [idx for idx in spec_indices if maps[idx] is kernel_map]
            stacked_margins = kernel_map.margins_of_rows(
                block.x, np.vstack([hyperplanes[idx] for idx in indices])
            )
            margins_by_spec |= zip(indices, np.hsplit(stacked_margins, len(indices)))
        return [margins_by_spec[idx] for idx in spec_indices]

    calibrators = fit_on_inputs(
        data,
        [FitSpec(_CALIBRATION_PARAMS, spec.parts) for spec in specs],
        num_classes,
        compute_margins,
    )
    return [
        SupportVectorModel(*fields) for fields in zip(maps, hyperplanes, calibrators)
    ]
