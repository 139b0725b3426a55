"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_BATCH_SIZE = 128
_LEARNING_RATE = 0.003
_L2_PENALTY = 0.001
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 20, 400)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class CalibratedNetwork:
    """A fitted classifier. `layers` holds the weights and bias of the ReLU hidden layer, then of the output layer."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.layers, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def _forward(
    params: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = params
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _gradients(
    params: tuple[np.ndarray, ...], inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    hidden_weights, _, output_weights, _ = params
    hidden, logits = _forward(params, inputs)
    logit_grads = (_sigmoid(logits) - labels) / len(labels)
    hidden_grads = np.outer(logit_grads, output_weights) * (hidden > 0)
    return (
        inputs.T @ hidden_grads + _L2_PENALTY * hidden_weights,
        hidden_grads.sum(axis=0),
        logit_grads @ hidden + _L2_PENALTY * output_weights,
        logit_grads.sum(),
    )


def _train_layers(
    inputs: np.ndarray, labels: np.ndarray, hidden_size: int, num_steps: int, seed: int
) -> tuple:
    """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    num_features = inputs.shape[1]
    params = (
        rng.normal(0, num_features**-0.5, (num_features, hidden_size)),
        np.zeros(hidden_size),
        rng.normal(0, hidden_size**-0.5, hidden_size),
        np.zeros(()),
    )
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    for step in range(1, num_steps + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        step_size = (
            _LEARNING_RATE
            * (1 - step / (num_steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (mean, mean_sq) in zip(
            params, _gradients(params, inputs[batch], labels[batch]), moments
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.001 * (gradient**2 - mean_sq)
            param -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)
    return params


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 for empty input.

    Labels are smoothed with Laplace's rule of succession to avoid overconfidence when all predictions are correct.
    """
    if not len(labels):
        return 1.0
    num_positive = labels.sum()
    soft_labels = np.where(
        labels,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    losses = [
        (np.logaddexp(0, logits / t) - soft_labels * logits / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def fit_calibrated_network(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_size: int = 32,
    num_steps: int = 3000,
    seed: int = 42,
) -> CalibratedNetwork:
    """Fit the weights on 80% of each class and calibrate the temperature on the held-out 20%.

    If either class is missing, return a constant model that predicts the smoothed positive rate.
    """
    num_features = features.shape[1]
    num_positive = labels.sum()
    if num_positive in (0, len(labels)):
        log_odds = np.log((num_positive + 1) / (len(labels) - num_positive + 1))
        constant_params = (
            np.zeros((num_features, 1)),
            np.zeros(1),
            np.zeros(1),
            log_odds,
        )
        return CalibratedNetwork(
            np.zeros(num_features), np.ones(num_features), constant_params
        )

    rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
    is_holdout = rank_in_class % _CALIBRATION_STRIDE == 0
    train_features = features[~is_holdout].astype(float)
    mean = train_features.mean(axis=0)
    std = train_features.std(axis=0)
    scale = np.where(std > 1e-6, std, 1)
    params = _train_layers(
        (train_features - mean) / scale,
        labels[~is_holdout],
        hidden_size,
        num_steps,
        seed,
    )
    network = CalibratedNetwork(mean, scale, params)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )
