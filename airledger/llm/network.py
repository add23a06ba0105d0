"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_STEPS = 4000
_BATCH_ROWS = 128
_LEARNING_RATE = 0.02
# Regularisation strength. It is divided by the number of training rows, so it weakens as the data grows.
_WEIGHT_PRIOR = 0.3
_CALIBRATION_FRACTION = 0.2
_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one tanh hidden layer and a temperature-scaled output logit."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class."""
        return _forward(self.layers, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> Network:
    """Train the network on a stratified 80% split and fit the temperature on the held-out rows.

    If either class is missing, return a constant model that predicts the smoothed positive rate.
    """
    num_features = features.shape[1]
    num_positives = labels.sum()
    if num_positives in (0, len(labels)):
        prior_logit = np.log([(num_positives + 1) / (len(labels) - num_positives + 1)])
        return Network(
            np.zeros(num_features),
            np.ones(num_features),
            (np.zeros((num_features, 1)), np.zeros(1), np.zeros(1), prior_logit),
        )

    rng = np.random.default_rng(seed)
    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        class_indices = np.flatnonzero(labels == label)
        is_holdout[
            rng.choice(
                class_indices,
                int(len(class_indices) * _CALIBRATION_FRACTION),
                replace=False,
            )
        ] = True

    mean = features[~is_holdout].mean(axis=0)
    scale = features[~is_holdout].std(axis=0) + 1e-3
    params = _train_with_adam(
        (features[~is_holdout] - mean) / scale, labels[~is_holdout], hidden_units, rng
    )
    network = Network(mean, scale, params)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises log loss. Return 1 for empty input.

    Labels are smoothed as in Platt scaling to avoid overconfidence when the sample is classified perfectly.
    """
    if not len(labels):
        return 1.0
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _train_with_adam(
    inputs: np.ndarray, labels: np.ndarray, hidden_units: int, rng: np.random.Generator
) -> tuple:
    """Minimise log loss with Adam, decaying the learning rate linearly to zero."""
    num_features = inputs.shape[1]
    params = (
        rng.normal(0, np.sqrt(1 / num_features), (num_features, hidden_units)),
        np.zeros(hidden_units),
        rng.normal(0, np.sqrt(1 / hidden_units), hidden_units),
        np.zeros(1),
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        gradients = _gradients(
            params,
            inputs[batch_indices],
            labels[batch_indices],
            _WEIGHT_PRIOR / len(labels),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            params, gradients, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return params


def _forward(params: tuple, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = params
    hidden = np.tanh(inputs @ hidden_weights + hidden_bias)
    return hidden, hidden @ output_weights + output_bias


def _gradients(
    params: tuple, inputs: np.ndarray, labels: np.ndarray, weight_decay: float
) -> tuple:
    """Compute log loss gradients, with a group lasso penalty on each input's weights to suppress noisy features."""
    hidden_weights, _, output_weights, _ = params
    weight_norms = np.linalg.norm(hidden_weights, axis=1, keepdims=True) + 1e-6
    hidden, logits = _forward(params, inputs)
    output_errors = (_sigmoid(logits) - labels) / len(labels)
    hidden_errors = np.outer(output_errors, output_weights) * (1 - hidden**2)
    return (
        inputs.T @ hidden_errors + weight_decay * hidden_weights / weight_norms,
        hidden_errors.sum(axis=0),
        output_errors @ hidden + weight_decay * output_weights,
        output_errors.sum(keepdims=True),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
