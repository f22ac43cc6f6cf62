"""A two-layer neural network for binary classification, calibrated with temperature scaling.

Calibration follows Guo et al., "On calibration of modern neural networks" (2017): the logits are divided by the scalar
temperature that minimizes log loss on a held-out calibration set.
"""

from dataclasses import dataclass, replace

import numpy as np

_BATCH, _RATE, _WEIGHT_DECAY = 128, 0.003, 1e-3
_CALIBRATION_SHARE = 0.2
_TEMPERATURES = np.geomspace(0.25, 16, 241)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardized inputs, one ReLU hidden layer and a single output."""

    center: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    """Hidden weights, hidden bias, output weights and output bias, in that order."""
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.layers(features)[-1] / self.temperature)

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardized inputs, hidden activations and logits."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (features - self.center) / self.scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, updates: int, seed: int
) -> Network:
    """Train with Adam on a stratified 80% split and calibrate on the rest. `labels` must contain both 0 and 1."""
    rng = np.random.default_rng(seed)
    is_calibration = np.zeros(len(labels), bool)
    for class_indices in (np.flatnonzero(labels == 0), np.flatnonzero(labels == 1)):
        is_calibration[
            rng.choice(
                class_indices,
                int(len(class_indices) * _CALIBRATION_SHARE),
                replace=False,
            )
        ] = True

    n_features = features.shape[1]
    feature_std = features.std(axis=0)
    weights = (
        rng.normal(0, n_features**-0.5, (n_features, hidden_units)),
        np.zeros(hidden_units),
        rng.normal(0, hidden_units**-0.5, hidden_units),
        np.zeros(1),
    )
    network = Network(
        features.mean(axis=0), np.where(feature_std > 1e-6, feature_std, 1), weights
    )
    _train_with_adam(
        network,
        features,
        labels,
        rng.choice(np.flatnonzero(~is_calibration), (updates, _BATCH)),
    )
    logits = network.layers(features[is_calibration])[-1]
    return replace(network, temperature=fit_temperature(logits, labels[is_calibration]))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if there are no examples.

    Labels are smoothed with one pseudo-count per class to avoid overconfidence on small calibration sets.
    """
    if len(labels) == 0:
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _train_with_adam(
    network: Network, features: np.ndarray, labels: np.ndarray, batches: np.ndarray
) -> None:
    """Update weights in place to minimize log loss, with linear learning rate decay. `batches` holds row indices."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network.weights] for _ in range(2)
    )
    for step, batch in enumerate(batches, 1):
        inputs, hidden, logits = network.layers(features[batch])
        logit_grads = (_sigmoid(logits) - labels[batch]) / len(batch)
        hidden_grads = np.outer(logit_grads, network.weights[2]) * (hidden > 0)
        gradients = (
            inputs.T @ hidden_grads,
            hidden_grads.sum(axis=0),
            logit_grads @ hidden,
            logit_grads.sum(),
        )
        learning_rate = (
            _RATE
            * (1 - (step - 1) / len(batches))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            network.weights, gradients, first_moments, second_moments
        ):
            gradient = gradient + _WEIGHT_DECAY * weight
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient * gradient - v)
            weight -= learning_rate * m / (np.sqrt(v) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
