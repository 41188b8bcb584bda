"""Multinomial logistic regression with follow-the-regularized-leader and temperature scaling.

The optimizer is FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches",
2013). It keeps two accumulators per feature and class: the sum of adjusted gradients and the sum of
squared gradients. Weights are derived from these in closed form, and the L1 penalty drives many of
them to exactly 0.
"""

from dataclasses import dataclass

import numpy as np

_TEMPERATURES = np.geomspace(0.02, 50, 241)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with elastic net regularization.

    The per-coordinate learning rate is ``rate / (damping + sqrt(sum of squared gradients))``.
    """

    rate: float = 1.0
    damping: float = 0.05
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute (features, classes) weights from a state of shape (2, features, classes)."""
        grad_sums, sq_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / ((self.damping + np.sqrt(sq_sums)) / self.rate + self.l2)

    def learn(
        self, state: np.ndarray, columns: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the state in place with one sparse example."""
        grad_sums, sq_sums = active_state = state[:, columns]
        weights = self.weights(active_state)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradients = np.outer(values, errors)
        new_sq_sums = sq_sums + gradients**2
        sigma = (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / self.rate
        state[:, columns] = grad_sums + gradients - sigma * weights, new_sq_sums


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if there are no examples.

    Applies label smoothing with the weight of one example. Without it, a model that classifies
    every example correctly would be calibrated to full confidence in all predictions.
    """
    num_examples, num_classes = logits.shape
    if num_examples == 0:
        return 1.0
    smoothing = 1 / (num_examples + 1)
    targets = (1 - smoothing) * np.eye(num_classes)[labels] + smoothing / num_classes
    shifted_logits = logits - logits.max(axis=1, keepdims=True)

    def log_loss(temperature: float) -> float:
        scaled = shifted_logits / temperature
        return np.log(np.exp(scaled).sum(axis=1)).sum() - (targets * scaled).sum()

    return float(min(_TEMPERATURES, key=log_loss))
