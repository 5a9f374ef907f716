"""Multinomial logistic regression on a bounded training sample, for classifiers and calibration."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_STEPS = 100
_HISTORY_SIZE = 8


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with ``values`` at ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @property
    def T(self) -> "Sparse":
        """The transpose."""
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        terms = (column.take(self.columns) * self.values for column in dense.T.copy())
        return np.stack(
            [np.bincount(self.rows, term, self.shape[0]) for term in terms], axis=1
        )


class Logistic(NamedTuple):
    """A fitted logistic regression with one column of ``weights`` and one ``bias`` per class."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray | Sparse, targets: np.ndarray, penalty: float
    ) -> "Logistic":
        """Fit to ``targets``, one row of class probabilities per example, with L2 ``penalty``."""

        def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, bias = params[:-1], params[-1]
            loss, residuals = cross_entropy(features @ weights + bias, targets)
            gradient = np.vstack(
                (features.T @ residuals + penalty * weights, residuals.sum(0))
            )
            return loss + penalty * np.sum(weights**2) / 2, gradient

        fitted_params = minimize(
            compute_loss, np.zeros((features.shape[1] + 1, targets.shape[1]))
        )
        return cls(fitted_params[:-1], fitted_params[-1])

    def logits(self, features: np.ndarray | Sparse) -> np.ndarray:
        """Return the unnormalized class scores for each example."""
        return features @ self.weights + self.bias


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(1, keepdims=True))
    return exp_logits / exp_logits.sum(1, keepdims=True)


def cross_entropy(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total cross-entropy loss and its gradient with respect to the logits."""
    probabilities = softmax(logits)
    return -np.sum(targets * np.log(probabilities + 1e-300)), probabilities - targets


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. ``loss_fn`` returns its value and gradient."""
    loss, gradient = loss_fn(params)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step = -_scaled_gradient(gradient, history)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * np.sum(
            step * gradient
        ):
            step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-5 * (1 + abs(loss)):
            break
        if np.sum(step * grad_diff) > 0:
            history.append((step, grad_diff))
    return params


def _scaled_gradient(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / (1 + np.linalg.norm(gradient))
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(np.sum(step * gradient) / np.sum(step * grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    gradient = gradient * np.sum(step * grad_diff) / np.sum(grad_diff**2)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        gradient = gradient + step * (
            alpha - np.sum(grad_diff * gradient) / np.sum(step * grad_diff)
        )
    return gradient
