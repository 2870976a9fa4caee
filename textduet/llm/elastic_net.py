"""Elastic-net logistic regression on sparse rows, with warm start support.

Uses OWL-QN, or orthant-wise L-BFGS (Andrew and Gao, "Scalable training of L1-regularized log-linear
models", 2007). The loss matches MLlib's without standardization, but MLlib always starts from zero.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

TOLERANCE = 1e-6

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_STEP_SIZES = 0.5 ** np.arange(60)


def fit_logistic(
    rows: Sequence[np.ndarray],
    labels: np.ndarray,
    values: np.ndarray,
    init_params: np.ndarray,
    l1: float,
    l2: float,
) -> np.ndarray:
    """Fit the model starting from ``init_params``, and return the feature weights followed by the intercept.

    Each row lists its active feature indices. Feature ``i`` has value ``values[i]`` in every row that contains it.
    """
    lengths = np.array(list(map(len, rows)))
    indices = np.concatenate(rows, dtype=np.intp)
    offsets = (np.cumsum(lengths) - lengths)[lengths > 0]

    def smooth_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = np.full(len(labels), params[-1])
        logits[lengths > 0] += np.add.reduceat(
            (weights * values).take(indices), offsets
        )
        errors = ((1 + np.tanh(logits / 2)) / 2 - labels) / len(labels)
        gradient = (
            values * np.bincount(indices, np.repeat(errors, lengths), len(values))
            + l2 * weights
        )
        loss = np.mean(np.logaddexp(0, logits) - labels * logits) + l2 / 2 * np.sum(
            weights**2
        )
        return loss, np.append(gradient, errors.sum())

    return _minimize(smooth_loss, init_params, np.append(np.full(len(values), l1), 0))


def _minimize(smooth_loss: Callable, params: np.ndarray, l1: np.ndarray) -> np.ndarray:
    """Run OWL-QN until the pseudo-gradient is within tolerance or no step lowers the loss at machine precision."""
    loss, gradient = smooth_loss(params)
    history = deque(maxlen=_HISTORY_SIZE)
    while True:
        pseudo_gradient = gradient + np.where(
            params != 0, l1 * np.sign(params), -np.clip(gradient, -l1, l1)
        )
        if np.abs(pseudo_gradient).max() <= TOLERANCE:
            return params
        orthant = np.sign(np.where(params != 0, params, -pseudo_gradient))
        free, direction = np.flatnonzero(orthant), np.zeros(len(params))
        direction[free] = _lbfgs_direction(
            pseudo_gradient[free], [(s[free], y[free]) for s, y in history]
        )
        for step_size in _STEP_SIZES:
            new_params = params + step_size * direction
            new_params[(new_params * orthant < 0) & (l1 > 0)] = 0
            new_loss, new_gradient = smooth_loss(new_params)
            objective_delta = (
                new_loss - loss + np.sum(l1 * (np.abs(new_params) - np.abs(params)))
            )
            if objective_delta < min(
                0,
                _SUFFICIENT_DECREASE * np.sum(pseudo_gradient * (new_params - params)),
            ):
                history.append((new_params - params, new_gradient - gradient))
                params = new_params
                loss = new_loss
                gradient = new_gradient
                break
        else:
            if not history:
                return params
            history.clear()


def _lbfgs_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction by two-loop recursion over parameter deltas ``s`` and gradient deltas ``y``."""
    corrections = [
        (s, y, curvature) for s, y in history if (curvature := np.sum(s * y)) > 0
    ]
    direction, alphas = -gradient, []
    for s, y, curvature in reversed(corrections):
        alphas.append(np.sum(s * direction) / curvature)
        direction -= alphas[-1] * y
    if corrections:
        _, y, curvature = corrections[-1]
        direction *= curvature / np.sum(y**2)
    for s, y, curvature in corrections:
        direction += (alphas.pop() - np.sum(y * direction) / curvature) * s
    return direction
