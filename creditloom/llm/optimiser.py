"""Logistic loss and an L-BFGS optimiser for small models fitted on bounded samples."""

from __future__ import annotations

import warnings
from collections import deque
from collections.abc import Callable

import numpy as np

LBFGS_HISTORY_SIZE = 10


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def log_loss(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed logistic loss and its gradient with respect to the logits."""
    return (
        float((np.logaddexp(0, logits) - labels * logits).sum()),
        sigmoid(logits) - labels,
    )


class ConvergenceError(UserWarning):
    """Warning issued when a fit reaches its iteration limit while the objective is still decreasing."""


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    tolerance: float = 1e-5,
    most_steps: int = 2_000,
) -> np.ndarray:
    """Minimise ``objective``, which returns its value and gradient, using L-BFGS (Nocedal, 1980).

    Stops when the mean relative decrease over recent iterations falls below ``tolerance``, or when the line
    search fails. Warns with :class:`ConvergenceError` if ``most_steps`` iterations are reached first.
    """
    params, (loss, gradient) = initial_params, objective(initial_params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    recent_losses = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(most_steps):
        step = -_two_loop_recursion(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
            if np.abs(step).max() < 1e-9:
                return params
        if step @ (trial[1] - gradient) > 1e-12:
            history.append((step, trial[1] - gradient))
        recent_losses.append(loss)
        params, (loss, gradient) = params + step, trial
        if len(recent_losses) == LBFGS_HISTORY_SIZE and recent_losses[
            0
        ] - loss <= LBFGS_HISTORY_SIZE * tolerance * abs(loss):
            return params
    warnings.warn(
        f"The fit has not converged in {most_steps} steps.",
        ConvergenceError,
        stacklevel=2,
    )
    return params


def _two_loop_recursion(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.astype(float), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
