"""L-BFGS optimiser for the smooth losses of small models fitted on labelled samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 8


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
    tolerance: float = 1e-5,
    curvatures: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Run L-BFGS from ``params`` until the relative decrease in loss is within ``tolerance``.

    ``curvatures`` estimates the Hessian diagonal; only the relative magnitudes matter.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(params)
    for _ in range(max_steps):
        step = -_newton_direction(gradient, history, curvatures)
        new_loss, new_gradient = loss_and_gradient(params + step)
        while not new_loss <= loss + 1e-4 * (gradient @ step):
            step /= 2
            if not np.abs(step).max() > 1e-12:
                return params
            new_loss, new_gradient = loss_and_gradient(params + step)
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        params = params + step
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * abs(loss):
            break
    return params


def _newton_direction(
    gradient: np.ndarray, history: deque, curvatures: np.ndarray | float
) -> np.ndarray:
    if not history:
        return gradient / curvatures / max(1.0, np.linalg.norm(gradient / curvatures))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ (grad_diff / curvatures)) / curvatures
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
