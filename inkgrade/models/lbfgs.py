"""Limited-memory BFGS (Liu and Nocedal, 1989) for solvers that run a Spark pass per gradient."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 10


class LbfgsHistory:
    """Recent curvature pairs, used to approximate the inverse Hessian of a convex function."""

    def __init__(self, history_size: int = HISTORY_SIZE):
        self._pairs: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
            maxlen=history_size
        )

    def learn(self, step: np.ndarray, grad_diff: np.ndarray) -> None:
        """Record the gradient change over ``step``, whether or not the step was accepted."""
        if (curvature := step @ grad_diff) > 0:
            self._pairs.append((step, grad_diff, curvature))

    def descent(self, gradient: np.ndarray, precondition: Callable) -> np.ndarray:
        """Return the quasi-Newton step. ``precondition`` applies an approximate inverse Hessian."""
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(self._pairs):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * grad_diff
        direction = precondition(direction)
        if self._pairs:
            _, grad_diff, curvature = self._pairs[-1]
            direction *= curvature / (grad_diff @ precondition(grad_diff))
        for (step, grad_diff, curvature), alpha in zip(
            self._pairs, reversed(alphas), strict=True
        ):
            direction += (alpha - grad_diff @ direction / curvature) * step
        return direction
