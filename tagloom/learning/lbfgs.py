"""Preconditioned L-BFGS (Nocedal and Wright, Numerical Optimization, section 7.2).

The optimizer uses an ask-and-tell interface instead of calling the objective function. This lets
many labels share each pass over the data, whereas MLlib would make separate passes per label.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Preconditioner = Callable[[np.ndarray], np.ndarray]

# Optimization stops when the estimated remaining decrease is below this fraction of the objective.
TOLERANCE = 1e-7

_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP = 1e-12
# Logistic loss is far from quadratic, so each parameter's change per step is capped at this value
# or the largest absolute parameter value, whichever is greater.
_TRUST_RADIUS = 4.0


class LbfgsOptimizer:
    """Minimizes a single objective. Evaluate at ``trial`` and call ``tell`` until ``done`` is true."""

    def __init__(
        self, start: np.ndarray, max_iterations: int, n_iterations: int = 0
    ) -> None:
        self.best = self.trial = start
        self.value = np.inf
        self.n_iterations = n_iterations
        self.done = False
        self._max_iterations = max_iterations
        self._gradient: np.ndarray | None = None
        self._history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
            maxlen=_HISTORY_SIZE
        )

    def tell(
        self, value: float, gradient: np.ndarray, precondition: Preconditioner
    ) -> None:
        """Process the objective value and gradient at ``trial`` and choose the next trial point.

        ``precondition`` multiplies a vector by an approximate inverse Hessian at ``trial``.
        """
        if not np.isfinite(value):
            raise ArithmeticError(
                "the objective is not finite; check the features and weights"
            )
        if self._gradient is not None:
            step = self.trial - self.best
            gradient_delta = gradient - self._gradient
            if value > self.value + _SUFFICIENT_DECREASE * (step @ self._gradient):
                self._try(step / 2)
                return
            self.n_iterations += 1
            if step @ gradient_delta > 0:
                self._history.append((step, gradient_delta, step @ gradient_delta))
        self.best, self.value, self._gradient = self.trial, value, gradient

        direction = -self._solve(gradient, precondition)
        expected_decrease = -(direction @ gradient) / 2
        if (
            expected_decrease <= TOLERANCE * value
            or self.n_iterations >= self._max_iterations
        ):
            self._finish()
        else:
            trust_radius = max(_TRUST_RADIUS, np.abs(self.best).max())
            self._try(direction * min(1.0, trust_radius / np.abs(direction).max()))

    def _try(self, step: np.ndarray) -> None:
        self.trial = self.best + step
        if np.abs(step).max() < _MIN_STEP:
            self._finish()

    def _finish(self) -> None:
        self.done = True
        self._history.clear()

    def _solve(self, gradient: np.ndarray, precondition: Preconditioner) -> np.ndarray:
        """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
        result, alphas = gradient.copy(), []
        for step, gradient_delta, curvature in reversed(self._history):
            alphas.append(step @ result / curvature)
            result -= alphas[-1] * gradient_delta
        result = precondition(result)
        if self._history:
            _, gradient_delta, curvature = self._history[-1]
            result *= curvature / (gradient_delta @ precondition(gradient_delta))
        for (step, gradient_delta, curvature), alpha in zip(
            self._history, reversed(alphas)
        ):
            result += (alpha - gradient_delta @ result / curvature) * step
        return result
