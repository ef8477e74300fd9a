"""L-BFGS minimisation of objectives that need a full table scan per evaluation."""

from collections import deque

import numpy as np

_HISTORY_SIZE = 30
# Armijo condition: a step must achieve at least this fraction of the decrease the slope predicts.
_SUFFICIENT_DECREASE = 1e-4


class LBFGSOptimizer:
    """Limited-memory BFGS (Liu and Nocedal, 1989), with an ask/tell interface so fits share passes.

    The caller evaluates the objective at `trial` and calls `report`. `point` and `value` are the
    best so far; after a trial with insufficient decrease, the search backtracks towards `point`.
    """

    def __init__(self, start: np.ndarray):
        self.point = self.trial = start
        self.value = np.inf
        self._gradient = None
        self._steps = deque(maxlen=_HISTORY_SIZE)

    def report(self, value: float, gradient: np.ndarray) -> None:
        """Record the objective value and gradient at `trial`, and choose the next trial point."""
        step = self.trial - self.point
        if self._gradient is not None:
            if not value <= self.value + _SUFFICIENT_DECREASE * (self._gradient @ step):
                self.trial = self.point + step / 3
                return
            grad_diff = gradient - self._gradient
            if grad_diff @ step > 1e-8 * np.linalg.norm(grad_diff) * np.linalg.norm(
                step
            ):
                self._steps.append((step, grad_diff))
            else:
                # The curvature condition failed, so the history is no longer reliable.
                self._steps.clear()
        self.point, self.value, self._gradient = self.trial, value, gradient
        self.trial = self.point - self._newton_step(gradient)

    def _newton_step(self, gradient: np.ndarray) -> np.ndarray:
        """Multiply the gradient by the approximate inverse Hessian (two-loop recursion)."""
        if not self._steps:
            return gradient / max(np.linalg.norm(gradient), 1)
        alphas = []
        for step, grad_diff in reversed(self._steps):
            alphas.append(step @ gradient / (step @ grad_diff))
            gradient = gradient - alphas[-1] * grad_diff
        step, grad_diff = self._steps[-1]
        result = gradient * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(self._steps, reversed(alphas)):
            result = result + step * (alpha - grad_diff @ result / (step @ grad_diff))
        return result
