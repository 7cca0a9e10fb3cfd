"""L-BFGS optimiser for fitting small convex models."""

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 8


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    hessian_diag: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise ``objective``, which returns a loss and its gradient, with L-BFGS starting at zero.

    ``hessian_diag`` estimates the Hessian's diagonal up to a scale factor. Iteration stops when the
    relative decrease in loss over the last few steps combined falls below ``tolerance``.
    """
    x = np.zeros(len(hessian_diag))
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=HISTORY_SIZE)
    recent_losses = deque([np.inf, loss], maxlen=4)
    while gradient.any() and recent_losses[0] - loss > tolerance * max(abs(loss), 1):
        step = -_apply_inverse_hessian(gradient, history, hessian_diag)
        while True:
            new_loss, new_gradient = objective(x + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if step @ (grad_diff := new_gradient - gradient) > 0:
            history.append((step, grad_diff))
        x = x + step
        loss = new_loss
        gradient = new_gradient
        recent_losses.append(loss)
    return x


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque, hessian_diag: np.ndarray
) -> np.ndarray:
    if not history:
        return gradient / hessian_diag
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ (grad_diff / hessian_diag)) / hessian_diag
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
