"""Optimizer for the small classifiers, which are trained on samples of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    num_steps: int,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimize a loss with Rprop (Igel and Hüsken 2000), which needs no learning rate or scaling.

    A weight's step size grows while its gradient keeps the same sign and halves when it flips.
    """
    weights = initial_weights
    step_sizes = np.full(len(initial_weights), 0.05)
    prev_sign = np.zeros(len(initial_weights))
    for _ in range(num_steps):
        grad_sign = np.sign(gradient_fn(weights))
        grad_sign[(weights <= lowest) & (grad_sign > 0)] = 0
        sign_product = grad_sign * prev_sign
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            0.5,
        )
        prev_sign = np.where(sign_product < 0, 0, grad_sign)
        weights = np.maximum(weights - prev_sign * step_sizes, lowest)
    return weights
