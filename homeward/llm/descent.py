"""Gradient descent for the linear models that are fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

NUM_STEPS = 300
MOMENTUM, SMOOTHING = 0.9, 0.99


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


def minimize_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    init_params: np.ndarray,
    rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimize with Adam, decaying the learning rate linearly to zero and clipping parameters below at ``floor``."""
    params = init_params
    first_moment = np.zeros_like(init_params)
    second_moment = np.zeros_like(init_params)
    for step in range(1, NUM_STEPS + 1):
        grad = grad_fn(params)
        first_moment = MOMENTUM * first_moment + (1 - MOMENTUM) * grad
        second_moment = SMOOTHING * second_moment + (1 - SMOOTHING) * grad**2
        update = (
            first_moment
            / (1 - MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - SMOOTHING**step)) + 1e-8)
        )
        params = np.maximum(params - rate * (1 - step / NUM_STEPS) * update, floor)
    return params
