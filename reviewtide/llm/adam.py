"""The Adam optimiser (Kingma and Ba, 2015), for small models trained in NumPy."""

from collections.abc import Callable, Sequence

import numpy as np


def minimize(
    weights: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Update the weights in place using Adam, with linear learning rate decay to aid convergence."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, num_steps + 1):
        decayed_lr = learning_rate * (num_steps + 1 - step) / num_steps
        for weight, gradient, m, v in zip(
            weights, grad_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= (
                decayed_lr
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
