"""Adam optimiser for small models trained on a bounded number of labelled rows."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam (Kingma and Ba, 2015) with linear learning rate decay to 0 and in-place updates."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, n_steps: int):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._n_steps = n_steps
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimisation step, given a gradient for each parameter array."""
        rate = self._rate * (1 - self._done / self._n_steps)
        self._done += 1
        rate *= np.sqrt(1 - 0.99**self._done) / (1 - 0.9**self._done)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
