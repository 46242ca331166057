"""One epoch of mini-batch gradient descent over a task's local windows."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from demandcast.settings import TrainingSettings

# Adam's decay rates and guard against division by zero (Kingma and Ba, 2015).
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.999
_EPSILON = 1e-8


@dataclass(frozen=True)
class AdamOptimizer:
    """Adam with gradient clipping, a per-epoch learning ``rate`` and a per-shard RNG."""

    settings: TrainingSettings
    rate: float
    random: np.random.Generator

    def run(
        self,
        weights: np.ndarray,
        num_rows: int,
        grad_fn: Callable[[np.ndarray], np.ndarray],
    ) -> None:
        """Update ``weights`` in place. ``grad_fn`` takes a batch of row indices below ``num_rows``.

        The learning rate decays linearly to 0 over the epoch, so the weights end near the shard's
        optimum instead of reflecting noise from the last batches.
        """
        indices = self.random.permutation(num_rows)
        m = np.zeros_like(weights)
        v = np.zeros_like(weights)
        for step, start in enumerate(range(0, num_rows, self.settings.batch_size), 1):
            grad = grad_fn(indices[start : start + self.settings.batch_size])
            grad_norm = math.sqrt(np.vdot(grad, grad))
            if grad_norm > self.settings.clip:
                grad *= self.settings.clip / grad_norm
            m += (1 - _ADAM_BETA1) * (grad - m)
            v += (1 - _ADAM_BETA2) * (grad * grad - v)
            correction = math.sqrt(1 - _ADAM_BETA2**step) / (1 - _ADAM_BETA1**step)
            weights -= (
                self.rate
                * (1 - start / num_rows)
                * correction
                * m
                / (np.sqrt(v) + _EPSILON)
            )
