"""Linear quantile regression (Koenker and Bassett, 1978), one set of weights per step and level."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandcast.errors import ModelMismatchError
from demandcast.models.base import MIN_SPREAD, WindowBatch, to_list_array
from demandcast.models.descent import AdamOptimizer
from demandcast.models.trailing_mean import TrailingMeanModel
from demandcast.settings import SeriesSpec


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Forecasts ``intercept + trend_weight * time_idx + lag_weights . history``.

    An optional ``root_weight`` applies to the square root of the history mean. The standard
    deviation of counts scales with that root, so one model can fit bands for menus of any volume.

    ``parameters`` has shape (level, feature, step). The features are the lags, the origin's time
    index, a constant 1 and the optional square root term.
    """

    kind: ClassVar[str] = "linear"

    spec: SeriesSpec
    parameters: np.ndarray

    @classmethod
    def like(cls, baseline: TrailingMeanModel, with_root: bool = False) -> LinearModel:
        """Initialize a linear model that reproduces the forecasts of ``baseline``."""
        spec = baseline.spec
        weights = np.zeros(
            (len(spec.levels), spec.history + 2 + with_root, spec.horizon)
        )
        weights[:, : spec.history] = 1 / spec.history
        weights[:, spec.history + 1] = baseline.offsets.T / spec.history
        return cls(spec, weights)

    @property
    def _has_root(self) -> bool:
        return self.parameters.shape[1] > self.spec.history + 2

    def _features(self, history: np.ndarray, origin_idx: np.ndarray) -> np.ndarray:
        sqrt_mean = [np.sqrt(history.mean(axis=1))] if self._has_root else []
        return np.column_stack([history, origin_idx, np.ones(len(history)), *sqrt_mean])

    def predict(self, history: np.ndarray, origin_idx: np.ndarray) -> np.ndarray:
        return self._features(history, origin_idx) @ self.parameters

    def train_on(self, windows: WindowBatch, optimizer: AdamOptimizer) -> np.ndarray:
        """Train on one shard and return its curvature matrix and curvature-weighted update.

        Adjacent lags are nearly collinear, so gradient descent runs on whitened features.
        """
        features = self._features(windows.history, windows.origin_idx)
        scale = windows.history.std(axis=1) + MIN_SPREAD
        curvature = (features.T / scale) @ features
        basis = _whitening_basis(curvature / scale.sum())
        whitened = (features @ basis).astype(np.float32)
        targets = windows.targets.astype(np.float32)
        levels = np.array(self.spec.levels, np.float32)[:, None, None]
        init_weights = (basis.T @ curvature / scale.sum() @ self.parameters).astype(
            np.float32
        )
        weights = init_weights.copy()

        def compute_gradient(indices: np.ndarray) -> np.ndarray:
            batch = whitened[indices]
            output_grads = (batch @ weights > targets[indices]) - levels
            return (batch.T / output_grads.size) @ output_grads

        optimizer.run(weights, windows.size, compute_gradient)
        return np.concatenate(
            [curvature, curvature @ basis @ (weights - init_weights)], axis=None
        )

    def combine(self, summed_stats: np.ndarray) -> LinearModel:
        """Apply the curvature-weighted average of the shards' parameter updates.

        Each shard has the most weight in the directions its data constrains. In an unweighted
        average, many shards of low-volume menus would dominate the few with a high-volume menu
        (Zhu, Li and Wang, "Least-square approximation for a distributed system", 2021).
        """
        num_features = self.parameters.shape[1]
        curvature, weighted_updates = np.split(summed_stats, [num_features**2])
        basis = _whitening_basis(curvature.reshape(num_features, num_features))
        update = basis @ (basis.T @ weighted_updates.reshape(self.parameters.shape))
        return replace(self, parameters=self.parameters + update)

    def keep_best(
        self, loss: np.ndarray, other: LinearModel, other_loss: np.ndarray
    ) -> tuple[LinearModel, np.ndarray]:
        """Select the lower-loss weights per step and level, since these share no parameters."""
        weights = np.where(
            (other_loss < loss)[:, None], other.parameters, self.parameters
        )
        return replace(self, parameters=weights), np.fmin(loss, other_loss)

    def to_table(self) -> pa.Table:
        history = self.spec.history
        levels = self.spec.levels
        weights = self.parameters.transpose(2, 0, 1).reshape(
            self.spec.horizon * len(levels), -1
        )
        steps = np.arange(1, self.spec.horizon + 1, dtype=np.int32).repeat(len(levels))
        columns = {
            "step": steps,
            "quantile_level": np.tile(levels, self.spec.horizon),
            "intercept": weights[:, history + 1] - weights[:, history] * steps,
            "trend_weight": weights[:, history],
            "lag_weights": to_list_array(weights[:, :history]),
        }
        return pa.table(
            columns | ({"root_weight": weights[:, -1]} if self._has_root else {})
        )

    @classmethod
    def from_table(cls, table: pa.Table, spec: SeriesSpec) -> LinearModel:
        rows = table.sort_by([("step", "ascending"), ("quantile_level", "ascending")])
        actual_keys = list(
            zip(rows["step"].to_pylist(), rows["quantile_level"].to_pylist())
        )
        if actual_keys != list(product(range(1, spec.horizon + 1), spec.levels)):
            raise ModelMismatchError(
                f"the model needs one row for each of {spec.horizon} steps and levels {spec.levels}"
            )
        lags = set(pc.list_value_length(rows["lag_weights"]).to_pylist())
        if lags != {spec.history}:
            raise ModelMismatchError(
                f"windows have {spec.history} history days, the model {lags}"
            )
        # The stored trend applies to the forecast day, which is the origin plus the step.
        trend = rows["trend_weight"].to_numpy()
        columns = [
            pc.list_flatten(rows["lag_weights"]).to_numpy().reshape(-1, spec.history),
            trend,
            rows["intercept"].to_numpy() + trend * rows["step"].to_numpy(),
        ]
        if "root_weight" in rows.column_names:
            columns.append(rows["root_weight"].to_numpy())
        weights = np.column_stack(columns).reshape(spec.horizon, len(spec.levels), -1)
        if not np.isfinite(weights).all():
            raise ModelMismatchError("the model has weights that are not finite")
        return cls(spec, np.ascontiguousarray(weights.transpose(1, 2, 0)))


def _whitening_basis(curvature: np.ndarray) -> np.ndarray:
    """Return a basis B such that B' C B = I, dropping directions with near-zero variance."""
    scale = np.sqrt(np.diag(curvature))
    scale[scale == 0] = 1
    eigenvalues, eigenvectors = np.linalg.eigh(curvature / np.outer(scale, scale))
    is_nonzero = eigenvalues > 1e-12 * eigenvalues.max()
    return (
        eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero]) / scale[:, None]
    )
