"""Closed-form model that forecasts the trailing mean plus an empirical residual quantile.

With E history days, a residual is E times the target minus the history sum. Residuals are
therefore integers, so exact quantiles can be computed from their histogram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.errors import NoTrainingWindowsError
from demandcast.models.base import ListSlices
from demandcast.operators.quantiles import quantiles_from_histogram, rank_sql
from demandcast.operators.series import DailySeries
from demandcast.operators.windows import build_sliding_windows
from demandcast.settings import SeriesSpec


@dataclass(frozen=True, eq=False)
class TrailingMeanModel:
    """``offsets`` holds the residual quantiles by step and level, pooled over all menus."""

    kind: ClassVar[str] = "trailing_mean"

    spec: SeriesSpec
    offsets: np.ndarray
    window_count: int

    def predict(self, history: np.ndarray, origin_idx: np.ndarray) -> np.ndarray:
        return (
            history.sum(axis=1)[:, None] + self.offsets.T[:, None, :]
        ) / self.spec.history

    def to_table(self) -> pa.Table:
        step_idx, level_idx = np.indices(self.offsets.shape, np.int32).reshape(2, -1)
        return pa.table(
            {
                "step": step_idx + 1,
                "quantile_level": np.take(self.spec.levels, level_idx),
                "residual_offset": self.offsets.ravel(),
                "window_count": np.full(len(step_idx), self.window_count),
            }
        )

    @classmethod
    def from_table(cls, table: pa.Table, spec: SeriesSpec) -> TrailingMeanModel:
        rows = table.sort_by([("step", "ascending"), ("quantile_level", "ascending")])
        offsets = (
            rows["residual_offset"].to_numpy().reshape(spec.horizon, len(spec.levels))
        )
        return cls(spec, offsets, rows["window_count"][0].as_py())


def require_training_windows(series: DailySeries, spec: SeriesSpec) -> int:
    """Return the training window count, raising ``NoTrainingWindowsError`` if it is zero."""
    count = series.window_count(spec)
    if not count:
        raise NoTrainingWindowsError(
            f"no training window: no series has {spec.window_days} days ({spec.history} of history"
            f" and {spec.horizon} to forecast); the longest has {max(series.lengths, default=0)}"
        )
    return count


def residuals(
    series: DataFrame, history: int | str, horizon: int, last_n: int | None = None
) -> DataFrame:
    """Explode ``build_sliding_windows`` output by ``step``, adding ``actual`` and ``residual``."""
    exploded = build_sliding_windows(series, history, horizon, last_n).selectExpr(
        "* EXCEPT (history, targets)", "posexplode_outer(targets) AS (position, actual)"
    )
    return exploded.selectExpr(
        "* EXCEPT (position)",
        "position + 1 AS step",
        f"{history} * actual - history_sum AS residual",
    )


def residual_counts(
    series: DailySeries, spec: SeriesSpec, rank_error: float = 0.0
) -> DataFrame:
    """Build a (step, residual, count) histogram over all windows, pre-aggregated in each task.

    With a nonzero ``rank_error``, each batch emits only about 1 / ``rank_error`` values per step,
    merging the counts of dropped values into the next larger retained value. Ranks in the merged
    histogram are then off by at most that fraction of the window count.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix_sums = batch["totals"].values.to_numpy()
            starts = ListSlices.of(batch["totals"], spec.window_days + 1).starts(
                batch["totals"]
            )
            history_sums = prefix_sums[starts + spec.history] - prefix_sums[starts]
            scaled_targets = spec.history * np.diff(prefix_sums[spec.history :])
            stride = max(int(len(starts) * rank_error), 1)
            for step in range(spec.horizon):
                step_residuals = scaled_targets[starts + step] - history_sums
                values, counts = np.unique(step_residuals, return_counts=True)
                cum_counts = np.cumsum(counts)
                mask = (np.diff(cum_counts // stride, prepend=0) > 0) | (
                    cum_counts == len(starts)
                )
                steps = np.full(mask.sum(), step + 1, np.int32)
                columns = [steps, values[mask], np.diff(cum_counts[mask], prepend=0)]
                yield pa.record_batch(columns, names=["step", "residual", "count"])

    inputs = series.frame.filter(f"days >= {spec.window_days}").select("totals")
    partial_counts = inputs.mapInArrow(
        count_partition, "step int, residual bigint, count bigint"
    )
    return partial_counts.groupBy("step", "residual").agg(F.expr("sum(count) AS count"))


def fit_empirical_quantiles(series: DailySeries, spec: SeriesSpec) -> TrailingMeanModel:
    """Fit on all windows. Only residual counts are shuffled, and one row per step is collected."""
    window_count = require_training_windows(series, spec)
    histogram = residual_counts(series, spec)
    rows = quantiles_from_histogram(
        histogram, ["step"], "residual", spec.levels
    ).collect()
    offsets = np.array([row.quantiles for row in sorted(rows)], np.int64)
    return TrailingMeanModel(spec, offsets, window_count)


def approximate_offsets(
    series: DailySeries, spec: SeriesSpec, rank_error: float = 0.002
) -> DataFrame:
    """Approximate the model's parameter table from a compressed histogram.

    The histogram's size is bounded regardless of the range of the residuals.
    """
    histogram = residual_counts(series, spec, rank_error)
    levels_sql = f"array({', '.join(f'{level}D' for level in spec.levels)})"
    return (
        quantiles_from_histogram(histogram, ["step"], "residual", spec.levels)
        .selectExpr("step", "size", "posexplode_outer(quantiles)")
        .selectExpr(
            "step",
            f"{levels_sql}[pos] AS quantile_level",
            "size AS window_count",
            "col AS residual_offset",
        )
    )


def _with_latest_sum(series: DailySeries, spec: SeriesSpec) -> DataFrame:
    return series.frame.filter(f"days >= {spec.history}").selectExpr(
        "*", f"totals[days] - totals[days - {spec.history}] AS latest_sum"
    )


def forecast_quantiles(series: DailySeries, model: TrailingMeanModel) -> DataFrame:
    """Forecast beyond the last sale. Returns (menu, step, forecast_date) and a column per level."""
    spec = model.spec
    offsets_sql = f"from_json('{model.offsets.tolist()}', 'array<array<bigint>>')"
    exploded = _with_latest_sum(series, spec).selectExpr(
        "menu", "latest_sum", f"posexplode({offsets_sql}) AS (position, offsets)"
    )
    return exploded.selectExpr(
        "menu",
        "position + 1 AS step",
        f"date_add({series.span.last_sql}, position + 1) AS forecast_date",
        *(
            f"greatest(latest_sum + offsets[{i}], 0) / {spec.history} AS {name}"
            for i, name in enumerate(spec.level_names)
        ),
    )


def horizon_total_quantiles(series: DailySeries, spec: SeriesSpec) -> DataFrame:
    """Compute quantiles of each menu's total over the horizon, using only its own residuals.

    Quantiles are not additive across days, so the total is fitted directly. The computation stays
    within each menu's row and requires no shuffle.
    """
    history, horizon = spec.history, spec.horizon
    residual_sql = (
        f"{history} * (totals[seen + {horizon}] - totals[seen])"
        f" - {horizon} * (totals[seen] - totals[seen - {history}])"
    )
    residuals_df = (
        _with_latest_sum(series, spec)
        .filter(f"days >= {spec.window_days}")
        .selectExpr(
            "menu",
            "latest_sum",
            f"bigint(days - {spec.window_days - 1}) AS window_count",
            f"sort_array(transform(sequence({history}, days - {horizon}), seen -> {residual_sql}))"
            " AS residuals",
        )
    )
    offsets = (
        f"residuals[{rank_sql(level, 'window_count')} - 1]" for level in spec.levels
    )
    return residuals_df.selectExpr(
        "menu",
        "window_count",
        *(
            f"greatest({horizon} * latest_sum + {offset}, 0) / {history} AS {name}"
            for offset, name in zip(offsets, spec.level_names)
        ),
    )
