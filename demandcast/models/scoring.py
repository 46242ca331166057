"""Distributed model scoring.

Models are small enough to serialize in the task closure. Each series is sent to Python once, as an
Arrow list. Its overlapping windows are materialized only inside the task, where scoring is a
matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.models.base import Forecaster, ListSlices, WindowBatch, to_list_array
from demandcast.operators.calendar import DateSpan
from demandcast.operators.panel import future_rows
from demandcast.operators.series import DailySeries
from demandcast.settings import SeriesSpec

# Maps each output column to its index in a step's sorted quantile predictions.
Ranks = Mapping[str, int]

# Number of forecast steps scored per chunk, to bound task memory.
_CHUNK_STEPS = 32_768

# Optional series column with a menu-specific weight and shift for each quantile level.
EFFECT = "effect"


def all_levels(spec: SeriesSpec) -> Ranks:
    return {name: rank for rank, name in enumerate(spec.level_names)}


def point_and_band(spec: SeriesSpec) -> Ranks:
    return {"predicted_quantity": spec.median_position, "band_low": 0, "band_high": -1}


def point_and_both_bands(spec: SeriesSpec) -> Ranks:
    return {
        **point_and_band(spec),
        "p10": spec.position(0.1),
        "p90": spec.position(0.9),
    }


def point_only(spec: SeriesSpec) -> Ranks:
    return {"forecast": spec.median_position}


def predict_quantiles(
    model: Forecaster,
    history: np.ndarray,
    origin_idx: np.ndarray,
    effects: np.ndarray | None = None,
) -> np.ndarray:
    """Return predictions clipped at 0 and sorted across levels to prevent quantile crossing.

    ``effects`` holds each window's weights and shifts, which are applied first.
    """
    preds = model.predict(history, origin_idx)
    if effects is not None:
        weights, shifts = effects.T.reshape(2, len(preds), -1, 1)
        preds = weights * preds + shifts
    preds = np.maximum(preds, 0.0, order="C")
    # Vectorized compare-and-swap is several times faster than sorting along a short axis.
    for i in range(1, len(preds)):
        for j in range(i, 0, -1):
            lower = np.minimum(preds[j - 1], preds[j])
            np.maximum(preds[j - 1], preds[j], out=preds[j])
            preds[j - 1] = lower
    return preds


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _extract_actuals(
    lists: pa.ListArray, slices: ListSlices, spec: SeriesSpec
) -> pa.ListArray:
    idx = slices.starts(lists)[:, None] + np.arange(spec.history, spec.window_days)
    row_ends = lists.offsets.to_numpy()[slices.row + 1, None]
    return to_list_array(
        lists.values.to_numpy().take(idx, mode="clip"), missing=idx >= row_ends
    )


def score_windows(
    df: DataFrame,
    model: Forecaster,
    ranks: Ranks,
    keep_cols: Sequence[str] = ("menu",),
    actuals_col: str | None = None,
) -> DataFrame:
    """Score every full history window in each row's ``counts``, which starts at ``first_idx``.

    Returns one row per window with ``keep_cols``, ``origin_idx`` and a per-step array for each
    entry in ``ranks``. If ``actuals_col`` names an array column, ``actual`` holds its values on the
    forecast days, padded with nulls. An optional ``EFFECT`` column adjusts each row's predictions.
    """
    spec = model.spec
    dtypes = dict(df.dtypes)
    fields = {name: dtypes[name] for name in keep_cols} | {"origin_idx": "int"}
    fields |= {"actual": "array<bigint>"} if actuals_col else {}
    fields |= dict.fromkeys(ranks, "array<double>")
    effect_cols = [EFFECT] if EFFECT in dtypes else []

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["counts"]
            first_idx = batch["first_idx"].to_numpy()
            for slices in ListSlices.of(counts, spec.history).chunks(
                _CHUNK_STEPS // spec.horizon + 1
            ):
                origin_idx = first_idx[slices.row] + slices.position + spec.history - 1
                effects = (_to_matrix(batch[name])[slices.row] for name in effect_cols)
                history = slices.values(counts, spec.history)
                preds = predict_quantiles(model, history, origin_idx, *effects)
                columns = [batch[name].take(slices.row) for name in keep_cols]
                columns.append(pa.array(origin_idx, pa.int32()))
                if actuals_col:
                    columns.append(_extract_actuals(batch[actuals_col], slices, spec))
                columns.extend(to_list_array(preds[rank]) for rank in ranks.values())
                yield pa.record_batch(columns, names=list(fields))

    cols = dict.fromkeys(
        [*keep_cols, "first_idx", "counts", actuals_col or "counts", *effect_cols]
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    return df.select(*cols).mapInArrow(score_partition, schema)


def sum_per_menu(
    df: DataFrame,
    models: Sequence[Forecaster],
    metric_fn: Callable[[np.ndarray, WindowBatch], np.ndarray],
    target_days: int = 0,
) -> DataFrame:
    """Sum point forecast metrics inside the scoring task and return (menu, windows, sums).

    Includes every history window followed by ``target_days`` observed days. ``metric_fn`` receives
    forecasts of shape (model, window, step) and returns one row of metrics per window.
    """
    spec = models[0].spec
    length = spec.history + target_days
    effect_cols = [EFFECT] if EFFECT in df.columns else []

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["counts"]
            first_idx = batch["first_idx"].to_numpy()
            sums = 0
            for slices in ListSlices.of(counts, length).chunks(
                _CHUNK_STEPS // spec.horizon + 1
            ):
                origin_idx = first_idx[slices.row] + slices.position + spec.history - 1
                history, targets = np.hsplit(
                    slices.values(counts, length), [spec.history]
                )
                effects = [_to_matrix(batch[name])[slices.row] for name in effect_cols]
                preds = (
                    predict_quantiles(model, history, origin_idx, *effects)
                    for model in models
                )
                point_forecasts = np.stack(
                    [pred[spec.median_position] for pred in preds]
                )
                metrics = metric_fn(
                    point_forecasts, WindowBatch(history, targets, origin_idx)
                )
                sums += np.column_stack(
                    [np.bincount(slices.row, m, len(batch)) for m in metrics.T]
                )
            yield batch.select(["menu", "windows"]).append_column(
                "sums", to_list_array(sums)
            )

    inputs = df.filter(f"days >= {length}").selectExpr(
        "menu",
        "first_idx",
        "counts",
        f"bigint(days - {length - 1}) AS windows",
        *effect_cols,
    )
    return inputs.mapInArrow(
        aggregate_partition, "menu string, windows bigint, sums array<double>"
    )


def weekday_sums(series: DailySeries, model: Forecaster) -> DataFrame:
    """Sum the point forecasts of all windows by weekday (Monday first) and return (menu, sums)."""
    first_weekday = series.span.first.weekday() if series.span.first else 0

    def sum_by_weekday(forecasts: np.ndarray, windows: WindowBatch) -> np.ndarray:
        time_idx = windows.origin_idx[:, None] + np.arange(1, model.spec.horizon + 1)
        bins = 7 * np.arange(windows.size)[:, None] + (first_weekday + time_idx) % 7
        return np.bincount(bins.ravel(), forecasts.ravel(), 7 * windows.size).reshape(
            -1, 7
        )

    return sum_per_menu(series.frame, [model], sum_by_weekday).drop("windows")


def flatten_forecasts(scored: DataFrame, span: DateSpan) -> DataFrame:
    """Explode windows by ``step``, adding ``time_idx``, ``origin_date`` and ``forecast_date``."""
    array_cols = [name for name, dtype in scored.dtypes if dtype.startswith("array")]
    exploded = scored.selectExpr(
        "*", f"posexplode_outer({array_cols[0]}) AS (position, leading)"
    )
    return exploded.select(
        *(name for name in scored.columns if name not in array_cols),
        F.expr("position + 1 AS step"),
        F.expr("origin_idx + position + 1 AS time_idx"),
        span.date_of("origin_idx").alias("origin_date"),
        span.date_of("origin_idx + position + 1").alias("forecast_date"),
        *(F.expr(f"{name}[position] AS {name}") for name in array_cols),
    )


def mark_future(forecasts: DataFrame, span: DateSpan) -> DataFrame:
    """Add an ``is_future`` flag for forecast days after the last sale."""
    return forecasts.withColumn("is_future", F.col("time_idx") > span.last_idx)


def forecast_next(
    series: DailySeries,
    model: Forecaster,
    ranks: Ranks,
    keep_cols: Sequence[str] = ("menu",),
) -> DataFrame:
    """Forecast beyond the last sale from each series' latest history, skipping short series."""
    scored = score_windows(
        series.last_days(model.spec.history), model, ranks, keep_cols
    )
    return flatten_forecasts(scored, series.span)


def forecast_overlapping(
    series: DailySeries,
    model: Forecaster,
    ranks: Ranks,
    keep_cols: Sequence[str] = ("menu",),
) -> DataFrame:
    """Forecast the days after the last sale from every window whose horizon includes them."""
    scored = score_windows(
        series.last_days(model.spec.window_days - 1), model, ranks, keep_cols
    )
    return future_rows(mark_future(flatten_forecasts(scored, series.span), series.span))


@dataclass(frozen=True)
class RecursiveModel:
    """Extends a model's horizon to ``days`` by feeding its point forecasts back as history.

    Only the median is returned, as other quantiles would ignore the error in the fed-back values.
    """

    inner: Forecaster
    days: int

    @property
    def spec(self) -> SeriesSpec:
        return replace(self.inner.spec, horizon=self.days, levels=(0.5,))

    def predict(self, history: np.ndarray, origin_idx: np.ndarray) -> np.ndarray:
        spec = self.inner.spec
        values = history
        for offset in range(0, self.days, spec.horizon):
            preds = predict_quantiles(
                self.inner, values[:, offset:], origin_idx + offset
            )
            values = np.hstack([values, preds[spec.median_position]])
        return values[None, :, spec.history : spec.history + self.days]
