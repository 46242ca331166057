"""Forecast comparisons across models, gap-filling policies and late-arriving data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.cluster import get_shuffle_partitions
from demandcast.functions.metrics import mae
from demandcast.models.base import Forecaster, WindowBatch
from demandcast.models.scoring import (
    flatten_forecasts,
    point_only,
    score_windows,
    sum_per_menu,
    predict_quantiles,
)
from demandcast.operators.sales import filter_valid_sales
from demandcast.operators.series import DailySeries


def best_model_per_menu(
    series: DailySeries, models: Mapping[int, Forecaster]
) -> DataFrame:
    """Compute each model's MAE per menu and flag the best. Models are keyed by ``horizon_days``."""
    horizon = next(iter(models.values())).spec.horizon

    def sum_absolute_errors(forecasts: np.ndarray, windows: WindowBatch) -> np.ndarray:
        return np.abs(forecasts - windows.targets).sum(axis=2).T

    error_sums = sum_per_menu(
        series.frame, list(models.values()), sum_absolute_errors, horizon
    )
    errors_sql = ", ".join(
        f"struct(sums[{i}] / points AS mae, {horizon_days} AS horizon_days)"
        for i, horizon_days in enumerate(models)
    )
    return (
        error_sums.selectExpr("*", f"windows * {horizon} AS points")
        .selectExpr("menu", "points", f"posexplode(sort_array(array({errors_sql})))")
        .selectExpr(
            "menu", "col.horizon_days", "points", "col.mae", "pos = 0 AS is_best"
        )
    )


def gap_policy_errors(series: DailySeries, model: Forecaster) -> DataFrame:
    """Compute MAE and bias per step with no-sale history days zero-filled or forward-filled."""
    variants = series.with_gap_policies()
    ranks = point_only(model.spec)
    scored = score_windows(variants, model, ranks, ["gap_policy"], "actuals")
    complete_windows = scored.filter(
        f"origin_idx <= {series.span.last_idx - model.spec.horizon}"
    )
    return (
        flatten_forecasts(complete_windows, series.span)
        .groupBy("gap_policy", "step")
        .agg(
            F.expr("count(*) AS points"),
            mae("actual", "forecast").alias("mae"),
            F.expr("avg(forecast - actual) AS bias"),
        )
    )


def restated_forecasts(
    sales: DataFrame, series: DailySeries, model: Forecaster
) -> DataFrame:
    """Score windows affected by late-arriving sales, both as of the origin date and restated.

    ``sales`` must include ``received_at``. Late rows are aggregated by menu, day and delay before
    being exploded across the affected windows.
    """
    history, span = model.spec.history, series.span
    delay_sql = f"least(datediff(CAST(received_at AS DATE), sale_date), {history})"
    late_counts = (
        filter_valid_sales(sales)
        .filter("CAST(received_at AS DATE) > sale_date")
        .groupBy(
            "menu",
            span.time_idx("sale_date").alias("day"),
            F.expr(f"{delay_sql} AS delay"),
        )
        .count()
    )
    lag_sums_sql = ", ".join(
        f"sum(IF(age = {age}, count, 0))" for age in reversed(range(history))
    )
    incomplete_windows = (
        late_counts.repartition(get_shuffle_partitions(sales.sparkSession), "menu")
        .selectExpr("*", "explode(sequence(0, delay - 1)) AS age")
        .groupBy("menu", F.expr("day + age AS origin"))
        .agg(
            F.expr("sum(count) AS late_units"),
            F.expr(f"array({lag_sums_sql}) AS missing"),
        )
    )
    windows = (
        incomplete_windows.join(series.frame, "menu")
        .filter(f"origin BETWEEN first_idx + {history - 1} AND {span.last_idx}")
        .selectExpr(
            "menu",
            "origin",
            "late_units",
            "missing",
            f"slice(counts, origin - first_idx - {history - 2}, {history}) AS history",
        )
    )

    def predict_total(histories: np.ndarray, origin_idx: np.ndarray) -> np.ndarray:
        preds = predict_quantiles(model, histories, origin_idx)
        return preds[model.spec.median_position].sum(axis=1)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            origin_idx = batch["origin"].to_numpy()
            full_history, missing = (
                batch[name].flatten().to_numpy().reshape(-1, history).astype(np.float64)
                for name in ("history", "missing")
            )
            yield (
                batch.select(["menu", "origin", "late_units"])
                .append_column(
                    "known_total", predict_total(full_history - missing, origin_idx)
                )
                .append_column(
                    "restated_total", predict_total(full_history, origin_idx)
                )
            )

    schema = "menu string, origin int, late_units bigint, known_total double, restated_total double"
    scored = windows.mapInArrow(score_partition, schema).withColumn(
        "origin", span.date_of("origin")
    )
    return scored.withColumnRenamed("origin", "origin_date")
