"""Out-of-sample backtests for the trailing-mean model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.metrics import mae, rmse
from demandcast.models.trailing_mean import residuals
from demandcast.operators.ordering import preview
from demandcast.operators.quantiles import quantiles_from_histogram
from demandcast.operators.series import DailySeries
from demandcast.settings import SeriesSpec


def rolling_origin_backtest(
    series: DailySeries,
    spec: SeriesSpec,
    days_back: Sequence[int] = (7, 14, 21, 28),
    band: tuple[float, float] = (0.1, 0.9),
) -> DataFrame:
    """Refit and evaluate the model at each cutoff, ``days_back`` days before the last sale.

    Each residual is counted once, under the earliest cutoff that can train on it. Only the
    aggregated counts are replicated for later cutoffs.
    """
    if min(days_back) < spec.horizon:
        raise ValueError(
            f"every cutoff needs {spec.horizon} later days to be judged on"
        )
    cutoffs = sorted({series.span.last_idx - days for days in days_back})
    cutoffs_sql = ", ".join(map(str, cutoffs))
    when_sql = " ".join(
        f"WHEN origin_idx <= {idx - spec.horizon} THEN {idx}" for idx in cutoffs
    )
    histogram = (
        residuals(series.frame, spec.history, spec.horizon)
        .filter(f"origin_idx <= {cutoffs[-1] - spec.horizon}")
        .groupBy(F.expr(f"CASE {when_sql} END AS earliest"), "step", "residual")
        .count()
        .selectExpr("*", f"explode(array({cutoffs_sql})) AS origin_idx")
        .filter("origin_idx >= earliest")
    )
    join_keys = ["origin_idx", "step"]
    offsets = quantiles_from_histogram(
        histogram, join_keys, "residual", (band[0], 0.5, band[1])
    )
    low, median, high = (
        f"(greatest(history_sum + quantiles[{i}], 0) / {spec.history})"
        for i in range(3)
    )
    test_df = residuals(
        series.frame, spec.history, spec.horizon, max(days_back) - spec.horizon + 1
    )
    # Broadcast the offsets, which have only one row per cutoff and step.
    return (
        test_df.join(F.broadcast(offsets), join_keys)
        .groupBy(series.span.date_of("origin_idx").alias("cutoff_date"), "step")
        .agg(
            F.expr("count(*) AS menus"),
            mae("actual", median).alias("mae"),
            rmse("actual", median).alias("rmse"),
            F.expr(f"count_if(actual BETWEEN {low} AND {high}) / count(*) AS coverage"),
        )
    )


def evaluate_history_lengths(
    series: DailySeries,
    spec: SeriesSpec,
    lengths: Sequence[int] = (7, 14, 30, 60),
    holdout_days: int = 28,
) -> DataFrame:
    """Compute the median forecast's MAE on the last ``holdout_days`` for each history length.

    All lengths are evaluated on the same windows: those with enough history for the longest.
    """
    if holdout_days < spec.horizon:
        raise ValueError(f"at least {spec.horizon} days must be held out")
    last_training_origin = series.span.last_idx - holdout_days - spec.horizon
    variants = series.frame.withColumn("history_days", F.explode(F.lit(list(lengths))))
    join_keys = ["history_days", "step"]
    histogram = (
        residuals(variants, "history_days", spec.horizon)
        .filter(f"origin_idx <= {last_training_origin}")
        .groupBy(*join_keys, "residual")
        .count()
    )
    offsets = quantiles_from_histogram(histogram, join_keys, "residual", [0.5])
    holdout_df = residuals(
        variants, "history_days", spec.horizon, holdout_days - spec.horizon + 1
    )
    test_df = holdout_df.filter(f"days_seen >= {max(lengths)}")
    # Sum errors as integers so that floating-point rounding cannot break ties.
    error_sql = "abs(greatest(history_sum + quantiles[0], 0) - history_days * actual)"
    # Broadcast the offsets, which have only one row per history length and step.
    scores = (
        test_df.join(F.broadcast(offsets), join_keys)
        .groupBy("history_days")
        .agg(
            F.expr("max(size) AS train_windows"),
            F.expr("count(*) AS points"),
            F.expr(f"sum({error_sql}) / (history_days * count(*)) AS mae"),
        )
    )
    ranked = preview(scores, ["mae", "history_days"], len(lengths))
    return ranked.selectExpr("* EXCEPT (row_no)", "row_no = 1 AS is_best")
