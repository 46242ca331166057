"""Simple exponential smoothing: a baseline that needs only one day of history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from demandcast.operators.series import DailySeries

ALPHAS = (0.05, 0.1, 0.2, 0.5)


def smoothed_levels(series: DailySeries, alphas: Sequence[float] = ALPHAS) -> DataFrame:
    """Compute the final smoothed level and one-step-ahead RMSE for each menu and alpha."""
    if not all(0 < alpha <= 1 for alpha in alphas):
        raise ValueError(f"smoothing rates must lie in (0, 1], got {tuple(alphas)}")
    alphas_sql = (
        f"explode(array({', '.join(f'{alpha}D' for alpha in alphas)})) AS alpha"
    )
    smoothing_sql = """aggregate(
        counts,
        struct(double(counts[0]) AS level, 0D AS squares),
        (state, count) -> struct(
            alpha * count + (1 - alpha) * state.level AS level,
            state.squares + (count - state.level) * (count - state.level) AS squares))"""
    return (
        series.frame.selectExpr("menu", "days", "counts", alphas_sql)
        .selectExpr("menu", "alpha", "days", f"{smoothing_sql} AS state")
        .selectExpr(
            "menu",
            "alpha",
            "days AS series_days",
            "state.level AS forecast",
            "sqrt(try_divide(state.squares, days - 1)) AS rmse",
        )
    )
