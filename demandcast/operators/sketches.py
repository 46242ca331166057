"""Approximate aggregates using mergeable sketches; tasks shuffle fixed-size summaries, not rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.cluster import coalesce_for_sketches, materialize
from demandcast.operators.calendar import full_calendar, time_bounds
from demandcast.operators.sales import filter_valid_sales

# 2 ** 14 registers give distinct counts a standard error of about 0.8%.
_HLL_BITS = 14


def estimate_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    levels: Sequence[float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return (group_col, quantile_level, size, quantile), with ranks accurate to ``rank_error``."""
    levels_sql = f"array({', '.join(f'{level}D' for level in levels)})"
    estimates = df.groupBy(group_col).agg(
        F.expr("count(*) AS size"),
        F.expr(
            f"percentile_approx({value_col}, {levels_sql}, {math.ceil(1 / rank_error)}) AS estimates"
        ),
    )
    return estimates.selectExpr(group_col, "size", "posexplode(estimates)").selectExpr(
        group_col, f"{levels_sql}[pos] AS quantile_level", "size", "col AS quantile"
    )


def active_menus(sales: DataFrame, window_days: int) -> DataFrame:
    """Compute exact units and approximate distinct menus over each day's trailing ``window_days``.

    Each day is sketched once and the sketches are merged, so sales are not duplicated per window.
    """
    # Hash names first because the sketch ignores empty strings, which are valid menu names.
    sketch = F.expr(f"hll_sketch_agg(xxhash64(menu), {_HLL_BITS}) AS sketch")
    grouped = coalesce_for_sketches(filter_valid_sales(sales)).groupBy("sale_date")
    daily_sketches = materialize(grouped.agg(F.expr("count(*) AS sold"), sketch))
    offsets_sql = f"explode(sequence(0, {window_days - 1})) AS age"
    rolling_totals = (
        daily_sketches.selectExpr("*", offsets_sql)
        .groupBy(F.expr("date_add(sale_date, age) AS calendar_date"))
        .agg(
            F.expr("sum(sold) AS sold"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS menus"),
        )
    )
    calendar = full_calendar(sales.sparkSession, time_bounds(daily_sketches))
    # Safe to broadcast: both sides have at most one row per day.
    return calendar.join(
        F.broadcast(rolling_totals), "calendar_date", "left"
    ).selectExpr(
        "calendar_date",
        "coalesce(sold, 0) AS units",
        "coalesce(menus, 0) AS active_menus",
    )


def estimate_best_sellers(
    sales: DataFrame, share: float = 0.01, error: float = 0.002
) -> DataFrame:
    """Find menus with at least ``share`` of each month's units, using a frequent-items sketch.

    No such menu is missed, none below ``share - error`` appears, and ``estimated_units`` is off
    by at most ``error`` times the month's units.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    # A sketch with m entries has an error of at most 3.5 / m of the row count. Sizing it for half
    # the allowed error lets a threshold of ``share - error / 2`` satisfy both guarantees, and at
    # most ``top_k`` menus can pass that threshold.
    sketch_size = math.ceil(3.5 / (error / 2))
    top_k = math.ceil(1 / (share - error))
    monthly_top = (
        coalesce_for_sketches(filter_valid_sales(sales))
        .groupBy(F.expr("trunc(sale_date, 'month') AS sale_month"))
        .agg(
            F.expr("count(*) AS month_units"),
            F.expr(
                f"approx_top_k(menu, {top_k}, {max(sketch_size, top_k)}) AS leaders"
            ),
        )
    )
    return (
        monthly_top.selectExpr(
            "sale_month", "month_units", "inline(leaders) AS (menu, estimated_units)"
        )
        .filter(f"estimated_units >= month_units * {share - error / 2}D")
        .select("sale_month", "menu", "month_units", "estimated_units")
    )
