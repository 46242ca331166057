"""Build panel data with one row per menu and day, gap-filled or extended with future dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.calendar import DateSpan, future_dates, with_time_index
from demandcast.operators.menus import distinct_menus, encode_menus
from demandcast.operators.quality import require_non_null
from demandcast.operators.sales import DailyCounts
from demandcast.settings import SeriesSpec, require_positive


def build_future_grid(menus: DataFrame, span: DateSpan, days: int) -> DataFrame:
    """Expand each row of ``menus`` to the ``days`` dates after the span, as ``panel_date``."""
    require_positive(days=days)
    return menus.withColumn("panel_date", F.explode(future_dates(span, days)))


def mark_placeholders(grid: DataFrame) -> DataFrame:
    """Add a zero quantity, an ``is_future`` flag and a midnight timestamp to future rows."""
    return grid.selectExpr(
        "*",
        "0L AS sold_quantity",
        "true AS is_future",
        "CAST(panel_date AS TIMESTAMP_NTZ) AS future_ts",
    )


def extend_panel(daily: DataFrame, placeholders: DataFrame) -> DataFrame:
    """Union historical daily counts with future placeholder rows."""
    renamed = daily.withColumnRenamed("sale_date", "panel_date")
    history = renamed.withColumn("is_future", F.lit(False))
    return history.unionByName(placeholders, allowMissingColumns=True)


def future_rows(panel: DataFrame) -> DataFrame:
    """Select placeholders by ``is_future``, since historical rows can also have zero sales."""
    return panel.filter("is_future")


def forecast_panel(
    daily: DailyCounts, dictionary: DataFrame, future_days: int
) -> DataFrame:
    """Build the scoring input: history and placeholders for all menus, with ids and time indices.

    Fails at execution time if a menu is missing from the dictionary.
    """
    grid = build_future_grid(distinct_menus(daily.frame), daily.span, future_days)
    panel = encode_menus(extend_panel(daily.frame, mark_placeholders(grid)), dictionary)
    validated = require_non_null(panel, ["menu_id"], among="is_future")
    return with_time_index(validated, daily.span, "panel_date").select(
        "menu",
        "panel_date",
        "menu_id",
        "time_idx",
        "sold_quantity",
        "is_future",
        "future_ts",
    )


def panel_overview(panel: DataFrame, spec: SeriesSpec, batch_size: int) -> DataFrame:
    """Return a one-row summary of the scoring input, or no rows if the panel is empty."""
    menu_stats = panel.groupBy("menu").agg(
        F.expr("min(panel_date) AS first_date"),
        F.expr("max(IF(is_future, NULL, panel_date)) AS last_date"),
        F.expr("max(time_idx) AS max_time_idx"),
        F.expr("count_if(NOT is_future) AS history_rows"),
        F.expr("count_if(is_future) AS future_rows"),
        F.expr("sum(sold_quantity) AS units"),
        F.expr(
            "max(time_idx) - min(time_idx) + 1 - count_if(is_future) AS series_days"
        ),
    )
    window_count = f"sum(greatest(series_days - {spec.history - 1}, 0))"
    return menu_stats.selectExpr(
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
        "max(max_time_idx) AS max_time_idx",
        "count(*) AS menus",
        f"count_if(series_days < {spec.history}) AS menus_too_new",
        "sum(units) AS units",
        "sum(history_rows) AS history_rows",
        "sum(future_rows) AS future_rows",
        f"{window_count} AS windows",
        f"({window_count} + {batch_size - 1}) DIV {batch_size} AS batches",
    ).filter("menus > 0")


def fill_gaps(daily: DailyCounts) -> DataFrame:
    """Zero-fill and forward-fill missing days from each menu's first sale to the end of the span.

    Each sale date is exploded into the days until the menu's next sale, avoiding a date grid join.
    """
    next_sale_date = "lead(sale_date) OVER (PARTITION BY menu ORDER BY sale_date)"
    intervals = daily.frame.selectExpr(
        "*",
        f"coalesce({next_sale_date}, date_add({daily.span.last_sql}, 1)) AS next_sale",
    )
    exploded = intervals.selectExpr(
        "*", "explode(sequence(0, datediff(next_sale, sale_date) - 1)) AS age"
    )
    return exploded.select(
        "menu",
        F.expr("date_add(sale_date, age) AS sale_date"),
        daily.span.time_idx("date_add(sale_date, age)").alias("time_idx"),
        F.expr("age > 0 AS is_gap"),
        F.expr("IF(age > 0, 0L, sold_quantity) AS zero_filled"),
        F.expr("sold_quantity AS forward_filled"),
    )
