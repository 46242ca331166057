"""Transformations for published forecast tables, which have one row per window and step.

Windows overlap and runs are repeated, so a menu and date usually has several versions. They are
ordered by ``origin_date``, then ``forecast_id``, and the latest one is the current forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.cluster import materialize
from demandcast.functions.numbers import finite_or_null, finite_sql
from demandcast.operators.calendar import DateSpan
from demandcast.operators.ordering import (
    assign_range_slices,
    repartition_by_slice,
    preceding_sum_sql,
)
from demandcast.operators.sales import get_sales_span

VERSION_COLUMNS = ("origin_date", "forecast_id")

_USABLE_PREDICATE = f"menu IS NOT NULL AND forecast_date IS NOT NULL AND {finite_sql('predicted_quantity')}"


def usable_rows(forecast_rows: DataFrame) -> DataFrame:
    """Keep rows with a menu, a date and a finite forecast, and set non-finite bounds to null."""
    bounds = {name: finite_or_null(name) for name in ("p10", "p90")}
    return forecast_rows.filter(_USABLE_PREDICATE).withColumns(bounds)


def unusable_rows(forecast_rows: DataFrame) -> DataFrame:
    """Return the rows rejected by ``usable_rows``, with a ``reason`` column."""
    reason = """CASE WHEN menu IS NULL THEN 'no_menu' WHEN forecast_date IS NULL THEN 'no_date'
        ELSE 'no_value' END"""
    return forecast_rows.filter(f"NOT ({_USABLE_PREDICATE})").withColumn(
        "reason", F.expr(reason)
    )


def usable_forecasts(forecast_rows: DataFrame) -> DataFrame:
    """Deduplicate ``usable_rows``, assuming rows with the same ``forecast_id`` are identical."""
    # Including menu in the keys keeps this a hash aggregate; the dates allow predicate pushdown.
    return usable_rows(forecast_rows).dropDuplicates(
        ["menu", "forecast_date", *VERSION_COLUMNS]
    )


def filter_valid_bands(forecasts: DataFrame) -> DataFrame:
    """Keep forecasts with finite bounds and ``p10 <= p90``."""
    return forecasts.filter(f"{finite_sql('p10', 'p90')} AND p10 <= p90")


def with_lead_days(forecasts: DataFrame) -> DataFrame:
    """Add ``lead_days``: days from the window's last history date to the forecast date."""
    return forecasts.withColumn(
        "lead_days", F.expr("datediff(forecast_date, origin_date)")
    )


def future_forecasts(forecasts: DataFrame, sales_span: DateSpan) -> DataFrame:
    """Keep forecasts dated after the last sale."""
    return forecasts.filter(sales_span.ends_before("forecast_date"))


def usable_future_forecasts(forecast_rows: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the ``usable_forecasts`` dated after the last sale in ``sales``."""
    return future_forecasts(usable_forecasts(forecast_rows), get_sales_span(sales))


def current_forecasts(forecasts: DataFrame, *value_cols: str) -> DataFrame:
    """Return the latest version per menu and date, with ``value_cols``. Tolerates duplicates."""
    latest_version = F.expr(
        f"max(struct({', '.join([*VERSION_COLUMNS, *value_cols])})) AS newest"
    )
    latest_forecasts = forecasts.groupBy("menu", "forecast_date").agg(latest_version)
    return latest_forecasts.select("menu", "forecast_date", "newest.*")


def compute_revisions(forecasts: DataFrame) -> DataFrame:
    """Summarise the changes between consecutive forecast versions per menu and date.

    Versions are compared within range slices of bounded size and then across slice boundaries,
    so even a menu and date with very many reruns is distributed across tasks.
    """
    keys = ("menu", "forecast_date")
    sliced = assign_range_slices(
        forecasts.select(*keys, *VERSION_COLUMNS, "predicted_quantity"),
        [*keys, *VERSION_COLUMNS],
    )
    slice_window = f"OVER (PARTITION BY menu, forecast_date, slice_no ORDER BY {', '.join(VERSION_COLUMNS)})"
    versions = repartition_by_slice(sliced).selectExpr(
        *keys,
        "slice_no",
        "predicted_quantity AS value",
        f"lag(predicted_quantity) {slice_window} AS previous",
        f"lead(predicted_quantity) {slice_window} AS next",
    )
    slice_stats = versions.groupBy(*keys, "slice_no").agg(
        F.expr("count(*) AS versions"),
        F.expr("max(IF(previous IS NULL, value, NULL)) AS first_value"),
        F.expr("max(IF(next IS NULL, value, NULL)) AS last_value"),
        F.expr("coalesce(sum(abs(value - previous)), 0D) AS moved"),
        F.expr("max(abs(value - previous)) AS largest_change"),
    )
    prev_slice_value = (
        "lag(last_value) OVER (PARTITION BY menu, forecast_date ORDER BY slice_no)"
    )
    return (
        slice_stats.withColumn("edge", F.expr(f"abs(first_value - {prev_slice_value})"))
        .groupBy(*keys)
        .agg(
            F.expr("sum(versions) AS versions"),
            F.expr("min_by(first_value, slice_no) AS first_quantity"),
            F.expr("max_by(last_value, slice_no) AS last_quantity"),
            F.expr(
                "try_divide(sum(moved + nvl(edge, 0D)), sum(versions) - 1) AS mean_change"
            ),
            F.expr("max(greatest(largest_change, edge)) AS largest_change"),
        )
    )


def band_series(forecasts: DataFrame, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Return each menu's forecasts as chart points, numbered by date and version.

    Points are numbered within range slices of bounded size. For a menu that spans several slices,
    each slice gets a row offset and the next slice's first date, so no task processes all of a
    large menu. The result is sorted by ``cluster_by``, then menu. The ``cluster_by`` columns must
    depend only on the menu.
    """
    menu_keys = [*cluster_by, "menu"]
    value_cols = ("predicted_quantity", "p10", "p90")
    order_cols = [*menu_keys, "forecast_date", *VERSION_COLUMNS]
    points = materialize(
        assign_range_slices(forecasts.select(*order_cols, *value_cols), order_cols)
    )
    slice_boundaries = (
        points.groupBy("menu", "slice_no")
        .agg(F.expr("count(*) AS size"), F.expr("min(forecast_date) AS first_date"))
        .selectExpr(
            "menu",
            "slice_no",
            f"{preceding_sum_sql('size', ['menu'], ['slice_no'])} AS before",
            "lead(first_date) OVER (PARTITION BY menu ORDER BY slice_no) AS goes_on",
        )
        .filter("before > 0 OR goes_on IS NOT NULL")
    )
    slice_window = Window.partitionBy(*menu_keys, "slice_no").orderBy(
        "forecast_date", *VERSION_COLUMNS
    )
    next_date = F.coalesce(F.lead("forecast_date").over(slice_window), "goes_on")
    # Safe to broadcast: at most two boundary rows per slice.
    return (
        repartition_by_slice(points)
        .join(F.broadcast(slice_boundaries), ["menu", "slice_no"], "left")
        .select(
            *menu_keys,
            (F.expr("coalesce(before, 0)") + F.row_number().over(slice_window)).alias(
                "point_no"
            ),
            "forecast_date",
            "origin_date",
            *value_cols,
            (~next_date.eqNullSafe(F.col("forecast_date"))).alias("is_current"),
        )
    )
