"""Aggregate individual unit sales into counts per menu and day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.cluster import materialize
from demandcast.errors import SchemaError
from demandcast.functions.dates import event_date, weekday_name
from demandcast.operators.calendar import DateSpan, full_calendar, time_bounds
from demandcast.sources.tables import enforce_schema

_ITEM_TYPES = ("string", "bigint", "int", "smallint", "tinyint")


def as_sales(events: DataFrame, time_col: str, item_col: str) -> DataFrame:
    """Convert a table with time and item columns to the sales schema (sold_at, menu)."""
    validated = enforce_schema(events, {time_col: "timestamp_ntz"}, "time column")
    item_type = dict(events.dtypes).get(item_col, "missing")
    if item_type not in _ITEM_TYPES:
        raise SchemaError(
            f"item column: {item_col} is {item_type}, expected text or whole numbers"
        )
    return validated.select(time_col, validated[item_col].cast("string")).toDF(
        "sold_at", "menu"
    )


def drop_null_rows(df: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows with a null in ``required_cols``; unlike ``dropna``, this allows filter pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    """Keep rows that have both a timestamp and a menu, and add ``sale_date``."""
    return drop_null_rows(sales, "sold_at", "menu").withColumn(
        "sale_date", event_date("sold_at")
    )


def get_rejected_sales(sales: DataFrame) -> DataFrame:
    """Return the rows that ``filter_valid_sales`` drops, with a rejection ``reason``."""
    return sales.filter("sold_at IS NULL OR menu IS NULL").withColumn(
        "reason", F.expr("IF(sold_at IS NULL, 'no_time', 'no_menu')")
    )


def get_sales_span(sales: DataFrame) -> DateSpan:
    """Return the date range of valid sales, using one scan and no wide shuffle."""
    return time_bounds(drop_null_rows(sales, "menu"), "sold_at")


def daily_counts(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate valid sales to (menu, sale_date, sold_quantity), plus any ``extra_aggs``.

    Each task partially aggregates its rows before the shuffle. Even the best-selling menu ends up
    with at most one row per calendar day, which prevents skew in downstream steps.
    """
    grouped = filter_valid_sales(sales).groupBy("menu", "sale_date")
    return grouped.agg(F.expr("count(*) AS sold_quantity"), *extra_aggs)


def to_unit_counts(sales: DataFrame, *extra_exprs: str) -> DataFrame:
    """Map each valid sale to a daily count of 1, so one aggregation can add it to stored counts."""
    return filter_valid_sales(sales).selectExpr(
        "menu", "sale_date", "1L AS sold_quantity", *extra_exprs
    )


def add_counts(counts: DataFrame, *extra_aggs: str) -> DataFrame:
    """Sum daily counts by menu and day, along with any SQL aggregates in ``extra_aggs``."""
    agg_exprs = map(F.expr, ["sum(sold_quantity) AS sold_quantity", *extra_aggs])
    return counts.groupBy("menu", "sale_date").agg(*agg_exprs)


@dataclass(frozen=True)
class DailyCounts:
    """Daily counts and the date range of the underlying sales."""

    frame: DataFrame
    span: DateSpan

    @classmethod
    def of(cls, sales: DataFrame) -> DailyCounts:
        """Build single-use counts; a separate scan for the span is cheaper than materializing."""
        return cls(daily_counts(sales), get_sales_span(sales))

    @classmethod
    def materialized(cls, sales: DataFrame) -> DailyCounts:
        """Materialize the counts for reuse, so the sales are scanned only once."""
        frame = materialize(daily_counts(sales))
        return cls(frame, time_bounds(frame))


def aggregate_sales_by_day(sales: DataFrame, future_days: int) -> DataFrame:
    """Return zero-filled daily unit and distinct menu counts for the history plus ``future_days``."""
    agg_exprs = F.expr("sum(sold_quantity) AS units"), F.expr("count(*) AS menus")
    daily_totals = materialize(daily_counts(sales).groupBy("sale_date").agg(*agg_exprs))
    span = time_bounds(daily_totals)
    calendar = full_calendar(sales.sparkSession, span.extended(future_days))
    # Safe to broadcast: both sides have at most one row per day.
    return calendar.join(
        F.broadcast(daily_totals), F.expr("calendar_date = sale_date"), "left"
    ).select(
        "calendar_date",
        "time_idx",
        weekday_name("weekday(calendar_date)").alias("weekday_name"),
        F.expr("coalesce(units, 0) AS units"),
        F.expr("coalesce(menus, 0) AS menus"),
        span.ends_before("calendar_date").alias("is_future"),
    )
