"""Build the datasets for the weekly, monthly, yearly and weekday reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.cluster import materialize
from demandcast.functions.dates import WEEKDAYS, weekday_name
from demandcast.operators.calendar import DateSpan, time_bounds
from demandcast.operators.forecasts import (
    VERSION_COLUMNS,
    current_forecasts,
    future_forecasts,
)
from demandcast.operators.ordering import number_rows, preview
from demandcast.operators.sales import get_sales_span, filter_valid_sales
from demandcast.settings import REPORT_DAYS

_WEEKDAY_NUMBERS = range(len(WEEKDAYS))


@dataclass(frozen=True)
class ForecastReportData:
    """Future forecasts, materialized for reuse across reports.

    Every report starts on ``span.first``, the earliest date that has a forecast.
    """

    frame: DataFrame
    span: DateSpan

    @classmethod
    def of(cls, future_df: DataFrame) -> ForecastReportData:
        frame = materialize(future_df)
        return cls(frame, time_bounds(frame, "forecast_date"))

    def horizon_slice(self, days: int) -> DataFrame:
        """Return the forecasts for the first ``days`` days."""
        return self.frame.filter(
            f"forecast_date < date_add({self.span.first_sql}, {days})"
        )

    def by_report(
        self, df: DataFrame | None = None, reports: Mapping[str, int] = REPORT_DAYS
    ) -> DataFrame:
        """Explode ``df`` (default: ``frame``) to one row per ``report`` covering each row's date."""
        report_structs = ", ".join(
            f"struct('{name}', {days})" for name, days in reports.items()
        )
        exploded = (self.frame if df is None else df).selectExpr(
            "*", f"inline(array({report_structs})) AS (report, report_days)"
        )
        return exploded.filter(
            f"datediff(forecast_date, {self.span.first_sql}) < report_days"
        )


def date_menu_cells(
    forecasts: DataFrame, version_cols: Sequence[str] = VERSION_COLUMNS
) -> DataFrame:
    """Return the count, sum and current value of the overlapping forecasts per menu and date."""
    current_sql = (
        f"max(struct({', '.join(version_cols)}, predicted_quantity)).predicted_quantity"
    )
    return forecasts.groupBy("menu", "forecast_date").agg(
        F.expr("count(*) AS forecasts"),
        F.expr("sum(predicted_quantity) AS summed_quantity"),
        F.expr(f"{current_sql} AS current_quantity"),
    )


def report_columns(cells: DataFrame) -> DataFrame:
    """Return (report, menu, column_no), numbering each report's menus from 1 in code-point order."""
    menus = cells.select("report", "menu").distinct()
    return number_rows(menus, ["menu"], "column_no", start=1, within="report")


def demand_totals(future_df: DataFrame) -> DataFrame:
    """Compute total demand and the peak day per report and menu, using current forecasts only."""
    peak_date_sql = "min(struct(-predicted_quantity, forecast_date)).forecast_date"
    return (
        ForecastReportData.of(current_forecasts(future_df, "predicted_quantity"))
        .by_report()
        .groupBy("report", "menu")
        .agg(
            F.expr("int(count(*)) AS days_covered"),
            F.expr("count(*) = max(report_days) AS is_complete"),
            F.expr("sum(predicted_quantity) AS total_quantity"),
            F.expr(f"{peak_date_sql} AS peak_date"),
            F.expr("max(predicted_quantity) AS peak_quantity"),
        )
    )


def preview_forecasts(future_df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` forecasts, each with the overall row count and date range."""
    sort_cols = ["forecast_date", "menu", "forecast_id"]
    forecasts = materialize(
        future_df.select("forecast_id", "menu", "forecast_date", "predicted_quantity")
    )
    stats = forecasts.selectExpr("count(*)", "min(forecast_date)", "max(forecast_date)")
    row_count, *date_bounds = stats.collect()[0]
    span = DateSpan(*date_bounds)
    return preview(forecasts, sort_cols, num_rows).selectExpr(
        "*",
        f"{row_count}L AS future_rows",
        f"{span.first_sql} AS first_date",
        f"{span.last_sql} AS last_date",
    )


def top_menus(future_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the highest current forecasts per date, with that date's total across all menus.

    Spark limits each task to the ``top_n`` rows per date before the shuffle. The totals come from
    a separate aggregation with one row per day, so no task has to process all rows for a date.
    """
    current = current_forecasts(future_df, "predicted_quantity")
    totals = current.groupBy("forecast_date").agg(
        F.expr("sum(predicted_quantity) AS day_total")
    )
    rank_sql = "row_number() OVER (PARTITION BY forecast_date ORDER BY predicted_quantity DESC, menu)"
    return (
        current.withColumn("place", F.expr(rank_sql))
        .filter(f"place <= {top_n}")
        .join(F.broadcast(totals), "forecast_date")
        .select("forecast_date", "place", "menu", "predicted_quantity", "day_total")
    )


@dataclass(frozen=True)
class WeekdaySummary:
    """Summed forecasts by weekday and menu.

    ``menus`` holds (menu, column_no, sums), with seven sums ordered Monday to Sunday. ``totals``
    holds the weekday totals across all ``menu_count`` menus.
    """

    menus: DataFrame
    menu_count: int
    totals: list[float]

    @classmethod
    def of(cls, forecasts: DataFrame) -> WeekdaySummary:
        sum_exprs = (
            f"sum(IF(weekday = {day}, predicted_quantity, 0D))"
            for day in _WEEKDAY_NUMBERS
        )
        menu_sums = (
            forecasts.withColumn("weekday", F.weekday("forecast_date"))
            .groupBy("menu")
            .agg(F.expr(f"array({', '.join(sum_exprs)}) AS sums"))
        )
        return cls.of_sums(menu_sums)

    @classmethod
    def of_sums(cls, menu_sums: DataFrame) -> WeekdaySummary:
        """Build a summary from one (menu, sums) row per menu."""
        menus = number_rows(menu_sums, ["menu"], "column_no", start=1)
        totals = (f"coalesce(sum(sums[{day}]), 0D)" for day in _WEEKDAY_NUMBERS)
        menu_count, *totals = menus.selectExpr("count(*)", *totals).collect()[0]
        return cls(menus, menu_count, totals)

    def cells(self) -> DataFrame:
        """Return one row per menu and weekday, including the weekday's total."""
        exploded = self.menus.selectExpr(
            "*", "posexplode(sums) AS (weekday_no, summed_quantity)"
        )
        return exploded.select(
            weekday_name("weekday_no").alias("weekday_name"),
            "menu",
            "weekday_no",
            "summed_quantity",
            F.get(F.lit(self.totals), "weekday_no").alias("weekday_total"),
        )

    def with_total_column(self, label: str = "Total") -> DataFrame:
        """Append the totals to ``menus`` as a report column, separate from any menu named ``label``."""
        total = self.menus.sparkSession.range(0, 1, 1, 1).select(
            F.lit(label).alias("menu"),
            F.lit(self.totals).alias("sums"),
            F.lit(self.menu_count + 1).alias("column_no"),
        )
        return self.menus.unionByName(total)


def weekday_patterns(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compare mean sales with the mean future forecast by weekday, for each menu with sales.

    Days without a sale count as 0. Day counts come from date arithmetic, so no series is built.
    """
    span = get_sales_span(sales)
    weekday_counts_sql = ", ".join(
        f"count_if(weekday(sale_date) = {day})" for day in _WEEKDAY_NUMBERS
    )
    days_to_first = "pmod(weekday_no - weekday(first_date), 7)"
    history = (
        filter_valid_sales(sales)
        .groupBy("menu")
        .agg(
            F.expr("min(sale_date) AS first_date"),
            F.expr(f"array({weekday_counts_sql}) AS sold"),
        )
        .selectExpr(
            "menu", "first_date", "posexplode_outer(sold) AS (weekday_no, units)"
        )
        .withColumn(
            "history_days",
            F.expr(
                f"int((datediff({span.last_sql}, first_date) - {days_to_first} + 7) DIV 7)"
            ),
        )
    )
    forecast_stats = (
        current_forecasts(future_forecasts(forecasts, span), "predicted_quantity")
        .groupBy("menu", F.weekday("forecast_date").alias("weekday_no"))
        .agg(
            F.expr("count(*) AS forecasts"),
            F.expr("avg(predicted_quantity) AS forecast_mean"),
        )
    )
    return history.join(forecast_stats, ["menu", "weekday_no"], "left").select(
        "menu",
        weekday_name("weekday_no").alias("weekday_name"),
        "history_days",
        F.expr("try_divide(units, history_days) AS history_mean"),
        F.expr("int(coalesce(forecasts, 0)) AS forecast_days"),
        "forecast_mean",
    )


def trend_series(forecasts: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute the mean forecast per key and its 95% confidence interval (null for one point)."""
    mean = "avg(predicted_quantity)"
    margin = "try_divide(1.96D * stddev_samp(predicted_quantity), sqrt(count(*)))"
    return forecasts.groupBy(*keys).agg(
        F.expr("count(*) AS points"),
        F.expr(f"{mean} AS mean_quantity"),
        F.expr(f"{mean} - {margin} AS ci_low"),
        F.expr(f"{mean} + {margin} AS ci_high"),
    )
