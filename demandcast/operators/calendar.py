"""Date ranges, calendar tables and conversion between dates and time indices."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.dates import date_sql


@dataclass(frozen=True)
class DateSpan:
    """An inclusive date range from ``first`` (``time_idx`` 0) to ``last``.

    Both bounds are None for an empty table. Their SQL expressions are then null, so filters
    that use them return no rows and callers need no special case.
    """

    first: date | None
    last: date | None

    @property
    def days(self) -> int:
        return max((self.last - self.first).days + 1, 0) if self.last else 0

    @property
    def last_idx(self) -> int:
        return (self.last - self.first).days if self.last else -1

    @property
    def first_sql(self) -> str:
        return date_sql(self.first)

    @property
    def last_sql(self) -> str:
        return date_sql(self.last)

    def extended(self, days: int) -> DateSpan:
        """Return a span with its end date shifted by ``days``, which may be negative."""
        return DateSpan(self.first, self.last and self.last + timedelta(days))

    def time_idx(self, date_expr: str) -> Column:
        return F.expr(f"datediff({date_expr}, {self.first_sql})")

    def date_of(self, time_idx: str) -> Column:
        return F.expr(f"date_add({self.first_sql}, {time_idx})")

    def holds(self, date_expr: str) -> Column:
        return F.expr(f"{date_expr} BETWEEN {self.first_sql} AND {self.last_sql}")

    def ends_before(self, date_expr: str) -> Column:
        return F.expr(f"{date_expr} > {self.last_sql}")


def time_bounds(df: DataFrame, date_col: str = "sale_date") -> DateSpan:
    """Return the minimum and maximum date. Triggers a Spark job and collects one row."""
    bounds = df.selectExpr(
        f"CAST(min({date_col}) AS DATE)", f"CAST(max({date_col}) AS DATE)"
    )
    return DateSpan(*bounds.collect()[0])


def with_time_index(
    df: DataFrame, span: DateSpan, date_col: str = "sale_date"
) -> DataFrame:
    """Add ``time_idx``: days since the span's first date, gaps included."""
    return df.withColumn("time_idx", span.time_idx(date_col))


def future_dates(span: DateSpan, days: int) -> Column:
    """Return an array column of the ``days`` dates after the span."""
    return F.expr(
        f"sequence(date_add({span.last_sql}, 1), date_add({span.last_sql}, {days}))"
    )


def full_calendar(spark: SparkSession, span: DateSpan) -> DataFrame:
    """Return (calendar_date, time_idx) for every day of the span."""
    indices = spark.range(0, span.days, 1, 1).selectExpr("int(id) AS time_idx")
    return indices.select(span.date_of("time_idx").alias("calendar_date"), "time_idx")


def distinct_calendar(
    sale_dates: DataFrame, span: DateSpan, future_days: int
) -> DataFrame:
    """Return (time_idx, calendar_date, is_future) for distinct ``sale_dates`` and future dates."""
    past = sale_dates.select(
        span.time_idx("sale_date").alias("time_idx"),
        F.col("sale_date").alias("calendar_date"),
    )
    is_future = span.ends_before("calendar_date")
    future = full_calendar(sale_dates.sparkSession, span.extended(future_days)).filter(
        is_future
    )
    return past.unionByName(future).withColumn("is_future", is_future)


def attach_dates(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join the calendar on ``time_idx``; its columns are null for unmatched rows.

    The calendar has one row per day regardless of data volume, so it is broadcast.
    """
    return df.join(F.broadcast(calendar), "time_idx", "left")
