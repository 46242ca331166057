"""Data quality checks that report violations or fail the job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.dates import event_date
from demandcast.functions.numbers import finite_sql

_ALL_FINITE = finite_sql("predicted_quantity", "p10", "p90")

# Violation predicates that the quality gate evaluates on deduplicated forecasts.
_FORECAST_CHECKS = {
    "null_menus": "null_menu",
    "null_dates": "forecast_date IS NULL",
    "missing_values": f"NOT {_ALL_FINITE}",
    "negative_forecasts": f"{_ALL_FINITE} AND predicted_quantity < 0",
    "crossed_bands": f"{_ALL_FINITE} AND p10 > p90",
    "outside_band": f"{_ALL_FINITE} AND p10 <= p90 AND predicted_quantity NOT BETWEEN p10 AND p90",
}


def require_non_null(
    df: DataFrame, columns: Sequence[str], among: str = "true"
) -> DataFrame:
    """Return all rows, failing the job if a row matching ``among`` has a null in ``columns``.

    The check is a filter, so it needs no extra scan and the optimizer cannot prune it.
    """
    checks = (
        f"assert_true({name} IS NOT NULL OR NOT ({among}), 'a required {name} is null') IS NULL"
        for name in columns
    )
    return df.filter(" AND ".join(checks))


def null_profile(sales: DataFrame) -> DataFrame:
    """Count null sale times and menus per received date. Fails on a null sale_id or received_at."""
    usable_time = "IF(menu IS NULL, NULL, sold_at)"
    return (
        require_non_null(sales, ["sale_id", "received_at"])
        .groupBy(event_date("received_at").alias("received_date"))
        .agg(
            F.expr("count(*) AS total_rows"),
            F.expr("count_if(sold_at IS NULL) AS null_times"),
            F.expr("count_if(menu IS NULL) AS null_menus"),
            F.expr(f"count({usable_time}) AS usable_rows"),
            event_date(f"min({usable_time})").alias("first_sale_date"),
            event_date(f"max({usable_time})").alias("last_sale_date"),
        )
    )


def count_forecast_violations(
    forecast_rows: DataFrame, menu_codes: DataFrame
) -> DataFrame:
    """Count duplicates, unknown ids and invalid values per ``origin_date``.

    Fails on a null menu_id.
    """
    forecasts = (
        require_non_null(forecast_rows, ["menu_id"])
        .withColumn("null_menu", F.expr("menu IS NULL"))
        .groupBy(
            *("forecast_id", "origin_date", "menu_id", "null_menu", "forecast_date"),
            *("predicted_quantity", "p10", "p90"),
        )
        .agg(F.expr("count(*) AS copies"))
    )
    # Pre-aggregate to one row per run and menu id so that hot ids do not skew the join.
    counts_by_id = forecasts.groupBy("origin_date", "menu_id").agg(
        F.expr("sum(copies) AS total_rows"),
        F.expr("count(*) AS forecasts"),
        *(
            F.expr(f"count_if({predicate}) AS {name}")
            for name, predicate in _FORECAST_CHECKS.items()
        ),
    )
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in _FORECAST_CHECKS]
    return (
        counts_by_id.join(
            menu_codes.selectExpr("menu_id", "true AS is_listed"), "menu_id", "left"
        )
        .groupBy("origin_date")
        .agg(
            F.expr("sum(total_rows) AS total_rows"),
            F.expr("sum(total_rows - forecasts) AS repeated_rows"),
            *sum_exprs[:2],
            F.expr("sum(IF(is_listed, 0, forecasts)) AS unknown_ids"),
            *sum_exprs[2:],
        )
    )


def reconcile(written_df: DataFrame, read_df: DataFrame) -> DataFrame:
    """Compare two forecast files' rows as multisets and summarise the result per menu.

    ``differences`` is the number of unmatched rows on either side, including duplicates.
    """
    combined = written_df.selectExpr("*", "true AS is_source").unionByName(
        read_df.selectExpr("*", "false AS is_source")
    )
    row_counts = combined.groupBy(*written_df.columns).agg(
        F.expr("count_if(is_source) AS written"),
        F.expr("count_if(NOT is_source) AS read"),
    )
    return row_counts.groupBy("menu").agg(
        F.expr("sum(written) AS rows_written"),
        F.expr("sum(read) AS rows_read"),
        F.expr("sum(predicted_quantity * nullif(written, 0)) AS quantity_written"),
        F.expr("sum(predicted_quantity * nullif(read, 0)) AS quantity_read"),
        F.expr("min(IF(read > 0, date, NULL)) AS first_date"),
        F.expr("max(IF(read > 0, date, NULL)) AS last_date"),
        F.expr("sum(abs(written - read)) AS differences"),
    )
