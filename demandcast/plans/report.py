"""Jobs that export forecasts as reports and chart data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.cluster import materialize, run_concurrently, repartition_small_scan
from demandcast.errors import DataQualityError
from demandcast.functions.dates import weekday_name
from demandcast.operators.calendar import distinct_calendar, time_bounds
from demandcast.operators.forecasts import (
    VERSION_COLUMNS,
    band_series,
    usable_future_forecasts,
    usable_forecasts,
)
from demandcast.operators.ordering import sort_by_date
from demandcast.operators.predictions import (
    decode_predictions,
    skipped_windows,
    filter_valid_windows,
)
from demandcast.operators.quality import reconcile
from demandcast.operators.reports import (
    ForecastReportData,
    WeekdaySummary,
    date_menu_cells,
    report_columns,
    trend_series,
)
from demandcast.operators.sales import filter_valid_sales
from demandcast.settings import REPORT_DAYS, WEEK
from demandcast.sources.files import read_csv_files
from demandcast.sources.forecast_csv import (
    select_csv_fields,
    parse_forecast_files,
    read_forecast_csv,
    write_forecast_csv,
)
from demandcast.sources.layouts import MENU_BUCKET_COL, with_menu_bucket
from demandcast.sources.publishing import publish
from demandcast.sources.storage import Folder
from demandcast.sources.tables import write_table
from demandcast.sources.wide_csv import write_wide_csv

# Maps each kind of date-by-menu summary to its value column.
SUMMARY_VALUES = {"summary": "summed_quantity", "current": "current_quantity"}

# Matches detail file names and captures the report name.
DETAIL_FILE_PATTERN = rf"\Anext_({'|'.join(REPORT_DAYS)})_only\.csv\z"


def with_export_band(forecasts: DataFrame, outer_band: bool = False) -> DataFrame:
    """Replace ``p10`` and ``p90`` with the outermost quantiles for export if ``outer_band`` is set."""
    outer_bounds = {"p10": F.col("band_low"), "p90": F.col("band_high")}
    return forecasts.withColumns(outer_bounds) if outer_band else forecasts


def detail_path(folder: str, report: str) -> str:
    return f"{folder}/next_{report}_only.csv"


def write_detail(
    forecasts: DataFrame, folder: str, report: str, version_columns: Sequence[str] = ()
) -> None:
    """Write a report's rows sorted by date, as CSV part files numbered in sort order."""
    sorted_df = sort_by_date(forecasts, "forecast_date", "menu", *version_columns)
    write_forecast_csv(sorted_df, detail_path(folder, report))


def write_date_summaries(
    cells: DataFrame,
    folder: str,
    reports: Iterable[str] = REPORT_DAYS,
    value_columns: Mapping[str, str] = SUMMARY_VALUES,
    columns: DataFrame | None = None,
) -> DataFrame:
    """Write ``next_<report>_<kind>.csv`` for every report and each kind in ``value_columns``.

    ``cells`` has one row per report, menu and forecast_date. It is returned with ``column_no``.
    Pass a precomputed ``report_columns`` result as ``columns`` to reuse it.
    """
    columns = report_columns(cells) if columns is None else columns
    indexed_cells = cells.join(columns, ["report", "menu"])
    table_expr = "concat('next_', report, '_', kind) AS table"
    kind_expr = f"explode(array({', '.join(map(repr, value_columns))})) AS kind"
    stack_args = ", ".join(
        f"'{kind}', {column}" for kind, column in value_columns.items()
    )
    write_wide_csv(
        columns.selectExpr("*", kind_expr).selectExpr(
            table_expr, "column_no", "menu AS label"
        ),
        indexed_cells.selectExpr(
            "*", f"stack({len(value_columns)}, {stack_args}) AS (kind, value)"
        ).selectExpr(
            table_expr,
            "forecast_date AS row_order",
            "forecast_date AS row_label",
            "column_no",
            "value",
        ),
        folder,
        [f"next_{report}_{kind}" for report in reports for kind in value_columns],
        row_header="date",
    )
    return indexed_cells


def write_weekday_summary(summary: WeekdaySummary, folder: str) -> DataFrame:
    """Write ``weekday_menu_summary.csv``, Monday first and ``Total`` last; return its cells."""
    table_name = "weekday_menu_summary"
    columns = summary.with_total_column().selectExpr(
        f"'{table_name}' AS table", "column_no", "menu AS label", "sums"
    )
    cells = columns.selectExpr(
        "*", "posexplode(sums) AS (row_order, value)"
    ).withColumn("row_label", weekday_name("row_order"))
    write_wide_csv(columns, cells, folder, [table_name], row_header="weekday")
    return summary.cells()


def verify_export(forecasts: DataFrame, path: str) -> DataFrame:
    """Reconcile the exported CSV against ``forecasts`` and fail on any difference.

    Returns source and export metrics per menu.
    """
    spark = forecasts.sparkSession
    if not Folder(spark, path).count("part-*.csv"):
        raise DataQualityError(f"no CSV file in {path}")
    reconciliation = materialize(
        reconcile(select_csv_fields(forecasts), read_forecast_csv(spark, path))
    )
    if mismatch_count := reconciliation.agg(F.sum("differences")).collect()[0][0]:
        raise DataQualityError(
            f"{path} differs from its source in {mismatch_count} rows"
        )
    return reconciliation.drop("differences")


def export_forecasts(forecast_rows: DataFrame, output: str) -> DataFrame:
    """Export all rows, including incomplete ones, to ``forecasts.csv``; verify before publishing."""
    with publish(forecast_rows.sparkSession, output) as folder:
        write_forecast_csv(
            repartition_small_scan(forecast_rows), f"{folder}/forecasts.csv"
        )
        return verify_export(forecast_rows, f"{folder}/forecasts.csv")


def publish_horizon_reports(
    forecast_rows: DataFrame, sales: DataFrame, output: str
) -> DataFrame:
    """Publish detail files for the next week, month and year; return their rows by ``report``."""
    spark = forecast_rows.sparkSession
    report_data = ForecastReportData.of(usable_future_forecasts(forecast_rows, sales))
    with publish(spark, output) as folder:
        write_tasks = (
            partial(
                write_detail,
                report_data.horizon_slice(days),
                folder,
                report,
                VERSION_COLUMNS,
            )
            for report, days in REPORT_DAYS.items()
        )
        run_concurrently(spark, *write_tasks)
    return report_data.by_report()


def publish_date_summaries(
    forecast_rows: DataFrame, sales: DataFrame, output: str
) -> DataFrame:
    """Publish each report's date-by-menu pivots of summed and current values; return the cells."""
    cells = ForecastReportData.of(
        date_menu_cells(usable_future_forecasts(forecast_rows, sales))
    ).by_report()
    with publish(forecast_rows.sparkSession, output) as folder:
        return write_date_summaries(cells, folder)


def publish_weekday_summary(forecast_rows: DataFrame, output: str) -> DataFrame:
    """Publish the weekday-by-menu summary of all usable forecasts, including historical ones."""
    with publish(forecast_rows.sparkSession, output) as folder:
        return write_weekday_summary(
            WeekdaySummary.of(usable_forecasts(forecast_rows)), folder
        )


def publish_band_series(forecast_rows: DataFrame, output: str) -> DataFrame:
    """Publish chart ``points`` partitioned by menu bucket; use ``read_menu`` to read a single menu."""
    points = band_series(
        with_menu_bucket(usable_forecasts(forecast_rows)), [MENU_BUCKET_COL]
    )
    with publish(forecast_rows.sparkSession, output) as folder:
        return write_table(points, f"{folder}/points", MENU_BUCKET_COL).drop(
            MENU_BUCKET_COL
        )


def publish_decoded_predictions(
    raw_predictions: DataFrame,
    menu_codes: DataFrame,
    sales: DataFrame,
    output: str,
    future_days: int = WEEK.horizon,
    outer_band: bool = False,
) -> DataFrame:
    """Publish decoded predictions as ``forecasts.csv`` and rejection counts as ``left_out``."""
    spark = raw_predictions.sparkSession
    sale_dates = materialize(filter_valid_sales(sales).select("sale_date").distinct())
    calendar = distinct_calendar(sale_dates, time_bounds(sale_dates), future_days)
    decoded = materialize(
        decode_predictions(filter_valid_windows(raw_predictions), menu_codes, calendar)
    )
    forecasts = decoded.filter("reason IS NULL").drop("reason")
    rejected_rows = decoded.filter("reason IS NOT NULL").selectExpr(
        "'row' AS unit", "reason"
    )
    rejected_windows = skipped_windows(raw_predictions).selectExpr(
        "'window' AS unit", "reason"
    )
    rejected_counts = (
        rejected_rows.unionByName(rejected_windows).groupBy("unit", "reason").count()
    )
    export_df = with_export_band(forecasts, outer_band)
    with publish(spark, output) as folder:
        run_concurrently(
            spark,
            lambda: write_forecast_csv(export_df, f"{folder}/forecasts.csv"),
            lambda: rejected_counts.write.parquet(f"{folder}/left_out"),
        )
    return forecasts


def chart_trends(
    spark: SparkSession,
    input_folder: str,
    output: str,
    names: str = "",
    ids_in_names: bool = False,
) -> DataFrame:
    """Build a trend series per file and menu from the CSVs under ``input_folder``.

    Publishes ``trends/report=<week|month|year|other>`` and ``left_out``, the per-file counts of
    records that are malformed or missing a menu, date or forecast. ``names`` is a regex filter on
    file names, e.g. ``DETAIL_FILE_PATTERN`` for a folder that also contains summaries.
    """
    files = read_csv_files(spark, input_folder, ids_in_names).filter(
        F.col("file_name").rlike(names)
    )
    reason_expr = """CASE WHEN is_bad THEN 'bad_record'
        WHEN menu IS NULL OR forecast_date IS NULL OR predicted_quantity IS NULL THEN 'incomplete'
        END AS reason"""
    group_keys = ("file_id", "menu", "forecast_date", "file_name")
    aggregated = materialize(
        trend_series(parse_forecast_files(files), *group_keys, F.expr(reason_expr))
    )
    trends = aggregated.filter("reason IS NULL").drop("reason")
    report = F.regexp_extract("file_name", DETAIL_FILE_PATTERN, 1)
    chart_data = trends.withColumn(
        "report", F.when(report != "", report).otherwise("other")
    )
    rejected_counts = (
        aggregated.filter("reason IS NOT NULL")
        .groupBy("file_id", "file_name", "reason")
        .agg(F.expr("sum(points) AS records"))
    )
    with publish(spark, output) as folder:
        run_concurrently(
            spark,
            lambda: chart_data.write.parquet(f"{folder}/trends", partitionBy="report"),
            lambda: rejected_counts.write.parquet(f"{folder}/left_out"),
        )
    return trends
