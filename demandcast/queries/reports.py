"""Report and chart queries built on published forecasts."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.cluster import new_scratch_path
from demandcast.operators.forecasts import (
    usable_future_forecasts,
    future_forecasts,
    compute_revisions,
    usable_forecasts,
    usable_rows,
)
from demandcast.operators.quality import count_forecast_violations
from demandcast.operators.reports import (
    demand_totals,
    preview_forecasts,
    top_menus,
    weekday_patterns,
)
from demandcast.operators.sales import get_sales_span
from demandcast.plans import report
from demandcast.queries.common import (
    read_archived_forecast_files,
    forecast_rows,
    units_sold,
)
from demandcast.queries.shared_sql import FORECASTS_CTE, LAST_DAY, REPORT_FORECASTS_CTE
from demandcast.sources.files import unpack_files
from demandcast.sources.tables import read_table


def write_horizon_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write published forecasts to next-week, next-month and next-year detail files."""
    forecasts = forecast_rows(spark, tables_dir)
    sales = units_sold(spark, tables_dir)
    details = report.publish_horizon_reports(
        forecasts, sales, new_scratch_path(spark, "details")
    )
    value_cols = ("predicted_quantity", "p10", "p90")
    return details.select(
        "report",
        "forecast_id",
        "menu_id",
        "time_idx",
        *value_cols,
        "menu",
        "forecast_date",
    )


WRITE_HORIZON_REPORTS_SQL = f"""WITH {REPORT_FORECASTS_CTE}
SELECT report, forecast_id, menu_id, time_idx, predicted_quantity, p10, p90, menu, forecast_date
FROM reported"""


def date_menu_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the sum and the latest of overlapping forecasts per report, date and menu."""
    forecasts = forecast_rows(spark, tables_dir)
    sales = units_sold(spark, tables_dir)
    cells = report.publish_date_summaries(
        forecasts, sales, new_scratch_path(spark, "summaries")
    )
    value_cols = ("forecasts", "summed_quantity", "current_quantity")
    return cells.select(
        "report", "forecast_date", "menu", cells.column_no.cast("int"), *value_cols
    )


DATE_MENU_SUMMARY_SQL = f"""WITH {REPORT_FORECASTS_CTE}
SELECT report, forecast_date, menu,
    CAST(dense_rank() OVER (PARTITION BY report ORDER BY menu) AS INT) AS column_no,
    count(*) AS forecasts, sum(predicted_quantity) AS summed_quantity,
    last(predicted_quantity ORDER BY origin_date, forecast_id) AS current_quantity
FROM reported GROUP BY report, forecast_date, menu"""


def weekday_menu_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum forecasts by weekday and menu, with a total per weekday."""
    output_path = new_scratch_path(spark, "weekdays")
    return report.publish_weekday_summary(forecast_rows(spark, tables_dir), output_path)


WEEKDAY_MENU_SUMMARY_SQL = f"""WITH {FORECASTS_CTE},
cells AS (
    SELECT g.menu, weekday_no, coalesce(sum(predicted_quantity), 0) AS summed_quantity
    FROM (SELECT DISTINCT menu, CAST(unnest(range(7)) AS INT) AS weekday_no FROM forecasts) g
    LEFT JOIN forecasts f ON f.menu = g.menu AND isodow(forecast_date) - 1 = weekday_no
    GROUP BY ALL)
SELECT dayname(DATE '2024-01-01' + weekday_no) AS weekday_name, *,
    sum(summed_quantity) OVER (PARTITION BY weekday_no) AS weekday_total
FROM cells"""


def menu_band_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each menu's chart data: forecasts and prediction intervals in date order."""
    return report.publish_band_series(
        forecast_rows(spark, tables_dir), new_scratch_path(spark, "bands")
    )


MENU_BAND_SERIES_SQL = f"""WITH {FORECASTS_CTE}
SELECT menu,
    row_number() OVER (
        PARTITION BY menu ORDER BY forecast_date, origin_date, forecast_id) AS point_no,
    forecast_date, origin_date, predicted_quantity, p10, p90,
    forecast_id IN (SELECT forecast_id FROM current) AS is_current
FROM forecasts"""


def chart_forecast_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full chart job: build each menu's trend line and interval from forecast CSV files."""
    work_dir = new_scratch_path(spark, "charts")
    unpack_files(read_archived_forecast_files(spark, tables_dir), f"{work_dir}/reports")
    return report.chart_trends(
        spark, f"{work_dir}/reports", f"{work_dir}/output", ids_in_names=True
    )


def verify_forecast_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip the forecast table through CSV and return written and read totals per menu."""
    return report.export_forecasts(
        forecast_rows(spark, tables_dir), new_scratch_path(spark, "export")
    )


VERIFY_FORECAST_EXPORT_SQL = """
SELECT menu, count(*) AS rows_written, rows_written AS rows_read,
    sum(predicted_quantity) FILTER (isfinite(predicted_quantity)) AS quantity_written,
    quantity_written AS quantity_read,
    min(forecast_date) AS first_date, max(forecast_date) AS last_date
FROM forecast_rows GROUP BY menu"""


def forecast_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview a run's first five future forecasts, with the total row count and date range."""
    forecasts = forecast_rows(spark, tables_dir)
    sales = units_sold(spark, tables_dir)
    return preview_forecasts(usable_future_forecasts(forecasts, sales))


FORECAST_PREVIEW_SQL = f"""WITH {REPORT_FORECASTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY forecast_date, menu, forecast_id) AS INT) AS row_no,
    forecast_id, menu, forecast_date, predicted_quantity, count(*) OVER () AS future_rows,
    min(forecast_date) OVER () AS first_date, max(forecast_date) OVER () AS last_date
FROM future QUALIFY row_no <= 5"""


def horizon_demand_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum each menu's latest forecast per day over the next week, month and year."""
    forecasts = forecast_rows(spark, tables_dir)
    sales = units_sold(spark, tables_dir)
    future = future_forecasts(usable_rows(forecasts), get_sales_span(sales))
    return demand_totals(future)


HORIZON_DEMAND_TOTALS_SQL = f"""WITH {REPORT_FORECASTS_CTE}
SELECT report, menu, CAST(count(*) AS INT) AS days_covered, count(*) = report_days AS is_complete,
    sum(predicted_quantity) AS total_quantity,
    first(forecast_date ORDER BY predicted_quantity DESC, forecast_date) AS peak_date,
    max(predicted_quantity) AS peak_quantity
FROM reported SEMI JOIN current USING (forecast_id) GROUP BY report, report_days, menu"""


def top_menus_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten menus by forecast demand for each future date."""
    sales_span = get_sales_span(units_sold(spark, tables_dir))
    return top_menus(
        future_forecasts(usable_rows(forecast_rows(spark, tables_dir)), sales_span)
    )


TOP_MENUS_PER_DAY_SQL = f"""WITH {REPORT_FORECASTS_CTE}
SELECT forecast_date,
    CAST(row_number() OVER (
        PARTITION BY forecast_date ORDER BY predicted_quantity DESC, menu) AS INT) AS place,
    menu, predicted_quantity, sum(predicted_quantity) OVER (PARTITION BY forecast_date) AS day_total
FROM current WHERE forecast_date > {LAST_DAY} QUALIFY place <= 10"""


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the change between successive forecasts for each menu and date."""
    return compute_revisions(usable_forecasts(forecast_rows(spark, tables_dir)))


FORECAST_REVISIONS_SQL = f"""WITH {FORECASTS_CTE},
versions AS (
    SELECT menu, forecast_date, list(predicted_quantity ORDER BY origin_date, forecast_id) AS v
    FROM forecasts GROUP BY ALL)
SELECT menu, forecast_date, len(v) AS versions, v[1] AS first_quantity, v[-1] AS last_quantity,
    list_avg(changes) AS mean_change, list_max(changes) AS largest_change
FROM (SELECT *, [abs(v[i + 1] - v[i]) FOR i IN range(1, len(v))] AS changes FROM versions)"""


def weekday_forecast_vs_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each menu's mean forecast with its mean historical sales by weekday."""
    forecasts = usable_rows(forecast_rows(spark, tables_dir))
    return weekday_patterns(units_sold(spark, tables_dir), forecasts)


WEEKDAY_FORECAST_VS_HISTORY_SQL = f"""WITH {REPORT_FORECASTS_CTE},
days AS (
    SELECT menu, sale_date AS day, n, NULL AS forecast FROM series UNION ALL
    SELECT menu, forecast_date, NULL, predicted_quantity
    FROM current SEMI JOIN menu_ids USING (menu) WHERE forecast_date > {LAST_DAY} UNION ALL
    SELECT menu, first_sale + CAST(unnest(range(7)) AS INT), NULL, NULL FROM menu_ids)
SELECT menu, dayname(day) AS weekday_name, CAST(count(n) AS INT) AS history_days,
    avg(n) AS history_mean, CAST(count(forecast) AS INT) AS forecast_days,
    avg(forecast) AS forecast_mean
FROM days GROUP BY ALL"""


def forecast_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count null keys, unknown IDs, duplicates and invalid values in each forecast run."""
    menu_codes = read_table(spark, tables_dir, "menu_codes")
    return count_forecast_violations(forecast_rows(spark, tables_dir), menu_codes)


FORECAST_QUALITY_GATE_SQL = """
SELECT origin_date, count(*) AS total_rows, count(*) - count(DISTINCT id) AS repeated_rows,
    count(DISTINCT id) FILTER (menu IS NULL) AS null_menus,
    count(DISTINCT id) FILTER (forecast_date IS NULL) AS null_dates,
    count(DISTINCT id) FILTER (menu_id NOT IN (SELECT menu_id FROM menu_codes)) AS unknown_ids,
    count(DISTINCT id) FILTER (finite IS NOT TRUE) AS missing_values,
    count(DISTINCT id) FILTER (finite AND q < 0) AS negative_forecasts,
    count(DISTINCT id) FILTER (finite AND p10 > p90) AS crossed_bands,
    count(DISTINCT id) FILTER (finite AND p10 <= p90 AND (q < p10 OR q > p90)) AS outside_band
FROM (
    SELECT *, forecast_id AS id, predicted_quantity AS q,
        isfinite(predicted_quantity) AND isfinite(p10) AND isfinite(p90) AS finite
    FROM forecast_rows)
GROUP BY origin_date"""
