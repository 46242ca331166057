"""Queries for daily sales counts, time series and model training inputs."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.cluster import new_scratch_path
from demandcast.operators.menus import build_menu_dictionary
from demandcast.operators.panel import fill_gaps, forecast_panel, panel_overview
from demandcast.operators.quality import null_profile
from demandcast.operators.sales import DailyCounts, aggregate_sales_by_day
from demandcast.operators.series import compute_mean_drift
from demandcast.operators.windows import assign_batches, get_window_origins
from demandcast.plans import prepare
from demandcast.queries.common import load_menu_series, units_sold
from demandcast.queries.shared_sql import FIRST_DAY, LAST_DAY, SERIES_CTE
from demandcast.settings import MONTH, WEEK, TrainingSettings


def daily_sales_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count units sold per menu and day to build the base table for forecasting."""
    return prepare.build_daily_counts(
        units_sold(spark, tables_dir), new_scratch_path(spark, "counts")
    )


DAILY_SALES_COUNTS_SQL = f"""WITH {SERIES_CTE}
SELECT menu, sale_date, time_idx, n AS sold_quantity FROM series WHERE n > 0"""


def sales_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a time-indexed sales calendar through the next week, including days with no sales."""
    return aggregate_sales_by_day(units_sold(spark, tables_dir), WEEK.horizon)


SALES_CALENDAR_SQL = f"""WITH {SERIES_CTE},
days AS (SELECT *, CAST(unnest(range(last_day - first_day + 8)) AS INT) AS time_idx FROM bounds)
SELECT first_day + time_idx AS calendar_date, time_idx,
    dayname(first_day + time_idx) AS weekday_name, count(menu) AS units,
    count(DISTINCT menu) AS menus, first_day + time_idx > last_day AS is_future
FROM days LEFT JOIN sales ON sale_date = first_day + time_idx GROUP BY ALL"""


def sales_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count nulls in raw sales by received date, before incomplete rows are dropped."""
    return null_profile(units_sold(spark, tables_dir))


SALES_NULL_PROFILE_SQL = """
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS total_rows,
    count(*) - count(sold_at) AS null_times, count(*) - count(menu) AS null_menus,
    count(sold_at) FILTER (menu IS NOT NULL) AS usable_rows,
    min(CAST(sold_at AS DATE)) FILTER (menu IS NOT NULL) AS first_sale_date,
    max(CAST(sold_at AS DATE)) FILTER (menu IS NOT NULL) AS last_sale_date
FROM units_sold GROUP BY ALL"""


def fill_series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing dates in each menu's series, returning zero-filled and forward-filled counts."""
    return fill_gaps(DailyCounts.of(units_sold(spark, tables_dir)))


FILL_SERIES_GAPS_SQL = f"""WITH {SERIES_CTE}
SELECT s.menu, s.sale_date, time_idx, s.n = 0 AS is_gap, s.n AS zero_filled, d.n AS forward_filled
FROM series s ASOF JOIN daily d ON s.menu = d.menu AND s.sale_date >= d.sale_date"""


def prepare_forecast_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the scoring panel: daily counts, IDs and time indices, plus a week of placeholders."""
    sales = units_sold(spark, tables_dir)
    return prepare.build_forecast_panel(sales, new_scratch_path(spark, "panel"))


PREPARE_FORECAST_PANEL_SQL = f"""WITH {SERIES_CTE},
panel AS (
    SELECT menu, sale_date AS panel_date, n FROM daily UNION ALL
    SELECT menu, {LAST_DAY} + CAST(unnest(range(1, 8)) AS INT), 0 FROM menu_ids)
SELECT menu, panel_date, menu_id, CAST(panel_date - {FIRST_DAY} AS INT) AS time_idx,
    n AS sold_quantity, n = 0 AS is_future,
    CASE WHEN n = 0 THEN CAST(panel_date AS TIMESTAMP) END AS future_ts
FROM panel JOIN menu_ids USING (menu)"""


def scoring_input_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the panel's dates, rows, windows and batches in one row as a pre-scoring check."""
    daily_counts = DailyCounts.materialized(units_sold(spark, tables_dir))
    panel = forecast_panel(
        daily_counts, build_menu_dictionary(daily_counts.frame), WEEK.horizon
    )
    return panel_overview(panel, WEEK, TrainingSettings().batch_size)


SCORING_INPUT_OVERVIEW_SQL = f"""WITH {SERIES_CTE}
SELECT min(sale_date) AS first_date, max(sale_date) AS last_date, max(time_idx) + 7 AS max_time_idx,
    count(DISTINCT menu) AS menus, count(*) FILTER (days_left = 0 AND day_no < 30) AS menus_too_new,
    CAST(sum(n) AS BIGINT) AS units, count(*) FILTER (n > 0) AS history_rows,
    7 * menus AS future_rows, count(*) FILTER (day_no >= 30) AS windows,
    CAST(ceil(windows / 64) AS BIGINT) AS batches
FROM series HAVING count(*) > 0"""


def prepare_training_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build sliding training windows per menu: 30 days of history and the next 30 as targets."""
    sales = units_sold(spark, tables_dir)
    return prepare.build_training_windows(
        sales, new_scratch_path(spark, "windows"), MONTH
    )


PREPARE_TRAINING_WINDOWS_SQL = f"""WITH {SERIES_CTE}
SELECT menu, time_idx AS origin_idx, menu_id,
    list(n) OVER (PARTITION BY menu ORDER BY time_idx ROWS 29 PRECEDING) AS history,
    list(n) OVER (
        PARTITION BY menu ORDER BY time_idx ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING) AS targets
FROM series JOIN menu_ids USING (menu) QUALIFY day_no >= 30 AND days_left >= 30"""


def scale_model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize the time index and quantity using statistics from historical rows only."""
    return prepare.scale_inputs(
        units_sold(spark, tables_dir), new_scratch_path(spark, "scales")
    )


SCALE_MODEL_INPUTS_SQL = f"""WITH {SERIES_CTE},
panel AS (
    SELECT menu, time_idx, false AS is_future, n FROM series UNION ALL
    SELECT menu, time_idx + CAST(unnest(range(1, 8)) AS INT), true, 0
    FROM series WHERE days_left = 0)
SELECT menu, time_idx, is_future, n AS sold_quantity,
    (time_idx - (SELECT avg(time_idx) FROM series))
        / (SELECT coalesce(nullif(stddev_pop(time_idx), 0), 1) FROM series) AS scaled_time,
    (n - (SELECT avg(n) FROM series))
        / (SELECT coalesce(nullif(stddev_pop(n), 0), 1) FROM series) AS scaled_quantity
FROM panel"""


def assign_training_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministically shuffle training windows into batches of 64 for each of five epochs."""
    return assign_batches(
        get_window_origins(units_sold(spark, tables_dir), MONTH), TrainingSettings()
    )


def demand_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the drift of each menu's mean demand in the last 30 days from its earlier mean."""
    return compute_mean_drift(load_menu_series(spark, tables_dir))


DEMAND_DRIFT_SQL = f"""WITH {SERIES_CTE}
SELECT menu, avg(n) FILTER (days_left < 30) AS recent_mean,
    avg(n) FILTER (days_left >= 30) AS earlier_mean,
    stddev_pop(n) FILTER (days_left >= 30) AS earlier_sd,
    (recent_mean - earlier_mean) / coalesce(nullif(earlier_sd, 0), 1) AS drift
FROM series GROUP BY menu HAVING count(*) >= 60"""
