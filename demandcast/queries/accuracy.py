"""Queries that evaluate forecasts and models against actual sales."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.cluster import run_concurrently
from demandcast.models.comparisons import best_model_per_menu, gap_policy_errors
from demandcast.models.store import model_from_weights
from demandcast.operators import accuracy
from demandcast.operators.forecasts import filter_valid_bands
from demandcast.queries import shared_sql as sql
from demandcast.queries.common import (
    forecast_rows,
    load_menu_series,
    load_series_and_week_model,
    units_sold,
)
from demandcast.settings import REPORT_DAYS, WEEK
from demandcast.sources.tables import read_table


def forecast_error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute MAE, RMSE, SMAPE and MAPE of published forecasts, per menu and overall."""
    forecasts = forecast_rows(spark, tables_dir)
    sales = units_sold(spark, tables_dir)
    return accuracy.error_metrics(accuracy.join_forecasts_to_actuals(forecasts, sales))


FORECAST_ERROR_METRICS_SQL = f"""WITH {sql.FORECAST_ACTUALS_CTE}
SELECT menu, count(*) AS points, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    avg(CASE WHEN miss = 0 THEN 0
        ELSE 2 * abs(miss) / (actual + abs(predicted_quantity)) END) AS smape,
    avg(abs(miss) / nullif(actual, 0)) AS mape, count(*) FILTER (actual = 0) AS zero_actuals
FROM judged GROUP BY ROLLUP (menu) HAVING points > 0"""


def band_coverage_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute prediction interval coverage and error of published forecasts by lead time."""
    forecasts = forecast_rows(spark, tables_dir)
    sales = units_sold(spark, tables_dir)
    return accuracy.band_coverage(
        accuracy.join_forecasts_to_actuals(filter_valid_bands(forecasts), sales)
    )


BAND_COVERAGE_BY_LEAD_SQL = f"""WITH {sql.FORECAST_ACTUALS_CTE}
SELECT lead_days, count(*) AS points, count(*) FILTER (actual < p10) AS below_band,
    count(*) FILTER (actual > p90) AS above_band,
    1 - (below_band + above_band) / points AS coverage,
    avg(p90 - p10) AS mean_width, avg(abs(miss)) AS mae
FROM judged WHERE p10 <= p90 GROUP BY lead_days"""


def skill_vs_seasonal_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each menu's MAE with a seasonal naive baseline (same weekday, previous week)."""
    forecasts = forecast_rows(spark, tables_dir)
    sales = units_sold(spark, tables_dir)
    return accuracy.seasonal_naive_skill(forecasts, sales)


SKILL_VS_SEASONAL_NAIVE_SQL = f"""WITH {sql.FORECAST_ACTUALS_CTE}
SELECT j.menu, count(*) AS points, avg(abs(miss)) AS model_mae,
    avg(abs(actual - coalesce(n, 0))) AS naive_mae, model_mae / nullif(naive_mae, 0) AS mae_ratio
FROM judged j LEFT JOIN daily d ON d.menu = j.menu AND sale_date = forecast_date - 7
WHERE lead_days BETWEEN 1 AND 7 AND forecast_date >= {sql.FIRST_DAY} + 7 GROUP BY j.menu"""


def recalibrate_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjust future prediction intervals by the margin that gives 80% coverage of past sales."""
    forecasts = forecast_rows(spark, tables_dir)
    sales = units_sold(spark, tables_dir)
    return accuracy.recalibrated_bands(forecasts, sales)


RECALIBRATE_BANDS_SQL = f"""WITH {sql.FORECAST_ACTUALS_CTE},
margins AS (
    SELECT lead_days,
        list_sort(list(greatest(p10 - actual, actual - p90)))[(4 * count(*) + 4) // 5] AS found
    FROM judged WHERE p10 <= p90 GROUP BY lead_days)
SELECT forecast_id, menu, forecast_date, lead_days, coalesce(found, 0) AS margin,
    greatest(p10 - margin, 0) AS new_low, greatest(p90 + margin, new_low) AS new_high
FROM forecasts LEFT JOIN margins USING (lead_days)
WHERE p10 <= p90 AND forecast_date > {sql.LAST_DAY}"""


def quantile_loss_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pinball loss and calibration of raw quantile predictions, per step and level."""
    raw_predictions = read_table(spark, tables_dir, "raw_predictions")
    menu_codes = read_table(spark, tables_dir, "menu_codes")
    return accuracy.quantile_calibration(
        raw_predictions, menu_codes, units_sold(spark, tables_dir)
    )


QUANTILE_LOSS_BY_LEVEL_SQL = f"""WITH {sql.SERIES_CTE}, {sql.RAW_STEPS_CTE},
dated AS (
    SELECT *, {sql.FIRST_DAY} + time_idx AS sale_date
    FROM raw_steps JOIN menu_codes USING (menu_id)),
misses AS (
    SELECT step, unnest([2, 10, 25, 50, 75, 90, 98]) / 100 AS q, coalesce(n, 0) - unnest(v) AS miss
    FROM dated LEFT JOIN daily USING (menu, sale_date)
    WHERE time_idx >= 0 AND sale_date <= {sql.LAST_DAY})
SELECT step, q AS quantile_level, count(*) AS points,
    avg(miss * CASE WHEN miss < 0 THEN q - 1 ELSE q END) AS pinball_loss,
    avg(CAST(miss <= 0 AS INT)) AS share_covered
FROM misses GROUP BY ALL"""


def compare_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest the saved models' seven-day forecasts over all history and flag the best per menu."""

    def load_models() -> dict:
        weights = read_table(spark, tables_dir, "model_weights")
        return {
            days: model_from_weights(weights, WEEK, days)
            for days in REPORT_DAYS.values()
        }

    series, models = run_concurrently(
        spark, lambda: load_menu_series(spark, tables_dir), load_models
    )
    return best_model_per_menu(series, models)


COMPARE_SAVED_MODELS_SQL = f"""WITH {sql.HISTORIES_CTE},
{sql.scored("(SELECT * FROM histories WHERE days_left >= 7)", "step <= 7")}
SELECT s.menu, horizon_days, count(*) AS points, avg(abs(v[4] - t.n)) AS mae,
    row_number() OVER (PARTITION BY s.menu ORDER BY mae, horizon_days) = 1 AS is_best
FROM scored s JOIN series t ON t.menu = s.menu AND t.time_idx = s.time_idx + step
GROUP BY s.menu, horizon_days"""


def compare_gap_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare forecast error when days without sales are forward-filled versus zero-filled."""
    return gap_policy_errors(*load_series_and_week_model(spark, tables_dir))


COMPARE_GAP_POLICIES_SQL = f"""WITH {sql.SERIES_CTE},
filled AS (
    SELECT 'zero' AS gap_policy, * FROM series UNION ALL
    SELECT 'ffill', * REPLACE (
        last_value(nullif(n, 0) IGNORE NULLS) OVER (PARTITION BY menu ORDER BY time_idx) AS n)
    FROM series),
histories AS (
    SELECT *,
        list(n) OVER (PARTITION BY gap_policy, menu ORDER BY time_idx ROWS 29 PRECEDING) AS history
    FROM filled QUALIFY day_no >= 30 AND days_left >= 7),
{sql.scored("histories")}
SELECT gap_policy, step, count(*) AS points, avg(abs(v[4] - t.n)) AS mae, avg(v[4] - t.n) AS bias
FROM scored s JOIN series t ON t.menu = s.menu AND t.time_idx = s.time_idx + step GROUP BY ALL"""
