"""Approximate queries with documented error bounds, for when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.models.trailing_mean import approximate_offsets
from demandcast.operators.accuracy import join_forecasts_to_actuals
from demandcast.operators.forecasts import with_lead_days
from demandcast.operators.sketches import (
    active_menus,
    estimate_best_sellers,
    estimate_quantiles,
)
from demandcast.queries.common import forecast_rows, load_menu_series, units_sold
from demandcast.settings import MONTH


def approx_residual_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the 30-day trailing-mean model's residual quantiles, within 0.2% rank error."""
    return approximate_offsets(load_menu_series(spark, tables_dir), MONTH)


def approx_active_menus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate, for each day, the number of distinct menus sold in the model's 30-day lookback."""
    return active_menus(units_sold(spark, tables_dir), MONTH.history)


def approx_best_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate which menus have at least 1% of each month's units; these dominate a pooled model."""
    return estimate_best_sellers(units_sold(spark, tables_dir))


def approx_error_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p98 absolute error of published forecasts by lead time."""
    forecasts = forecast_rows(spark, tables_dir)
    sales = units_sold(spark, tables_dir)
    forecasts_with_actuals = with_lead_days(join_forecasts_to_actuals(forecasts, sales))
    error_quantiles = estimate_quantiles(
        forecasts_with_actuals,
        "lead_days",
        "abs(actual - predicted_quantity)",
        (0.5, 0.9, 0.98),
    )
    return error_quantiles.toDF("lead_days", "quantile_level", "points", "abs_error")
