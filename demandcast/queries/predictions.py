"""Queries that decode and post-process raw model predictions."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.cluster import new_scratch_path
from demandcast.operators.predictions import (
    points_and_bands,
    repair_quantiles,
    filter_valid_windows,
)
from demandcast.plans.report import publish_decoded_predictions
from demandcast.queries import shared_sql as sql
from demandcast.sources.tables import read_table


def decode_raw_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten raw predictions into a forecast table with menu names and dates."""
    table_names = ("raw_predictions", "menu_codes", "units_sold")
    tables = (read_table(spark, tables_dir, name) for name in table_names)
    return publish_decoded_predictions(
        *tables, new_scratch_path(spark, "decoded")
    ).drop("p10", "p90")


DECODE_RAW_PREDICTIONS_SQL = f"""WITH {sql.SERIES_CTE}, {sql.RAW_STEPS_CTE},
dated AS (SELECT *, {sql.FIRST_DAY} + time_idx AS forecast_date FROM raw_steps)
SELECT window_id, step, menu_id, menu, time_idx, forecast_date, v[4] AS predicted_quantity,
    v[1] AS band_low, v[7] AS band_high, forecast_date > {sql.LAST_DAY} AS is_future
FROM dated JOIN menu_codes USING (menu_id)
WHERE forecast_date IN (SELECT sale_date FROM daily)
    OR forecast_date - {sql.LAST_DAY} BETWEEN 1 AND 7"""


def point_forecasts_and_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive each point forecast and prediction interval variant from the raw quantiles."""
    return points_and_bands(
        filter_valid_windows(read_table(spark, tables_dir, "raw_predictions"))
    )


POINT_FORECASTS_AND_BANDS_SQL = f"""WITH {sql.RAW_STEPS_CTE}
SELECT window_id, step, menu_id, time_idx, v[4] AS median_value, list_avg(v) AS quantile_mean,
    (SELECT avg(o.v[s.step]) FROM raw_steps o WHERE o.window_id = s.window_id) AS horizon_mean,
    v[1] AS outer_low, v[7] AS outer_high, v[2] AS p10, v[6] AS p90
FROM raw_steps s"""


def repair_crossed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clip negative quantile predictions to zero and sort them to fix quantile crossing."""
    return repair_quantiles(
        filter_valid_windows(read_table(spark, tables_dir, "raw_predictions"))
    )


REPAIR_CROSSED_QUANTILES_SQL = f"""WITH {sql.RAW_STEPS_CTE}
SELECT window_id, step, v != list_sort(v) AS was_crossed, list_min(v) < 0 AS was_negative,
    {sql.unpack_quantiles("repaired")}
FROM (SELECT *, list_sort([greatest(x, 0) FOR x IN v]) AS repaired FROM raw_steps)"""
