"""Queries that build tables incrementally, processing batches in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.cluster import new_scratch_path
from demandcast.plans.incremental import (
    CurrentForecastSink,
    DailyCountSink,
    LatestWorkbookSink,
    backfill,
)
from demandcast.queries.common import forecast_rows, units_sold
from demandcast.queries.shared_sql import FORECASTS_CTE, SERIES_CTE
from demandcast.sources.tables import read_table


def merge_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge incoming sales into the stored daily counts without recomputing history."""
    sink = DailyCountSink(spark, new_scratch_path(spark, "daily-counts"))
    return backfill(sink, units_sold(spark, tables_dir), "received_at")


MERGE_DAILY_COUNTS_SQL = f"""WITH {SERIES_CTE}
SELECT menu, sale_date, count(*) AS sold_quantity, min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM sales GROUP BY ALL"""


def upsert_current_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert published runs into a serving table of the latest forecast per menu and day."""
    sink = CurrentForecastSink(spark, new_scratch_path(spark, "current-forecasts"))
    return backfill(sink, forecast_rows(spark, tables_dir), "issued_at")


UPSERT_CURRENT_FORECASTS_SQL = f"""WITH {FORECASTS_CTE}
SELECT menu, forecast_date, forecast_id, origin_date, issued_at, predicted_quantity, p10, p90
FROM current"""


def replace_resent_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain daily counts, replacing a workbook's counts when its path is uploaded again."""
    sink = LatestWorkbookSink(spark, new_scratch_path(spark, "workbook-counts"))
    return backfill(
        sink, read_table(spark, tables_dir, "sales_workbooks"), "uploaded_at"
    )
