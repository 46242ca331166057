"""Queries that run each streaming job on a replay of stored tables and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.cluster import run_concurrently, new_scratch_path
from demandcast.models.store import load_model
from demandcast.plans.incremental import IncrementalSink
from demandcast.queries import shared_sql as sql
from demandcast.queries.common import forecast_rows
from demandcast.sources.tables import read_table, table_path
from demandcast.streaming.forecasts import (
    BandBreachSink,
    ForecastErrorSink,
    LiveForecastSink,
)
from demandcast.streaming.replay import Replay, run_replays
from demandcast.streaming.runner import start
from demandcast.streaming.sales import (
    LiveCountSink,
    WorkbookCountSink,
    summarize_lateness_by_day,
    deduplicate_sales_stream,
    split_late_sales,
    unique_sales,
)


def _create_sales_replay(spark: SparkSession, tables_dir: str) -> Replay:
    return Replay.of_table(
        spark, table_path(tables_dir, "units_sold"), "units_sold", "received_at"
    )


def _replay_sales_into(
    spark: SparkSession, tables_dir: str, sink: IncrementalSink
) -> DataFrame:
    sales = _create_sales_replay(spark, tables_dir)
    run_replays([sales], [start(sales.stream, sink)])
    return sink.read()


def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally update daily counts per menu as sales arrive."""
    sink = LiveCountSink(spark, new_scratch_path(spark, "live-counts"))
    return _replay_sales_into(spark, tables_dir, sink)


STREAM_DAILY_COUNTS_SQL = f"""WITH {sql.SERIES_CTE}
SELECT menu, sale_date, count(*) AS sold_quantity, max(sold_at) AS last_sold_at
FROM sales GROUP BY ALL"""


def stream_unique_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the sales stream, since point-of-sale terminals can resend rows."""
    sales = _create_sales_replay(spark, tables_dir)
    path = new_scratch_path(spark, "unique-sales")
    run_replays([sales], [deduplicate_sales_stream(sales.stream, path)])
    return unique_sales(spark, path)


STREAM_UNIQUE_SALES_SQL = (
    f"WITH {sql.SERIES_CTE} SELECT DISTINCT sale_id, sold_at, menu FROM sales"
)


def stream_late_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count on-time and late sales per day; a sale is late if received after its sale date."""
    sales = _create_sales_replay(spark, tables_dir)
    path = new_scratch_path(spark, "late-sales")
    run_replays([sales], split_late_sales(sales.stream, path))
    return summarize_lateness_by_day(spark, path)


STREAM_LATE_SALES_SQL = f"""WITH {sql.SERIES_CTE}
SELECT sale_date, count(*) FILTER (delay <= 0) AS on_time_rows,
    count(*) FILTER (delay > 0) AS late_rows, CAST(greatest(max(delay), 0) AS INT) AS longest_delay
FROM (SELECT sale_date, CAST(received_at AS DATE) - sale_date AS delay FROM sales)
GROUP BY sale_date"""


def stream_workbook_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily counts for each workbook as it arrives in a watched directory."""
    uploads = Replay.of_uploads(read_table(spark, tables_dir, "sales_workbooks"))
    sink = WorkbookCountSink(spark, new_scratch_path(spark, "workbook-counts"))
    run_replays([uploads], [start(uploads.stream, sink)])
    sink.sweep(uploads.inbox, ids_in_names=True)
    return sink.read()


def stream_live_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh each menu's seven-day forecast as sales arrive."""
    model = load_model(spark, table_path(tables_dir, "model_weights"))
    sink = LiveForecastSink(spark, new_scratch_path(spark, "live-forecast"), model)
    return _replay_sales_into(spark, tables_dir, sink)


STREAM_LIVE_FORECAST_SQL = f"""WITH {sql.HISTORIES_CTE},
{sql.scored("(SELECT * FROM histories WHERE days_left = 0)")}
SELECT menu, step, sale_date + step AS forecast_date, v[4] AS predicted_quantity,
    v[1] AS band_low, v[7] AS band_high
FROM scored"""


def stream_band_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit an alert when a menu's daily sales exceed the upper bound of its prediction interval."""
    path = new_scratch_path(spark, "breaches")
    sink = BandBreachSink(spark, path, forecast_rows(spark, tables_dir))
    alerts = _replay_sales_into(spark, tables_dir, sink)
    return alerts.select("menu", "sale_date", "forecast_id", "p90", "sold_quantity")


STREAM_BAND_BREACHES_SQL = f"""WITH {sql.SERIES_CTE}, {sql.FORECASTS_CTE}
SELECT d.menu, sale_date, forecast_id, p90, n AS sold_quantity
FROM daily d JOIN current c ON c.menu = d.menu AND forecast_date = sale_date WHERE n > p90"""


def stream_forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track daily forecast accuracy as sales and new forecasts arrive."""
    forecasts_path = table_path(tables_dir, "forecast_rows")
    sales, forecasts = run_concurrently(
        spark,
        lambda: _create_sales_replay(spark, tables_dir),
        lambda: Replay.of_table(spark, forecasts_path, "forecast_rows", "issued_at"),
    )
    sink = ForecastErrorSink(spark, new_scratch_path(spark, "forecast-errors"))
    run_replays(
        [sales, forecasts], [start(sink.events(sales.stream, forecasts.stream), sink)]
    )
    return sink.read()


STREAM_FORECAST_ERRORS_SQL = f"""WITH {sql.FORECAST_ACTUALS_CTE}
SELECT forecast_date, count(*) AS menus, sum(predicted_quantity) AS forecast_total,
    CAST(sum(actual) AS BIGINT) AS actual_total, avg(abs(miss)) AS mae
FROM judged SEMI JOIN current USING (forecast_id) GROUP BY forecast_date"""
