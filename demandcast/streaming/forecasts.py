"""Streaming jobs that update forecasts, alerts and accuracy metrics as sales arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.cluster import materialize, run_concurrently
from demandcast.functions.dates import date_sql, date_key_col, to_date_key
from demandcast.models.scoring import flatten_forecasts, point_and_band, score_windows
from demandcast.models.store import SavedModel
from demandcast.operators.calendar import DateSpan, time_bounds
from demandcast.operators.forecasts import (
    VERSION_COLUMNS,
    current_forecasts,
    usable_rows,
)
from demandcast.operators.sales import (
    add_counts,
    daily_counts,
    to_unit_counts,
    filter_valid_sales,
)
from demandcast.operators.series import build_series_frame
from demandcast.plans.incremental import DAILY_COUNTS_SCHEMA, IncrementalSink
from demandcast.sources.stored_table import BatchId, VersionedTable
from demandcast.sources.tables import SALES_SCHEMA


class LiveForecastSink(IncrementalSink):
    """Recompute the forecast for every menu after each batch of sales.

    A batch can advance the last sale date, which shifts the lookback window for all menus. Every
    menu is therefore rescored, reading only that window and one date range row per menu.
    """

    columns = tuple(SALES_SCHEMA)

    def __init__(self, spark: SparkSession, path: str, saved_model: SavedModel) -> None:
        super().__init__(path)
        self._saved = saved_model
        self._ranks = point_and_band(saved_model.model.spec)
        menus_schema = {"menu": "string", "first_date": "date", "last_date": "date"}
        forecasts_schema = {"menu": "string", "step": "int", "forecast_date": "date"}
        forecasts_schema |= dict.fromkeys(self._ranks, "double")
        self.counts = VersionedTable(
            spark, f"{path}/counts", DAILY_COUNTS_SCHEMA, date_key_col("sale_date")
        )
        self.menus = VersionedTable(spark, f"{path}/menus", menus_schema)
        self.forecasts = VersionedTable(spark, f"{path}/forecasts", forecasts_schema)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        sale_dates = filter_valid_sales(batch_df).selectExpr(
            "menu", "sale_date AS first_date", "sale_date AS last_date"
        )
        by_menu = sale_dates.unionByName(self.menus.read()).groupBy("menu")
        date_aggs = F.expr("min(first_date) AS first_date"), F.expr(
            "max(last_date) AS last_date"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.counts.upsert(batch_id, to_unit_counts(batch_df), add_counts),
            lambda: self.menus.replace(batch_id, by_menu.agg(*date_aggs)),
        )
        first_date, last_date = self.menus.read().agg(*date_aggs).collect()[0]
        if last_date:
            span = DateSpan(self._saved.first_date or first_date, last_date)
            self.forecasts.replace(batch_id, self._score(span))

    def _score(self, span: DateSpan) -> DataFrame:
        model = self._saved.model
        days = [span.last - timedelta(offset) for offset in range(model.spec.history)]
        start = date_sql(days[-1])
        recent_counts = self.counts.read({to_date_key(day) for day in days}).filter(
            f"sale_date >= {start}"
        )
        # Add a zero count on the window's first day so that each older menu's series starts there.
        older_menus = self.menus.read().filter(f"first_date < {start}")
        padding = older_menus.selectExpr(
            "menu", f"{start} AS sale_date", "0L AS sold_quantity"
        )
        histories = build_series_frame(recent_counts.unionByName(padding), span)
        return flatten_forecasts(score_windows(histories, model, self._ranks), span)

    def read(self) -> DataFrame:
        return self.forecasts.read()


class BandBreachSink(IncrementalSink):
    """Record one alert per menu and day when sales exceed the current forecast's upper bound (p90).

    Only days with an upper bound are counted. The first batch to exceed it sets ``alert_batch``.
    The count and alert are committed in the same row, so restarts cannot lose or duplicate alerts.
    """

    columns = tuple(SALES_SCHEMA)

    def __init__(
        self, spark: SparkSession, path: str, forecast_rows: DataFrame
    ) -> None:
        super().__init__(path)
        upper_bounds = current_forecasts(usable_rows(forecast_rows), "p90").filter(
            "p90 IS NOT NULL"
        )
        self._bands = materialize(
            upper_bounds.selectExpr(
                "menu", "forecast_date AS sale_date", "forecast_id", "p90"
            )
        )
        schema = {
            **DAILY_COUNTS_SCHEMA,
            "forecast_id": "bigint",
            "p90": "double",
            "alert_batch": "string",
        }
        self.watched = VersionedTable(
            spark, f"{path}/watched", schema, date_key_col("sale_date")
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        def merge(df: DataFrame) -> DataFrame:
            totals = add_counts(
                df,
                "max(forecast_id) AS forecast_id",
                "max_by(p90, forecast_id) AS p90",
                "max(alert_batch) AS alert_batch",
            )
            alert_batch = F.coalesce("alert_batch", F.lit(str(batch_id)))
            return totals.withColumn(
                "alert_batch", F.when(F.expr("sold_quantity > p90"), alert_batch)
            )

        counts_with_bounds = daily_counts(batch_df).join(
            self._bands, ["menu", "sale_date"]
        )
        updates = materialize(
            counts_with_bounds.selectExpr("*", "string(NULL) AS alert_batch")
        )
        self.watched.upsert(
            batch_id, updates, merge, self.watched.partitions_of(updates)
        )

    def read(self) -> DataFrame:
        return self.watched.read().filter("alert_batch IS NOT NULL")


class ForecastErrorSink(IncrementalSink):
    """Maintain daily accuracy metrics, recomputed when late sales or newer forecasts arrive.

    Use ``events`` to union both sources into the input stream. A stream-stream join could not
    retract rows that are superseded by later data.
    """

    _FORECAST = (
        "struct<origin_date: date, forecast_id: bigint, predicted_quantity: double>"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path)
        pairs_schema = {
            "menu": "string",
            "forecast_date": "date",
            "actual": "bigint",
            "forecast": self._FORECAST,
        }
        metrics_schema = {
            "forecast_date": "date",
            "menus": "bigint",
            "forecast_total": "double",
            "actual_total": "bigint",
            "mae": "double",
            "units": "bigint",
        }
        partition_expr = date_key_col("forecast_date")
        self.pairs = VersionedTable(
            spark, f"{path}/pairs", pairs_schema, partition_expr
        )
        self.days = VersionedTable(
            spark, f"{path}/days", metrics_schema, partition_expr
        )

    @staticmethod
    def events(sales: DataFrame, forecast_rows: DataFrame) -> DataFrame:
        """Union valid sales and forecasts into a common schema, keyed by menu and date."""
        actuals = filter_valid_sales(sales).selectExpr(
            "menu", "sale_date AS forecast_date", "1L AS actual"
        )
        forecast_sql = (
            f"struct({', '.join(VERSION_COLUMNS)}, predicted_quantity) AS forecast"
        )
        forecasts = usable_rows(forecast_rows).selectExpr(
            "menu", "forecast_date", "0L AS actual", forecast_sql
        )
        return forecasts.unionByName(actuals, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        # The merge has to sort its input, so reduce the sales with a hash aggregation first.
        grouped = batch_df.groupBy("menu", "forecast_date", "forecast")
        updates = materialize(grouped.agg(F.sum("actual").alias("actual")))
        affected_partitions = self.pairs.partitions_of(updates)
        self.pairs.upsert(batch_id, updates, self._merge, affected_partitions)
        by_date = self.pairs.read(affected_partitions).groupBy("forecast_date")
        metrics = by_date.agg(
            F.expr("count(forecast) AS menus"),
            F.expr("sum(forecast.predicted_quantity) AS forecast_total"),
            F.expr("sum(IF(forecast IS NULL, 0, actual)) AS actual_total"),
            F.expr("avg(abs(actual - forecast.predicted_quantity)) AS mae"),
            F.expr("sum(actual) AS units"),
        )
        self.days.replace(batch_id, metrics, affected_partitions)

    @staticmethod
    def _merge(events: DataFrame) -> DataFrame:
        grouped = events.groupBy("menu", "forecast_date")
        return grouped.agg(
            F.expr("sum(actual) AS actual"), F.expr("max(forecast) AS forecast")
        )

    def read(self) -> DataFrame:
        """Return metrics for days that have forecasts and fall within the observed sales range."""
        metrics = self.days.read()
        sales_bounds = time_bounds(metrics.filter("units > 0"), "forecast_date")
        return (
            metrics.filter("menus > 0")
            .filter(sales_bounds.holds("forecast_date"))
            .drop("units")
        )
