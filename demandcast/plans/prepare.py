"""Jobs that transform sales into model input tables."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandcast.cluster import materialize, run_concurrently
from demandcast.errors import DataQualityError
from demandcast.operators.calendar import with_time_index
from demandcast.operators.menus import (
    encode_menus,
    extend_dictionary,
    build_menu_dictionary,
    menu_units,
)
from demandcast.operators.ordering import sort_by_series
from demandcast.operators.panel import forecast_panel
from demandcast.operators.sales import DailyCounts, get_rejected_sales
from demandcast.operators.scaling import Scale, fit_scales, scale_features
from demandcast.operators.series import DailySeries
from demandcast.operators.windows import build_sliding_windows
from demandcast.settings import MONTH, WEEK, SeriesSpec
from demandcast.sources.layouts import read_date_range, write_by_date
from demandcast.sources.publishing import publish, get_published_path
from demandcast.sources.storage import Folder
from demandcast.sources.tables import (
    SALES_SCHEMA,
    TABLE_SCHEMAS,
    enforce_schema,
    write_table,
)

# Maps each model input column to its standardised output column.
SCALED_INPUTS = {"time_idx": "scaled_time", "sold_quantity": "scaled_quantity"}


def build_daily_counts(sales: DataFrame, output: str) -> DataFrame:
    """Publish ``counts`` per menu and day, and a ``quarantine`` of rows missing a menu or date."""
    spark = sales.sparkSession
    sales = enforce_schema(sales, SALES_SCHEMA, "sales")

    def write_counts(path: str) -> DataFrame:
        daily = DailyCounts.materialized(sales)
        indexed = with_time_index(daily.frame, daily.span)
        counts = indexed.select("menu", "sale_date", "time_idx", "sold_quantity")
        return write_by_date(counts, path, "sale_date")

    with publish(spark, output) as folder:
        counts, _ = run_concurrently(
            spark,
            lambda: write_counts(f"{folder}/counts"),
            lambda: get_rejected_sales(sales).write.parquet(f"{folder}/quarantine"),
        )
    return counts


def read_daily_counts(
    spark: SparkSession, output: str, start_date: date, end_date: date
) -> DataFrame:
    """Read a date range from the output of ``build_daily_counts``."""
    return read_date_range(
        spark,
        f"{get_published_path(spark, output)}/counts",
        "sale_date",
        start_date,
        end_date,
    )


def build_forecast_panel(
    sales: DataFrame, output: str, future_days: int = WEEK.horizon
) -> DataFrame:
    """Publish the scoring ``panel``, ordered by menu id and date, and its ``menus`` dictionary."""
    spark = sales.sparkSession
    daily = DailyCounts.materialized(enforce_schema(sales, SALES_SCHEMA, "sales"))
    dictionary = build_menu_dictionary(daily.frame)
    panel = sort_by_series(forecast_panel(daily, dictionary, future_days), "panel_date")
    with publish(spark, output) as folder:
        published_df, _ = run_concurrently(
            spark,
            lambda: write_table(panel, f"{folder}/panel"),
            lambda: dictionary.write.parquet(f"{folder}/menus"),
        )
    return published_df


def build_training_windows(
    sales: DataFrame, output: str, spec: SeriesSpec = MONTH
) -> DataFrame:
    """Publish sliding windows of history and target values as the ``windows`` table."""
    series = DailySeries.of(
        enforce_schema(sales, SALES_SCHEMA, "sales")
    ).with_menu_ids()
    windows = build_sliding_windows(series.frame, spec.history, spec.horizon).select(
        "menu", "origin_idx", "menu_id", "history", "targets"
    )
    with publish(sales.sparkSession, output) as folder:
        return write_table(windows, f"{folder}/windows")


def scale_inputs(
    sales: DataFrame, output: str, future_days: int = WEEK.horizon
) -> DataFrame:
    """Standardise the time index and quantity, and publish the statistics as ``scales.json``.

    Future placeholder rows are also scaled, but their zeros are excluded from the statistics.
    """
    spark = sales.sparkSession
    series = DailySeries.of(enforce_schema(sales, SALES_SCHEMA, "sales"))
    scales = fit_scales(series.by_day(), list(SCALED_INPUTS))
    with publish(spark, output) as folder:
        scale_params = {name: scale._asdict() for name, scale in scales.items()}
        Folder(spark, folder).write_text(
            "scales.json", json.dumps(scale_params, indent=2)
        )
    return scale_features(
        series.by_day(future_days), load_scales(spark, output), SCALED_INPUTS
    )


def load_scales(spark: SparkSession, output: str) -> dict[str, Scale]:
    """Load the statistics published by ``scale_inputs`` to apply the same scaling to other data."""
    scale_params = json.loads(
        Folder(spark, get_published_path(spark, output)).read_text("scales.json")
    )
    return {name: Scale(**params) for name, params in scale_params.items()}


def update_menu_codes(
    menu_codes: DataFrame, sales: DataFrame, output: str
) -> DataFrame:
    """Assign ids to new menus and publish ``menu_codes``; fail if a menu with sales has no id."""
    units_by_menu = materialize(
        menu_units(enforce_schema(sales, SALES_SCHEMA, "sales"))
    )
    existing_codes = enforce_schema(
        menu_codes, TABLE_SCHEMAS["menu_codes"], "menu codes"
    ).select("menu", "menu_id")
    with publish(sales.sparkSession, output) as folder:
        updated_codes = write_table(
            extend_dictionary(existing_codes, units_by_menu), f"{folder}/menu_codes"
        )
        if (
            missing_count := encode_menus(units_by_menu, updated_codes)
            .filter("menu_id IS NULL")
            .count()
        ):
            raise DataQualityError(f"{missing_count} menus with sales still have no id")
    return updated_codes
