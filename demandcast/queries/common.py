"""What the queries share: their usual inputs, and the answer when nothing can be trained."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from demandcast.cluster import run_concurrently, new_scratch_path
from demandcast.errors import NoTrainingWindowsError
from demandcast.models.linear import LinearModel
from demandcast.models.store import model_from_weights
from demandcast.operators.series import DailySeries
from demandcast.settings import WEEK
from demandcast.sources.tables import read_table
from demandcast.sources.workbooks import unpack_uploads

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

QUANTILE_COLUMNS_DDL = ", ".join(f"{name} double" for name in WEEK.level_names)
WEEK_SCORES_DDL = (
    f"menu string, origin_date date, step int, actual bigint, {QUANTILE_COLUMNS_DDL}"
)


def units_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "units_sold")


def forecast_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecast_rows")


def read_archived_forecast_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive table of forecast CSVs in the shape of a folder's files."""
    archive = read_table(spark, tables_dir, "forecast_files")
    return archive.selectExpr("file_id", "file_name", "binary(file_text) AS content")


def restore_workbook_folder(
    spark: SparkSession, tables_dir: str
) -> tuple[str, DataFrame]:
    """The archive table of workbooks restored as a folder of files, and its register of uploads."""
    uploads = read_table(spark, tables_dir, "sales_workbooks")
    folder = new_scratch_path(spark, "workbooks")
    unpack_uploads(uploads, folder)
    return folder, uploads


def load_menu_series(
    spark: SparkSession, tables_dir: str, last_days: int | None = None
) -> DailySeries:
    sales = units_sold(spark, tables_dir)
    return (
        DailySeries.of_last_days(sales, last_days)
        if last_days
        else DailySeries.of(sales)
    )


def load_series_and_week_model(
    spark: SparkSession, tables_dir: str, last_days: int | None = None
) -> tuple[DailySeries, LinearModel]:
    series, model = run_concurrently(
        spark,
        lambda: load_menu_series(spark, tables_dir, last_days),
        lambda: model_from_weights(
            read_table(spark, tables_dir, "model_weights"), WEEK
        ),
    )
    return series, model


def empty_if_no_windows(columns: str) -> Callable[[Query], Query]:
    """Let a query that cannot train say why and return no rows, with these ``columns``."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def run(spark: SparkSession, tables_dir: str) -> DataFrame:
            try:
                return query(spark, tables_dir)
            except NoTrainingWindowsError as error:
                log.warning("%s: %s", query.__name__, error)
                return spark.createDataFrame([], columns)

        return run

    return decorate
