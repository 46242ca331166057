"""Queries that ingest spreadsheets, text exports and forecast files into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.cluster import new_scratch_path
from demandcast.operators.uploads import audit_workbooks
from demandcast.plans import ingest
from demandcast.queries.common import (
    read_archived_forecast_files,
    restore_workbook_folder,
)
from demandcast.sources.tables import read_table
from demandcast.sources.workbooks import decode_workbooks, uploads_as_files


def ingest_sales_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest a folder of uploaded workbooks into a single typed sales table."""
    folder, _ = restore_workbook_folder(spark, tables_dir)
    return ingest.ingest_workbooks(
        spark, folder, new_scratch_path(spark, "sales"), ids_in_names=True
    )


def audit_sales_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report data quality issues for each uploaded workbook."""
    uploads = read_table(spark, tables_dir, "sales_workbooks")
    return audit_workbooks(decode_workbooks(uploads_as_files(uploads)))


def parse_sheet_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse sale timestamps from mixed text formats and quarantine invalid rows."""
    rows = read_table(spark, tables_dir, "sheet_rows")
    return ingest.ingest_sheet_rows(rows, new_scratch_path(spark, "sheet-rows"))


PARSE_SHEET_TIMESTAMPS_SQL = r"""
WITH split AS (
    SELECT *, regexp_extract(trim(timestamp_text, ' '),
        '^(\d{4})[-/.](\d\d?)[-/.](\d\d?)'
            || '(?:[ T](\d\d?):(\d\d)(?::(\d\d(?:\.\d{1,6})?))?(?:Z|[+-]\d\d:\d\d)?)?$',
        ['y', 'm', 'd', 'hh', 'mm', 'ss']) AS t
    FROM sheet_rows),
typed AS (
    SELECT *, try_cast(t.y || '-' || t.m || '-' || t.d AS DATE) AS sale_date,
        coalesce(try_cast(t.hh AS BIGINT), 0) AS hh, coalesce(try_cast(t.mm AS BIGINT), 0) AS mm,
        coalesce(try_cast(t.ss AS DECIMAL(18, 6)), 0) AS ss
    FROM split)
SELECT sheet_id, row_no,
    CASE WHEN t.y > '0000' AND hh < 24 AND mm < 60 AND ss < 60
        THEN sale_date + to_microseconds(CAST((hh * 3600 + mm * 60 + ss) * 1000000 AS BIGINT))
    END AS sold_at,
    menu,
    CASE WHEN coalesce(trim(timestamp_text, ' '), '') = '' THEN 'no_time'
        WHEN sold_at IS NULL THEN 'bad_time'
        WHEN menu IS NULL THEN 'no_menu' ELSE 'ok' END AS status
FROM typed"""


def read_forecast_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse forecast CSV files into a single typed table and quarantine malformed records."""
    files = read_archived_forecast_files(spark, tables_dir)
    return ingest.ingest_forecast_files(
        files, new_scratch_path(spark, "forecast-files")
    )


def combine_sales_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine POS sales, workbooks and text exports into daily counts with a shared quarantine."""
    table_names = ("units_sold", "sales_workbooks", "sheet_rows")
    sources = (read_table(spark, tables_dir, name) for name in table_names)
    return ingest.combine_sources(*sources, new_scratch_path(spark, "all-sales"))
