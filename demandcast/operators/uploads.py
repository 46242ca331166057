"""Process sales uploaded by outlets, either as decoded workbooks or as raw text rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.dates import parse_timestamp
from demandcast.operators.sales import filter_valid_sales


def get_workbook_rows(decoded: DataFrame) -> DataFrame:
    """Return (workbook_id, row_no, sold_at, menu) for all data rows, including incomplete ones."""
    return decoded.filter("row_no IS NOT NULL").select(
        "workbook_id", "row_no", "sold_at", "menu"
    )


def skipped_workbooks(decoded: DataFrame) -> DataFrame:
    """Return (workbook_id, reason, problem) for every file without a readable sales sheet."""
    return decoded.filter("status != 'ok'").selectExpr(
        "workbook_id", "status AS reason", "problem"
    )


def get_readable_workbook_ids(decoded: DataFrame) -> DataFrame:
    """Return the ``workbook_id`` of every file that was not skipped, even if it has no sales."""
    return decoded.filter("status = 'ok' AND row_no IS NULL").select("workbook_id")


def workbook_counts(decoded: DataFrame) -> DataFrame:
    """Aggregate rows with a timestamp and menu to (workbook_id, menu, sale_date, sold_quantity)."""
    grouped = filter_valid_sales(decoded).groupBy("workbook_id", "menu", "sale_date")
    return grouped.agg(F.expr("count(*) AS sold_quantity"))


def audit_workbooks(decoded: DataFrame) -> DataFrame:
    """Return one row per workbook with its status and, if that is ``ok``, data quality metrics."""
    metrics = {
        "data_rows": "count(row_no)",
        "bad_times": "count(row_no) - count(sold_at)",
        "missing_menus": "count(row_no) - count(menu)",
        "first_sold_at": "min(sold_at)",
        "last_sold_at": "max(sold_at)",
    }
    return decoded.groupBy("workbook_id", "status").agg(
        *(
            F.expr(f"IF(status = 'ok', {sql}, NULL) AS {name}")
            for name, sql in metrics.items()
        )
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the ``workbook_id`` of each ``file_path``'s latest upload, breaking ties by highest id."""
    latest = F.expr("max(struct(uploaded_at, workbook_id)).workbook_id AS workbook_id")
    return uploads.groupBy("file_path").agg(latest).select("workbook_id")


def get_latest_readable_uploads(
    decoded: DataFrame, upload_metadata: DataFrame
) -> DataFrame:
    """Return the ``workbook_id`` of the latest readable upload for each path.

    ``upload_metadata`` holds (workbook_id, file_path, uploaded_at). An unreadable upload never
    supersedes an earlier one.
    """
    uploads = upload_metadata.select("workbook_id", "file_path", "uploaded_at")
    return get_latest_uploads(
        uploads.join(get_readable_workbook_ids(decoded), "workbook_id")
    )


def parse_sheet_rows(df: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``sold_at`` and a ``status`` of no_time, bad_time, no_menu or ok to raw text rows.

    With ``strict``, an unparseable timestamp fails the job at execution time.
    """
    bad_time_sql = (
        "raise_error('unreadable time: ' || timestamp_text)" if strict else "'bad_time'"
    )
    status_sql = f"""CASE WHEN coalesce(trim(timestamp_text), '') = '' THEN 'no_time'
        WHEN sold_at IS NULL THEN {bad_time_sql} WHEN menu IS NULL THEN 'no_menu' ELSE 'ok' END"""
    parsed = df.withColumn("sold_at", parse_timestamp("timestamp_text"))
    return parsed.withColumn("status", F.expr(status_sql))
