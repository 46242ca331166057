"""Sinks that update tables incrementally, one batch at a time."""

from __future__ import annotations

from abc import ABC, abstractmethod
from bisect import bisect_left
from datetime import datetime, timedelta
from itertools import accumulate, pairwise
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.cluster import cached, run_concurrently
from demandcast.functions.dates import date_key_col, event_date, month_key_col
from demandcast.operators.forecasts import current_forecasts, unusable_rows, usable_rows
from demandcast.operators.sales import add_counts, drop_null_rows, to_unit_counts
from demandcast.operators.uploads import get_latest_uploads
from demandcast.settings import require_positive
from demandcast.sources.publishing import CommitLog
from demandcast.sources.stored_table import AppendOnlyTable, BatchId, VersionedTable
from demandcast.sources.tables import SALES_SCHEMA, TABLE_SCHEMAS, Schema
from demandcast.sources.workbooks import decode_workbooks, uploads_as_files

DAILY_COUNTS_SCHEMA: Schema = {
    "menu": "string",
    "sale_date": "date",
    "sold_quantity": "bigint",
}

_MIN_TIMESTAMP_SQL = f"TIMESTAMP_NTZ'{datetime.min}'"


class IncrementalSink(ABC):
    """Base class for tables under ``path`` that ingest batches from a scheduled job or a stream.

    Merges are commutative, so batch order and boundaries do not affect the result. Writes are
    idempotent: a batch id that was already applied is ignored.
    """

    # The input columns that the sink reads from each batch.
    columns: ClassVar[tuple[str, ...]] = ("*",)

    def __init__(self, path: str) -> None:
        self.path = path

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Merge one batch into the sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the merged result of all applied batches."""


def build_batch_predicates(
    df: DataFrame, arrival_col: str, batches: int = 3
) -> list[str]:
    """Build SQL predicates that split a table into roughly equal batches, in arrival order.

    Boundaries fall on whole hours and are computed from exact hourly row counts, so the same rows
    produce the same batches regardless of storage layout.
    """
    require_positive(batches=batches)
    hour_sql = f"timestampdiff(HOUR, {_MIN_TIMESTAMP_SQL}, {arrival_col})"
    hourly_counts = sorted(
        drop_null_rows(df, arrival_col).groupBy(F.expr(hour_sql)).count().collect()
    )
    cumulative = list(accumulate(count for _, count in hourly_counts))
    thresholds = (
        [cumulative[-1] * i / batches for i in range(1, batches)]
        if hourly_counts
        else []
    )
    end_hours = (
        datetime.min + timedelta(hours=hourly_counts[bisect_left(cumulative, n)][0])
        for n in thresholds
    )
    upper_bounds = [
        f"{arrival_col} < TIMESTAMP_NTZ'{end}' + INTERVAL 1 HOUR" for end in end_hours
    ]
    predicates = [
        f"NOT ({previous}) AND {current}"
        for previous, current in pairwise(["false", *upper_bounds, "true"])
    ]
    return [f"{arrival_col} IS NULL OR {predicates[0]}", *predicates[1:]]


def backfill(
    sink: IncrementalSink, df: DataFrame, arrival_col: str, batches: int = 3
) -> DataFrame:
    """Backfill a new sink from stored rows in arrival order, and return its contents.

    Batch boundaries are committed first, so a resumed run reuses them even if the source table
    has grown.
    """
    commit_log = CommitLog(df.sparkSession, f"{sink.path}/_backfill")
    if commit_log.latest() is None:
        commit_log.append({"batches": build_batch_predicates(df, arrival_col, batches)})
    for batch_no, predicate in enumerate(commit_log.latest()["batches"]):
        sink.apply(df.filter(predicate), f"backfill-{batch_no}")
    return sink.read()


class DailyCountSink(IncrementalSink):
    """Sales counts per menu and day, with their earliest and latest arrival timestamps.

    A batch rewrites only the date partitions it has sales for, however late the data arrives.
    """

    columns = (*SALES_SCHEMA, "received_at")

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path)
        arrival_schema = {
            "first_received_at": "timestamp_ntz",
            "last_received_at": "timestamp_ntz",
        }
        schema = {**DAILY_COUNTS_SCHEMA, **arrival_schema}
        self.counts = VersionedTable(
            spark, f"{path}/counts", schema, date_key_col("sale_date")
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        arrival_exprs = (
            "received_at AS first_received_at",
            "received_at AS last_received_at",
        )
        self.counts.upsert(
            batch_id, to_unit_counts(batch_df, *arrival_exprs), self._merge
        )

    @staticmethod
    def _merge(counts: DataFrame) -> DataFrame:
        return add_counts(
            counts,
            "min(first_received_at) AS first_received_at",
            "max(last_received_at) AS last_received_at",
        )

    def read(self) -> DataFrame:
        return self.counts.read()


class CurrentForecastSink(IncrementalSink):
    """Serving table with one current forecast per menu and day; invalid rows are quarantined."""

    _KEY_AND_VERSION = ("menu", "forecast_date", "forecast_id", "origin_date")
    _VALUES = ("issued_at", "predicted_quantity", "p10", "p90")

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path)
        source_schema = TABLE_SCHEMAS["forecast_rows"]
        schema = {
            name: source_schema[name]
            for name in (*self._KEY_AND_VERSION, *self._VALUES)
        }
        self.current = VersionedTable(
            spark, f"{path}/current", schema, date_key_col("forecast_date")
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{path}/quarantine", {**source_schema, "reason": "string"}
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        valid_df = usable_rows(batch_df).select(*self._KEY_AND_VERSION, *self._VALUES)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.current.upsert(batch_id, valid_df, self._newest),
            lambda: self.quarantine.append(
                batch_id, unusable_rows(batch_df).hint("rebalance")
            ),
        )

    def _newest(self, forecasts: DataFrame) -> DataFrame:
        return current_forecasts(forecasts, *self._VALUES)

    def read(self) -> DataFrame:
        return self.current.read()


class LatestWorkbookSink(IncrementalSink):
    """Daily counts per ``file_path``, always from that path's latest readable upload.

    The table also stores a marker row with a null menu for each current upload, so an upload with
    no sales still supersedes an older one that is applied later. A batch rewrites the upload-month
    partitions of its own uploads and of existing uploads for the same paths.
    """

    _MARKER = "menu IS NULL AND sale_date IS NULL"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path)
        upload_schema = {
            "file_path": "string",
            "uploaded_at": "timestamp_ntz",
            "workbook_id": "bigint",
        }
        schema = {**upload_schema, **DAILY_COUNTS_SCHEMA}
        self.counts = VersionedTable(
            spark, f"{path}/counts", schema, month_key_col("uploaded_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        upload_metadata = batch_df.select("workbook_id", "file_path", "uploaded_at")
        paths = upload_metadata.select("file_path").distinct()
        existing_uploads = (
            self.counts.read()
            .filter(self._MARKER)
            .join(paths, "file_path", "left_semi")
        )
        affected_months = self.counts.partitions_of(
            upload_metadata.union(existing_uploads.select(*upload_metadata.columns))
        )
        counts = (
            decode_workbooks(uploads_as_files(batch_df))
            .filter("status = 'ok'")
            .groupBy("workbook_id", "menu", event_date("sold_at").alias("sale_date"))
            .agg(F.expr("count(*) AS sold_quantity"))
        )
        with cached(counts.join(upload_metadata, "workbook_id")) as changes:
            self.counts.upsert(batch_id, changes, self._standing, affected_months)

    def _standing(self, counts: DataFrame) -> DataFrame:
        latest = get_latest_uploads(counts.filter(self._MARKER))
        # Deduplicate: an upload redelivered in a later batch yields rows identical to those stored.
        return counts.join(latest, "workbook_id", "left_semi").distinct()

    def read(self) -> DataFrame:
        counts = drop_null_rows(self.counts.read(), "menu", "sale_date")
        return counts.select(
            "file_path", "menu", "sale_date", "workbook_id", "sold_quantity"
        )
