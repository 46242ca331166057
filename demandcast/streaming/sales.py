"""Structured Streaming jobs for incoming sales."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandcast.cluster import cached, materialize, run_concurrently
from demandcast.functions.dates import date_key_col
from demandcast.operators.sales import (
    add_counts,
    drop_null_rows,
    get_rejected_sales,
    to_unit_counts,
    filter_valid_sales,
)
from demandcast.operators.uploads import skipped_workbooks, workbook_counts
from demandcast.plans.incremental import DAILY_COUNTS_SCHEMA, IncrementalSink
from demandcast.sources.files import passed_over_files
from demandcast.sources.stored_table import AppendOnlyTable, BatchId, VersionedTable
from demandcast.sources.tables import SALES_SCHEMA, TABLE_SCHEMAS, Schema, to_ddl
from demandcast.sources.workbooks import SUFFIX, decode_workbooks
from demandcast.streaming.routing import route_stream
from demandcast.streaming.runner import (
    configure_rocksdb_state_store,
    create_checkpointed_writer,
)

# Routing predicate for each output table, based on the arrival delay in days.
_ARRIVAL_PREDICATES = {"on_time": "delay <= 0", "late": "delay > 0"}
_SALES_WITH_DELAY_SCHEMA: Schema = {
    **TABLE_SCHEMAS["units_sold"],
    "sale_date": "date",
    "delay": "int",
}
_UNIQUE_SALES_SCHEMA: Schema = {"sale_id": "bigint", **SALES_SCHEMA}


class LiveCountSink(IncrementalSink):
    """Maintain counts and the latest sale time per menu and day, and quarantine rejected rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path)
        counts_schema = {**DAILY_COUNTS_SCHEMA, "last_sold_at": "timestamp_ntz"}
        quarantine_schema = {**TABLE_SCHEMAS["units_sold"], "reason": "string"}
        self.counts = VersionedTable(
            spark, f"{path}/counts", counts_schema, date_key_col("sale_date")
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{path}/quarantine", quarantine_schema
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._count(batch_df, batch_id),
            lambda: self.quarantine.append(
                batch_id, get_rejected_sales(batch_df).hint("rebalance")
            ),
        )

    def _count(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        updates_df = to_unit_counts(batch_df, "sold_at AS last_sold_at")
        if self.counts.live_paths() and not self.counts.has_applied(batch_id):
            counts_df, dates_df = _materialize_with_days(self._merge(updates_df))
            affected_partitions = self.counts.partitions_of(dates_df)
            self.counts.upsert(
                batch_id, counts_df, self._merge, affected_partitions, is_merged=True
            )
        else:
            self.counts.upsert(batch_id, updates_df, self._merge)

    @staticmethod
    def _merge(counts_df: DataFrame) -> DataFrame:
        return add_counts(counts_df, "max(last_sold_at) AS last_sold_at")

    def read(self) -> DataFrame:
        return self.counts.read()


def _materialize_with_days(counts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize ``counts_df`` and return it with its distinct sale dates, in a single pass.

    Only the dates are collected to the driver, so the size is bounded by the date range.
    """
    observation = Observation()
    materialized_df = materialize(
        counts_df.observe(
            observation, F.expr("collect_set(unix_date(sale_date)) AS days")
        )
    )
    sale_dates = pa.table({"sale_date": pa.array(observation.get["days"], pa.date32())})
    return materialized_df, counts_df.sparkSession.createDataFrame(sale_dates)


def deduplicate_sales_stream(
    sales_df: DataFrame, path: str, drain: bool = False
) -> StreamingQuery:
    """Append valid sales to the table at ``path``, dropping duplicates however late they arrive.

    Previously seen sales are keys in the state store, so a micro-batch costs one lookup per input
    row and never scans the output table.
    """
    configure_rocksdb_state_store(sales_df.sparkSession)
    deduplicated_df = (
        filter_valid_sales(sales_df).select(*_UNIQUE_SALES_SCHEMA).dropDuplicates()
    )
    return create_checkpointed_writer(deduplicated_df, path, drain).start(
        path, "parquet"
    )


def unique_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by ``deduplicate_sales_stream``."""
    return spark.read.schema(to_ddl(_UNIQUE_SALES_SCHEMA)).parquet(path)


class WorkbookCountSink(IncrementalSink):
    """Store daily counts per workbook from ``read_file_stream`` and quarantine skipped files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path)
        counts_schema = {"workbook_id": "bigint", **DAILY_COUNTS_SCHEMA}
        quarantine_schema = {
            "workbook_id": "bigint",
            "reason": "string",
            "problem": "string",
        }
        self._spark = spark
        self.counts = AppendOnlyTable(spark, f"{path}/counts", counts_schema)
        self.quarantine = AppendOnlyTable(
            spark, f"{path}/quarantine", quarantine_schema
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(decode_workbooks(batch_df)) as decoded_df:
            skipped_df = skipped_workbooks(decoded_df).hint("rebalance")
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.counts.append(batch_id, workbook_counts(decoded_df)),
                lambda: self.quarantine.append(batch_id, skipped_df),
            )

    def sweep(self, input_dir: str, ids_in_names: bool = False) -> None:
        """Idempotently count or quarantine files that the stream skips, such as empty files.

        This lists the entire input directory, so schedule it infrequently rather than in every
        micro-batch. It is safe to run concurrently with the stream.
        """
        files_df = passed_over_files(self._spark, input_dir, SUFFIX, ids_in_names)
        with cached(decode_workbooks(files_df)) as decoded_df:
            output_dfs = workbook_counts(decoded_df), skipped_workbooks(decoded_df)
            for table, df in zip((self.counts, self.quarantine), output_dfs):
                if not df.isEmpty():
                    new_df = df.join(table.read(), "workbook_id", "left_anti")
                    table.append(f"sweep-{uuid.uuid4().hex}", new_df)

    def read(self) -> DataFrame:
        return self.counts.read()


def split_late_sales(
    sales_df: DataFrame, path: str, drain: bool = False
) -> list[StreamingQuery]:
    """Route sales received after their sale date to ``late``, and the rest to ``on_time``.

    A single query writes both tables with exactly-once semantics. Sales with a null
    ``received_at`` have an undefined delay and are dropped.
    """
    delay_days = F.expr("datediff(CAST(received_at AS DATE), sale_date)")
    with_delay_df = drop_null_rows(
        filter_valid_sales(sales_df), "received_at"
    ).withColumn("delay", delay_days)
    return [route_stream(with_delay_df, path, _ARRIVAL_PREDICATES, drain)]


def summarize_lateness_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Summarize ``split_late_sales`` output by sale date: row count per table and maximum delay."""
    on_time_df, late_df = (
        spark.read.schema(to_ddl(_SALES_WITH_DELAY_SCHEMA)).parquet(f"{path}/{name}")
        for name in _ARRIVAL_PREDICATES
    )
    return (
        on_time_df.unionByName(late_df)
        .groupBy("sale_date")
        .agg(
            *(
                F.expr(f"count_if({predicate}) AS {name}_rows")
                for name, predicate in _ARRIVAL_PREDICATES.items()
            ),
            F.expr("greatest(max(delay), 0) AS longest_delay"),
        )
    )
