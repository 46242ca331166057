"""Replay a stored table through a streaming job in micro-batches, without modifying its rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from demandcast.cluster import new_scratch_path
from demandcast.plans.incremental import build_batch_predicates
from demandcast.sources.files import unpack_files, read_file_stream
from demandcast.sources.storage import Folder
from demandcast.sources.tables import TABLE_SCHEMAS, enforce_schema
from demandcast.sources.workbooks import SUFFIX, uploads_as_files
from demandcast.streaming.runner import read_table_stream


@dataclass(frozen=True)
class Replay:
    """A ``stream`` that reads from ``inbox``, with a ``staging`` folder of pending batches."""

    stream: DataFrame
    inbox: str
    staging: Folder

    @classmethod
    def of_table(
        cls,
        spark: SparkSession,
        path: str,
        table: str,
        arrival_col: str,
        num_batches: int = 3,
    ) -> Replay:
        """Replay the declared ``table`` at ``path`` in arrival order, regardless of file layout."""
        df = enforce_schema(spark.read.parquet(path), TABLE_SCHEMAS[table], table)
        staging = _create_staging_folder(spark)
        batched = df.selectExpr(
            "*", f"{_batch_number_sql(df, arrival_col, num_batches)} AS batch"
        )
        batched.write.parquet(f"{staging.path}/waiting", partitionBy="batch")
        inbox = f"{staging.path}/inbox"
        return cls(read_table_stream(spark, inbox, table), inbox, staging)

    @classmethod
    def of_uploads(cls, uploads: DataFrame, num_batches: int = 3) -> Replay:
        """Replay a workbook archive table as a file stream in upload order."""
        spark = uploads.sparkSession
        staging = _create_staging_folder(spark)
        subfolder = f"concat('batch=', {_batch_number_sql(uploads, 'uploaded_at', num_batches)})"
        files = uploads_as_files(uploads, f"{subfolder} AS subfolder")
        unpack_files(files, f"{staging.path}/waiting")
        inbox = f"{staging.path}/inbox"
        return cls(
            read_file_stream(spark, inbox, SUFFIX, ids_in_names=True), inbox, staging
        )

    def deliver(self) -> bool:
        """Move the next pending batch into the inbox. Return False if none remain."""
        pending = self.staging.find("waiting/batch=*")
        if pending:
            self.staging.move(
                pending[0], pending[0].replace("waiting/batch=", "inbox/", 1)
            )
        return bool(pending)


def _create_staging_folder(spark: SparkSession) -> Folder:
    folder = Folder(spark, new_scratch_path(spark, "replay"))
    folder.make("inbox")
    return folder


def _batch_number_sql(df: DataFrame, arrival_col: str, num_batches: int) -> str:
    predicates = enumerate(build_batch_predicates(df, arrival_col, num_batches))
    cases = " ".join(
        f"WHEN {predicate} THEN '{index:05d}'" for index, predicate in predicates
    )
    return f"CASE {cases} END"


def run_replays(replays: Sequence[Replay], queries: Sequence[StreamingQuery]) -> None:
    """Deliver batches in order, wait for the queries to process each, then stop the queries."""
    try:
        delivered = True
        while delivered:
            delivered = any([replay.deliver() for replay in replays])
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
