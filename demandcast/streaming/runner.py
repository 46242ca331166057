"""Helpers for reading file streams and starting checkpointed streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from demandcast.plans.incremental import IncrementalSink
from demandcast.sources.files import WATCH_OPTIONS
from demandcast.sources.tables import TABLE_SCHEMAS, to_ddl

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure_rocksdb_state_store(spark: SparkSession) -> None:
    """Enable the RocksDB state store and changelog checkpointing, keeping any existing settings."""
    for key, value in _ROCKSDB_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read_table_stream(
    spark: SparkSession,
    inbox: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``inbox`` using the declared schema of ``table``.

    Each micro-batch reads all available files, up to ``max_files_per_trigger`` if set.
    """
    options = (
        {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    )
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
    return reader.options(**WATCH_OPTIONS, **options).parquet(inbox)


def create_checkpointed_writer(
    stream: DataFrame, path: str, drain: bool
) -> DataStreamWriter:
    """Create a stream writer that checkpoints alongside the tables in ``path``.

    The checkpoint and tables must be kept together. With ``drain``, the query stops after
    processing all available data.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{path}/_progress")
    return writer.trigger(availableNow=True) if drain else writer


def start(
    stream: DataFrame, sink: IncrementalSink, drain: bool = False
) -> StreamingQuery:
    """Start writing ``stream`` to ``sink``, resuming from the last checkpoint."""
    # Spark cannot prune columns through foreachBatch, so select the required ones up front.
    projected = stream.select(*sink.columns)
    return (
        create_checkpointed_writer(projected, sink.path, drain)
        .foreachBatch(sink.apply)
        .start()
    )
