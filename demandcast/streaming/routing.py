"""Route streaming rows to multiple Parquet tables with a single scan of each micro-batch."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from demandcast.sources.publishing import is_published, publish, get_published_path
from demandcast.sources.storage import Folder
from demandcast.streaming.runner import create_checkpointed_writer


def route_stream(
    stream: DataFrame, path: str, routes: Mapping[str, str], drain: bool
) -> StreamingQuery:
    """Append each row to the first table under ``path`` whose SQL predicate in ``routes`` matches.

    Each batch is committed in ``_staged`` before its files are moved into the target tables. A
    retried batch moves only the remaining files, so no rows are lost or duplicated.
    """
    spark = stream.sparkSession
    folder = Folder(spark, path)
    for name in routes:
        if folder.exists(f"{name}/_spark_metadata"):
            raise FileExistsError(
                f"{folder.path}/{name} has the log of a file sink, which would hide new rows"
                " from readers; use a new folder"
            )
        folder.make(name)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_dir = f"{folder.path}/_staged/batch-{batch_id}"
        if not is_published(spark, staging_dir):
            with publish(spark, staging_dir) as run_dir:
                _write_by_target(batch_df, run_dir, routes)
        committed_dir = get_published_path(spark, staging_dir).removeprefix(
            f"{folder.path}/"
        )
        for name in routes:
            for file in folder.find(f"{committed_dir}/target={name}/part-*"):
                folder.move(file, f"{name}/{file.rpartition('/')[2]}")

    cases = " ".join(
        f"WHEN {predicate} THEN '{name}'" for name, predicate in routes.items()
    )
    routed = stream.selectExpr("*", f"CASE {cases} END AS target")
    return (
        create_checkpointed_writer(routed, path, drain)
        .foreachBatch(append_batch)
        .start()
    )


def _write_by_target(batch_df: DataFrame, path: str, targets: Collection[str]) -> None:
    # Tasks skip sorting by target as long as they stay below this open file limit. Batches run in
    # the stream's cloned session, so this setting does not affect other jobs.
    batch_df.sparkSession.conf.set(
        "spark.sql.maxConcurrentOutputFileWriters", len(targets) + 1
    )
    batch_df.write.parquet(path, partitionBy="target")
    # Write an empty file for targets with no rows so that readers can still infer the schema.
    for name in targets:
        batch_df.drop("target").limit(0).write.parquet(
            f"{path}/target={name}", mode="ignore"
        )
