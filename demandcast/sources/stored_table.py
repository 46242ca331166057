"""Parquet tables with exactly-once batch writes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.cluster import limit_listing_tasks, materialize, get_shuffle_partitions
from demandcast.sources.publishing import CommitLog
from demandcast.sources.storage import Folder
from demandcast.sources.tables import Schema, to_ddl, empty_table

BatchId = int | str
Partitions = Collection[int]


class AppendOnlyTable:
    """An append-only table. Each batch is staged, then moved to a folder named by batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._folder.make("batches")

    def append(self, batch_id: BatchId, df: DataFrame) -> None:
        """Append ``df`` unless ``batch_id`` has already been written."""
        batch_dir = f"batches/batch-{quote(str(batch_id), safe='')}"
        if not self._folder.exists(batch_dir):
            staging_dir = f"draft-{uuid.uuid4().hex}"
            df.select(*self._schema).write.parquet(f"{self._folder.path}/{staging_dir}")
            self._folder.move(staging_dir, batch_dir)

    def read(self) -> DataFrame:
        reader = self._spark.read.schema(to_ddl(self._schema))
        return reader.parquet(f"{self._folder.path}/batches", recursiveFileLookup=True)


class VersionedTable:
    """A partitioned table whose commit log tracks active data folders and applied batch IDs.

    Each batch writes new folders for the affected partitions only. The data and batch ID are
    committed atomically, so retrying or resuming a batch neither loses nor duplicates data.
    ``partition_expr`` must map every row to a low-cardinality integer, such as a date key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_expr: Column | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._partition = (
            F.lit(0) if partition_expr is None else partition_expr
        ).alias("part")
        self._is_partitioned = partition_expr is not None
        self._log = CommitLog(spark, path)
        self._head = self._log.latest() or {
            "batches_below": 0,
            "batches": [],
            "partitions": {},
        }

    def has_applied(self, batch_id: BatchId) -> bool:
        in_sequence = (
            isinstance(batch_id, int) and 0 <= batch_id < self._head["batches_below"]
        )
        return in_sequence or batch_id in self._head["batches"]

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of ``df``, without a Spark job if it is local."""
        parts = df.select(self._partition)
        return list(
            {
                row.part
                for row in (parts if df.isLocal() else parts.distinct()).collect()
            }
        )

    def live_paths(self, partitions: Partitions | None = None) -> list[str]:
        """Return the data paths of the current snapshot, excluding superseded folders."""
        return [
            f"{self._folder.path}/{folder}/part={part}"
            for part, folders in self._head["partitions"].items()
            if partitions is None or int(part) in partitions
            for folder in folders
        ]

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the snapshot last seen by this instance, optionally limited to ``partitions``."""
        paths = self.live_paths(partitions)
        if not paths:
            return empty_table(self._spark, self._schema)
        limit_listing_tasks(self._spark)
        return self._spark.read.schema(to_ddl(self._schema)).parquet(*paths)

    def upsert(
        self,
        batch_id: BatchId,
        df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        partitions: Partitions | None = None,
        is_merged: bool = False,
    ) -> None:
        """Upsert ``df`` by applying ``merge`` to the existing and new rows of affected partitions.

        To find those partitions with a single scan of the batch, ``df`` is first merged on its
        own. To include additional partitions in the merge, pass the full set in ``partitions``.

        Set ``is_merged`` if ``df`` is already a materialized result of ``merge``. Rows in new
        partitions are then written without being merged again.
        """
        if self.has_applied(batch_id):
            return
        if partitions is None and self.live_paths():
            df = materialize(merge(df))
            partitions = self.partitions_of(df)
        affected_partitions = set(partitions or ())
        existing = self.read(affected_partitions)
        new_partitions = affected_partitions - set(map(int, self._head["partitions"]))
        if is_merged and new_partitions:
            is_new = self._partition.isin(new_partitions)
            merged = merge(df.filter(~is_new).unionByName(existing)).unionByName(
                df.filter(is_new)
            )
        else:
            merged = merge(df.unionByName(existing))
        self.replace(batch_id, merged, affected_partitions)

    def replace(
        self, batch_id: BatchId, df: DataFrame, partitions: Partitions | None = None
    ) -> None:
        """Overwrite the given partitions, or by default the whole table, with ``df``."""
        if self.has_applied(batch_id):
            return
        run_folder = self._log.next_folder()
        output = df.select(*self._schema, self._partition)
        if self._is_partitioned:
            # Range partitioning writes one file per small partition and splits large partitions
            # across tasks.
            key = output.columns[0]
            output = output.repartitionByRange(
                get_shuffle_partitions(self._spark), "part", key
            )
        output.write.parquet(f"{self._folder.path}/{run_folder}", partitionBy="part")
        manifest = {
            part: folders
            for part, folders in self._head["partitions"].items()
            if partitions is not None and int(part) not in partitions
        }
        for partition_path in self._folder.find(f"{run_folder}/part=*"):
            part = partition_path.rpartition("=")[2]
            manifest[part] = [*manifest.get(part, ()), run_folder]
        self._commit(batch_id, manifest)

    def _commit(self, batch_id: BatchId, manifest: dict[str, list[str]]) -> None:
        # Streaming batch IDs are consecutive from 0, so compact them into an exclusive upper bound.
        upper_bound = self._head["batches_below"]
        batch_ids = [*self._head["batches"], batch_id]
        while upper_bound in batch_ids:
            batch_ids.remove(upper_bound)
            upper_bound += 1
        head = {
            "batches_below": upper_bound,
            "batches": batch_ids,
            "partitions": manifest,
        }
        self._log.append(head)
        self._head = head
