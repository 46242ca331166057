"""Helpers for Spark session setup, shared storage and parallelism."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from demandcast.sources.storage import Folder

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many short queries; these settings reduce per-query planning and codegen overhead.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_VERIFIED_SHARED_DIRS: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("demandcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor reaches, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder that lasts as long
    as the process. On a cluster, a folder on the local file system must prove to be a shared mount.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    is_local = re.fullmatch(r"local(\[.*\])?", sc.master)
    if not shared_dir:
        if not is_local:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="demandcast-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        shared_dir = temp_dir.name
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    if not is_local and sc.getCheckpointDir().startswith("file:"):
        require_shared_dir(spark, sc.getCheckpointDir())
    return shared_dir.rstrip("/")


def require_shared_dir(spark: SparkSession, path: str) -> None:
    """Write one probe file per core under ``path`` and raise unless the driver sees them all."""
    if path in _VERIFIED_SHARED_DIRS:
        return
    num_tasks = spark.sparkContext.defaultParallelism
    probe_path = f"{path}/probe-{uuid.uuid4().hex}"
    spark.range(0, num_tasks, 1, num_tasks).selectExpr("string(id)").write.text(
        probe_path
    )
    if Folder(spark, probe_path).count("part-*") != num_tasks:
        raise RuntimeError(
            f"spark.checkpoint.dir is not shared by all executors: {path}"
        )
    _VERIFIED_SHARED_DIRS.add(path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a stage that is compute-heavy relative to its input size.

    Adaptive query execution would coalesce such a stage into a few tasks, so callers pass this
    count explicitly: the configured shuffle partitions, with a minimum of one per core.
    """
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(configured or 0), spark.sparkContext.defaultParallelism)


def limit_listing_tasks(spark: SparkSession) -> None:
    """Cap file listing parallelism unless the session already configures it.

    By default Spark starts a task per path, and listing small files takes longer than reading them.
    """
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, get_shuffle_partitions(spark))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores; leave larger scans unshuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce a scan so the number of sketches to merge scales with cluster size, not data size."""
    return df.coalesce(4 * get_shuffle_partitions(df.sparkSession))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
