"""Atomic publishing of job outputs.

Each run writes to a new subfolder of the output folder, then appends a numbered commit pointing
to that subfolder. Readers resolve the latest commit, so a rerun fully replaces the previous
output, an interrupted run has no visible effect, and jobs never need to delete files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from demandcast.sources.storage import Folder


class CommitLog:
    """A log of JSON commits, numbered from 1, in the ``_commits`` subfolder of ``path``.

    Assumes a single writer; a concurrent writer fails with a commit number conflict.
    Only the latest commit is read, so older ones can safely expire.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, f"{path}/_commits")
        self._newest = int(
            (self._folder.last("[0-9]*.json") or "0").removesuffix(".json")
        )

    def latest(self) -> dict | None:
        if not self._newest:
            return None
        return json.loads(self._folder.read_text(f"{self._newest:08d}.json"))

    def append(self, record: dict) -> None:
        self._folder.write_text(f"{self._newest + 1:08d}.json", json.dumps(record))
        self._newest += 1

    def next_folder(self) -> str:
        """Return a data folder name for the next commit that is unique across attempts."""
        return f"run-{self._newest + 1:08d}-{uuid.uuid4().hex[:8]}"


@contextmanager
def publish(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield a new run path and commit it to ``output_dir`` if the block succeeds."""
    commit_log = CommitLog(spark, output_dir)
    run_folder = commit_log.next_folder()
    yield f"{output_dir}/{run_folder}"
    commit_log.append({"folder": run_folder})


def is_published(spark: SparkSession, output_dir: str) -> bool:
    """Return whether ``output_dir`` has a committed run."""
    return CommitLog(spark, output_dir).latest() is not None


def get_published_path(spark: SparkSession, output_dir: str) -> str:
    """Return the path of the latest committed run in ``output_dir``."""
    commit = CommitLog(spark, output_dir).latest()
    if commit is None:
        raise FileNotFoundError(f"no finished run in {output_dir}")
    return f"{output_dir}/{commit['folder']}"
