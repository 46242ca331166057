"""File utilities for any file system that Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyarrow import fs
from pyspark.sql import SparkSession


def get_task_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a ``Folder.uri`` to a PyArrow file system and path.

    Used in Python tasks, which cannot access the Hadoop client.
    """
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def write_from_task(folder_uri: str, name: str, chunks: Iterable[bytes]) -> None:
    """Write to a temporary file and rename it once complete, so task retries are safe."""
    file_system, folder = get_task_file_system(folder_uri)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
        stream.writelines(chunks)
    file_system.move(temp_path, f"{folder}/{name}")


class Folder:
    """A folder on shared storage. Paths passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_type(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI. Paths without a scheme use the default file system."""
        return self._files.makeQualified(self._path_type(self.path)).toString()

    def _at(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._path_type(self.path)).getLength()

    def make(self, name: str) -> None:
        self._files.mkdirs(self._at(name))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._files.globStatus(self._at(pattern)) or ())

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, sorted by name."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._at(pattern)) or ()
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        ]

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(f"{self.path}/{target}")
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        with closing(self._files.create(self._at(temp_name), False)) as stream:
            stream.write(text.encode())
        self.move(temp_name, name)
