"""Whole-file readers and writers for directories of uploaded spreadsheets, CSV reports, etc.

By default, a file's ID is a hash of its path. ``unpack_files`` names files ``id<number>_<name>``,
and readers recover the original IDs from those names when ``ids_in_names`` is set.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from demandcast.cluster import (
    limit_listing_tasks,
    get_shuffle_partitions,
    repartition_small_scan,
)
from demandcast.sources.storage import Folder, get_task_file_system, write_from_task

# File stream source options. By default, Spark silently ignores files whose modification time
# is more than a week older than that of the newest file.
WATCH_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_ID_PATTERN = r"\Aid(-?\d+)_"
_PART_FILE_PATTERN = r"/part-\d{5,}[-.][^/]*(?<=\.csv|\.csv\.gz)\z"
_GZIPPED_PART_PATTERN = r"\Apart-\d{5,}[-.].*(?<=\.csv\.gz)\z"

# Paths that Spark's readers treat as hidden, and the subset that are not data files: checksums,
# success markers and in-progress writes.
_HIDDEN_PATH_PATTERN = re.compile(r"/(\.|_[^/=]*\Z|_(?!(common_)?metadata)[^/=]*/)")
_METADATA_FILE_PATTERN = re.compile(
    r"/(\.[^/]*\.crc|_SUCCESS|\.draft-\w+|[^/]*\._COPYING_)\Z"
)


def unpack_files(files: DataFrame, folder: str) -> None:
    """Write each (file_id, file_name, content) row to its own file from the executors.

    An optional ``subfolder`` column specifies a subdirectory of ``folder`` for each file.
    """
    output_dir = Folder(files.sparkSession, folder)
    output_dir.make("")
    uri = output_dir.uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parent = f"{uri}/{row['subfolder']}" if "subfolder" in row else uri
                name = f"id{row['file_id']}_{quote(row['file_name'], safe='')}"
                write_from_task(parent, name, [row["content"]])
            yield batch.select(["file_id"])

    repartition_small_scan(files).mapInArrow(
        write_files, "file_id bigint"
    ).write.format("noop").mode("append").save()


def _add_file_identifiers(files: DataFrame, ids_in_names: bool) -> DataFrame:
    # Treat the part files in a CSV directory as one logical file, named after the directory.
    path = F.regexp_replace("path", _PART_FILE_PATTERN, "")
    file_id = F.xxhash64(path)
    name = F.substring_index(path, "/", -1)
    if ids_in_names:
        parsed_id = F.regexp_extract(name, _FILE_ID_PATTERN, 1).try_cast("bigint")
        parsed_name = F.when(
            parsed_id.isNotNull(),
            F.try_url_decode(F.regexp_replace(name, _FILE_ID_PATTERN, "")),
        )
        file_id = F.coalesce(parsed_id, file_id)
        name = F.coalesce(parsed_name, name)
    return files.select(
        file_id.alias("file_id"),
        path.alias("file_path"),
        name.alias("file_name"),
        F.regexp_extract("path", _PART_FILE_PATTERN, 0).alias("part"),
        "content",
    )


def _load_binary_files(
    reader: DataFrameReader | DataStreamReader, folder: str, suffix: str
) -> DataFrame:
    suffix_glob = "".join(f"[{char.lower()}{char.upper()}]" for char in suffix)
    return reader.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter=f"*{suffix_glob}"
    )


def read_files(
    spark: SparkSession, folder: str, suffix: str = "", ids_in_names: bool = False
) -> DataFrame:
    """Read ``folder`` recursively into (file_id, file_path, file_name, part, content) rows.

    ``suffix`` is case-insensitive. Use ``passed_over_files`` to get the files this reader skips.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    return _add_file_identifiers(
        _load_binary_files(reader, folder, suffix), ids_in_names
    )


def read_csv_files(
    spark: SparkSession, folder: str, ids_in_names: bool = False
) -> DataFrame:
    """Read files of any suffix like ``read_files``, decompressing gzipped CSV part files.

    Corrupt part files are returned as raw bytes, which the parser then counts as bad records.
    """

    @F.udf("binary", useArrow=False)
    def decompress(content: bytes) -> bytes:
        try:
            return gzip.decompress(content)
        except (OSError, EOFError, zlib.error):
            return content

    files = _load_binary_files(
        spark.read.option("recursiveFileLookup", True), folder, ""
    )
    # The name filter is pushed down to the file listing, so only one union branch reads each file.
    is_gzipped = F.col("_metadata.file_name").rlike(_GZIPPED_PART_PATTERN)
    decompressed = files.filter(is_gzipped).select(
        "path", decompress("content").alias("content")
    )
    return _add_file_identifiers(
        files.filter(~is_gzipped).select("path", "content").union(decompressed),
        ids_in_names,
    )


def read_file_stream(
    spark: SparkSession, folder: str, suffix: str = "", ids_in_names: bool = False
) -> DataFrame:
    """Stream files with the same schema as ``read_files``, reading each new file once."""
    limit_listing_tasks(spark)
    reader = spark.readStream.options(**WATCH_OPTIONS)
    return _add_file_identifiers(
        _load_binary_files(reader, folder, suffix), ids_in_names
    )


def passed_over_files(
    spark: SparkSession, folder: str, suffix: str = "", ids_in_names: bool = False
) -> DataFrame:
    """Return the files that Spark's readers silently skip, with the same schema as ``read_files``.

    Includes empty files, hidden files (a file or directory name starts with ``_`` or ``.``), and
    files that do not match ``suffix``, which are returned with null content. Listing runs on the
    executors, parallelized by subdirectory.
    """
    uri = Folder(spark, folder).uri

    def list_directories(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = get_task_file_system(uri)
        if not filesystem.get_file_info(root).is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root))
            yield pa.record_batch(
                {"folder": [root, *(e.path for e in entries if not e.is_file)]}
            )

    def find_skipped_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = get_task_file_system(uri)
        for base_dir in (
            path for batch in batches for path in batch["folder"].to_pylist()
        ):
            for entry in filesystem.get_file_info(
                fs.FileSelector(base_dir, recursive=base_dir != root)
            ):
                rel_path = entry.path.removeprefix(root)
                matches_suffix = rel_path.lower().endswith(suffix.lower())
                read_by_spark = (
                    matches_suffix
                    and entry.size
                    and not _HIDDEN_PATH_PATTERN.search(rel_path)
                )
                if (
                    read_by_spark
                    or not entry.is_file
                    or _METADATA_FILE_PATTERN.search(rel_path)
                ):
                    continue
                with filesystem.open_input_file(entry.path) as file:
                    content = pa.array(
                        [file.read() if matches_suffix else None], pa.binary()
                    )
                yield pa.record_batch({"path": [uri + rel_path], "content": content})

    directories = spark.range(0, 1, 1, 1).mapInArrow(list_directories, "folder string")
    repartitioned = directories.repartition(get_shuffle_partitions(spark), "folder")
    return _add_file_identifiers(
        repartitioned.mapInArrow(find_skipped_files, "path string, content binary"),
        ids_in_names,
    )
