"""Read sales workbooks into a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from demandcast.cluster import get_shuffle_partitions
from demandcast.functions.dates import parse_strict_timestamp, excel_serial_to_timestamp
from demandcast.sources.files import passed_over_files, read_files, unpack_files
from demandcast.sources.xlsx import read_columns

SUFFIX = ".xlsx"

# Default headers of the two required columns in a sales sheet: sale time and menu.
HEADERS = ("timestamp", "menu")

Headers = tuple[str, str]

_ROW_TYPE = pa.struct(
    {
        "row_no": pa.int32(),
        "time": pa.string(),
        "is_serial": pa.bool_(),
        "menu": pa.string(),
    }
)
_WORKBOOK_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "status": pa.string(),
        "problem": pa.string(),
        "from_1904": pa.bool_(),
        "rows": pa.list_(_ROW_TYPE),
    }
)
_BATCH_ROWS = 20_000


def _decode_workbook(
    headers: Headers, workbook_id: int, file_path: str, content: bytes | None
) -> pa.RecordBatch:
    def build_record(status, error_message=None, from_1904=None, rows=()):
        values = (workbook_id, status, error_message, from_1904, [None, *rows])
        return pa.record_batch([[value] for value in values], schema=_WORKBOOK_SCHEMA)

    if content is None:
        return build_record(
            "not_a_workbook", f"{file_path}: the name does not end in {SUFFIX}"
        )
    try:
        sheet = read_columns(content, *headers)
        if sheet.rows is None:
            return build_record(
                "no_header", f"{file_path}: row 1 lacks {' or '.join(headers)}"
            )
        rows = [
            (row_no, *(time_cell or (None, False)), menu_cell and menu_cell.text)
            for row_no, time_cell, menu_cell in sheet.rows
        ]
        return build_record("ok", from_1904=sheet.from_1904, rows=rows)
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt files can raise almost any exception from the zip, deflate and XML layers.
        return build_record("unreadable", f"{file_path}: {error!r}")


def _decode_batches(
    headers: Headers, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in batches:
        for file_record in zip(*batch.columns):
            buffer.append(
                _decode_workbook(headers, *(value.as_py() for value in file_record))
            )
            row_count += len(buffer[-1]["rows"].values)
            if row_count >= _BATCH_ROWS:
                yield pa.concat_batches(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def decode_workbooks(files: DataFrame, headers: Headers = HEADERS) -> DataFrame:
    """Parse (file_id, file_path, content) to (workbook_id, status, problem, row_no, sold_at, menu).

    Each file produces a placeholder row with a null ``row_no``, so corrupt and empty workbooks
    still appear in the output, followed by its data rows. ``status`` is ``ok``, ``no_header``,
    ``unreadable`` or, if the content is null, ``not_a_workbook``.

    Workbooks are not splittable, but the format limits them to about a million rows. Shuffling
    the compressed bytes is cheap compared to parsing, so files are first repartitioned evenly.
    """
    repartitioned = files.select("file_id", "file_path", "content").repartition(
        get_shuffle_partitions(files.sparkSession), "file_id"
    )
    decode = partial(_decode_batches, headers)
    parsed = repartitioned.mapInArrow(
        decode, from_arrow_schema(_WORKBOOK_SCHEMA)
    ).selectExpr("workbook_id", "status", "problem", "from_1904", "inline_outer(rows)")
    parsed = parsed.withColumn(
        "serial", F.expr("IF(is_serial, try_cast(time AS DOUBLE), NULL)")
    )
    sold_at = F.coalesce(
        excel_serial_to_timestamp("serial", "from_1904"), parse_strict_timestamp("time")
    )
    return parsed.select(
        "workbook_id", "status", "problem", "row_no", sold_at.alias("sold_at"), "menu"
    )


def read_sales_workbooks(
    spark: SparkSession,
    folder: str,
    ids_in_names: bool = False,
    headers: Headers = HEADERS,
) -> DataFrame:
    """Apply ``decode_workbooks`` to every file under ``folder``, regardless of name or size."""
    loaded_files, skipped_files = (
        read(spark, folder, SUFFIX, ids_in_names)
        for read in (read_files, passed_over_files)
    )
    return decode_workbooks(loaded_files.unionByName(skipped_files), headers)


def uploads_as_files(uploads: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project an upload archive table to the file source schema."""
    return uploads.selectExpr(
        "workbook_id AS file_id",
        "file_path",
        f"'sales{SUFFIX}' AS file_name",
        "file_bytes AS content",
        *extra_exprs,
    )


def unpack_uploads(uploads: DataFrame, folder: str) -> None:
    """Extract an upload archive table to XLSX files that can be read with ``ids_in_names``."""
    unpack_files(uploads_as_files(uploads), folder)
