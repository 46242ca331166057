"""Write wide CSV tables, with one column per menu, from long-format data.

A pivot would collect every menu name into one schema, where names that differ only in case
collide. Instead, names remain data values and the header is built like any other row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.text import quote_csv_field
from demandcast.sources.storage import Folder, write_from_task

# Cells are grouped into fragments of this many columns so that no task has to buffer a full row.
FRAGMENT_COLUMNS = 1024


def _line_bytes(fragments: Iterable[dict]) -> Iterator[bytes]:
    """Serialize sorted fragments as CSV bytes, padding gaps and trailing cells with commas."""
    for (_, label, width), group in groupby(
        fragments, itemgetter("row_order", "label", "width")
    ):
        yield label.encode()
        last_column = 0
        for fragment in group:
            yield b"," * (fragment["first"] - last_column) + fragment["text"].encode()
            last_column = fragment["last"]
        yield b"," * (width - last_column) + b"\n"


def write_wide_csv(
    columns: DataFrame,
    cells: DataFrame,
    folder: str,
    table_names: Sequence[str],
    row_header: str,
    fragment_columns: int = FRAGMENT_COLUMNS,
) -> None:
    """Write each table in ``table_names`` to ``<folder>/<table>.csv``, with no column limit.

    ``columns`` contains (table, column_no, label), numbered consecutively from 1, and ``cells``
    contains (table, row_order, row_label, column_no, value). Missing cells are left empty.

    Each table is a folder of part files written in parallel by executors. Parts contain complete
    lines and only the first has a header, so concatenating them in name order gives one CSV file.
    """
    header = columns.select(
        "table",
        "column_no",
        F.lit(row_header).alias("label"),
        quote_csv_field("label").alias("text"),
    )
    body = cells.selectExpr(
        "table",
        "column_no",
        "row_order",
        "string(row_label) AS label",
        "string(value) AS text",
    )
    commas_sql = (
        "repeat(',', int(cell.column_no - coalesce(get(cells, i - 1), cell).column_no))"
    )
    field_sql = f"concat_ws('', {commas_sql}, cell.text)"
    fragments = (
        body.unionByName(header, allowMissingColumns=True)
        .groupBy(
            "table", "row_order", "label", F.expr(f"column_no DIV {fragment_columns}")
        )
        .agg(F.expr("sort_array(collect_list(struct(column_no, text))) AS cells"))
        .selectExpr(
            "table",
            "row_order",
            "label",
            "cells[0].column_no AS first",
            "element_at(cells, -1).column_no AS last",
            f"array_join(transform(cells, (cell, i) -> {field_sql}), '') AS text",
        )
    )
    # Only one row per table, so this is small enough to broadcast.
    widths = columns.groupBy("table").agg(F.max("column_no").alias("width"))
    output_folder = Folder(cells.sparkSession, folder)
    uri = output_folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():05d}.csv"
        sorted_fragments = (
            fragment for batch in batches for fragment in batch.to_pylist()
        )
        for table, table_fragments in groupby(sorted_fragments, itemgetter("table")):
            write_from_task(
                f"{uri}/{table}.csv", file_name, _line_bytes(table_fragments)
            )
            yield pa.record_batch({"table": [table]})

    # The header has a null row_order, so it sorts first.
    partitioned = fragments.join(F.broadcast(widths), "table").repartitionByRange(
        "table", "row_order"
    )
    written_tables = partitioned.sortWithinPartitions(
        "table", "row_order", "first"
    ).mapInArrow(write_partition, "table string")
    for table in set(table_names) - {table for (table,) in written_tables.collect()}:
        Folder(cells.sparkSession, f"{folder}/{table}.csv").write_text(
            "part-00000.csv", f"{row_header}\n"
        )
