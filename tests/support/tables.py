"""Helpers for building small test tables and inspecting results."""

import csv
import gzip
import io
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from demandcast.sources.tables import TABLE_SCHEMAS

FIRST_DAY = date(2025, 1, 6)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
    "array<array<float>>": pa.list_(pa.list_(pa.float32())),
}


def day(number):
    """Return the date for a day index; day 0 is a Monday."""
    return FIRST_DAY + timedelta(int(number))


def noon(number):
    return datetime.combine(day(number), time(12))


def to_arrow_table(table_name, records):
    """Convert dicts to an Arrow table with the declared schema; missing columns become null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(records), schema)


def table(spark, table_name, records):
    schema = ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_SCHEMAS[table_name].items()
    )
    return spark.createDataFrame(to_arrow_table(table_name, records), schema)


def write_tables(folder, **records_by_table):
    """Write every declared table to ``folder`` as Parquet; omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, records_by_table.get(name, [])),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def make_sale_records(counts_by_menu):
    """Expand each menu's daily counts, starting at day 0, into one record per unit sold."""
    units = (
        (menu, day_idx)
        for menu, series in counts_by_menu.items()
        for day_idx, count in enumerate(series)
        for _ in range(count)
    )
    return [
        {
            "sale_id": sale_id,
            "menu": menu,
            "sold_at": noon(day_idx),
            "received_at": noon(day_idx),
        }
        for sale_id, (menu, day_idx) in enumerate(units)
    ]


def sales(spark, counts_by_menu):
    return table(spark, "units_sold", make_sale_records(counts_by_menu))


def sort_nulls_first(records):
    """Return the records as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, records),
        key=lambda row: [(value is not None, value) for value in row],
    )


def rows(df, *columns):
    return sort_nulls_first((df.select(*columns) if columns else df).collect())


def read_csv_records(path):
    """Read a CSV file, or a directory of part files in name order, keeping only the first header."""
    path = Path(path)
    records = []
    for part in sorted(path.glob("part-*")) if path.is_dir() else [path]:
        opener = gzip.open if part.suffix == ".gz" else open
        with opener(part, "rt", newline="", encoding="utf-8") as stream:
            records += list(csv.reader(stream))[1 if records else 0 :]
    return records


def read_wide_csv_records(path):
    """Concatenate a wide table's part files in name order and parse them as a single CSV file."""
    text = b"".join(
        part.read_bytes() for part in sorted(Path(path).glob("part-*"))
    ).decode()
    return list(csv.reader(io.StringIO(text, newline="")))
