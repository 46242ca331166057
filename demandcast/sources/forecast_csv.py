"""Write forecast CSV files, read them back and parse untrusted ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.cluster import get_shuffle_partitions
from demandcast.functions.numbers import finite_or_null
from demandcast.operators.ordering import preceding_sum_sql
from demandcast.sources.tables import Schema, to_ddl

# Schema of a forecast CSV file, in header order.
FORECAST_CSV_SCHEMA: Schema = {
    "menu_id": "bigint",
    "time_idx": "int",
    "predicted_quantity": "double",
    "p10": "double",
    "p90": "double",
    "menu": "string",
    "date": "date",
}

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quoted line breaks make a CSV file unsplittable, so keep each part file small enough for one task.
_RECORDS_PER_PART = 2_000_000

# The fastest gzip level already compresses forecasts 4:1; the default takes three times as long.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# A quote is special only at the start of a field; an unclosed quote consumes the remaining input.
# All quantifiers are possessive, which keeps matching linear and free of recursion.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+(?:"|\z))?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"

# Patterns for parseable values of each non-string type.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?+\d++",
    "int": r"[+-]?+\d++",
    "double": r"[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:nan)",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
}
_TEXT_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def select_csv_fields(forecasts: DataFrame) -> DataFrame:
    """Select the CSV columns from a forecast table, replacing non-finite numbers with null."""
    double_cols = [
        name for name, kind in FORECAST_CSV_SCHEMA.items() if kind == "double"
    ]
    fields = {name: finite_or_null(name) for name in double_cols} | {
        "date": F.col("forecast_date")
    }
    return forecasts.withColumns(fields).select(*FORECAST_CSV_SCHEMA)


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write UTF-8 CSV part files to a new directory, preserving string values exactly.

    If ``compressed`` is set, the part files are gzipped and end in ``.csv.gz``.
    """
    options = _CSV_OPTIONS | (_GZIP_OPTIONS if compressed else {})
    df.write.options(**options, maxRecordsPerFile=_RECORDS_PER_PART).csv(path)


def write_forecast_csv(
    forecasts: DataFrame, path: str, compressed: bool = False
) -> None:
    """Write a forecast table as CSV using ``FORECAST_CSV_SCHEMA``."""
    write_csv(select_csv_fields(forecasts), path, compressed)


def read_forecast_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_forecast_csv`` output, failing on a header mismatch or a malformed record."""
    # A null marker that matches no value makes unquoted empty fields null and keeps "" as a string.
    strict_options = {
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    return spark.read.options(**_CSV_OPTIONS, **strict_options, multiLine=True).csv(
        path, to_ddl(FORECAST_CSV_SCHEMA)
    )


def _build_field_pattern(kind: str) -> str:
    if kind == "string":
        return _TEXT_FIELD_PATTERN
    return f'(?:"(?:{_TYPE_PATTERNS[kind]})?"|(?:{_TYPE_PATTERNS[kind]})?)'


def _extract_fields_sql(record: str) -> dict[str, str]:
    """Build SQL to extract each field of a well-formed record. Only ``menu`` can contain commas."""
    names = list(FORECAST_CSV_SCHEMA)
    menu_index = names.index("menu")
    head = f"substring_index({record}, ',', {menu_index})"
    tail = f"substring_index({record}, ',', -1)"
    fields = [f"split_part({head}, ',', {i + 1})" for i in range(menu_index)]
    fields.append(
        f"substr({record}, len({head}) + 2, len({record}) - len({head} || {tail}) - 2)"
    )
    return dict(zip(names, [*fields, tail], strict=True))


def _cast_field_sql(name: str, kind: str) -> str:
    if kind == "string":
        unquoted = f"""replace(substr({name}, 2, len({name}) - 2), '""', '"')"""
        return f"""nullif(IF(startswith({name}, '"'), {unquoted}, {name}), '')"""
    cast_expr = f"""try_cast(btrim({name}, '"') AS {kind})"""
    return f"nanvl({cast_expr}, NULL)" if kind == "double" else cast_expr


def _split_records(files: DataFrame) -> DataFrame:
    """Split files into records, skipping headers, and repartition to parse large files in parallel.

    Record numbers are consecutive across the parts of a multi-part file.
    """
    body = F.regexp_replace(F.col("content").cast("string"), r"\A[^\n]*+\n?", "")
    record_array = F.regexp_extract_all(body, F.lit(_RECORD_PATTERN))
    key_cols = ["file_id", "part"] if "part" in files.columns else ["file_id"]
    records = files.select(*key_cols, "file_name", F.posexplode(record_array))
    if "part" in key_cols:
        part_sizes = files.filter("part != ''").select(
            *key_cols, F.size(record_array).alias("size")
        )
        part_offsets = part_sizes.selectExpr(
            *key_cols, f"{preceding_sum_sql('size', ['file_id'], ['part'])} AS start"
        )
        pos_in_file = F.expr("int(pos + coalesce(start, 0))")
        records = records.join(part_offsets, key_cols, "left").withColumn(
            "pos", pos_in_file
        )
    block_id = F.expr("pos DIV 1024")
    repartitioned = records.repartition(
        get_shuffle_partitions(files.sparkSession), "file_id", block_id
    )
    return repartitioned.selectExpr(
        "file_id", "file_name", "pos + 1 AS record_no", "col AS record_text"
    )


def parse_forecast_files(files: DataFrame) -> DataFrame:
    """Parse (file_id, file_name, content) rows into records typed by ``FORECAST_CSV_SCHEMA``.

    Returns file_id, file_name, record_no, record_text, is_bad and the seven fields, with ``date``
    renamed to ``forecast_date``. Records with the wrong field count or an unparseable value are
    flagged ``is_bad`` and their fields set to null. Parsing uses SQL expressions because Spark's
    CSV reader cannot number records and coerces malformed values.
    """
    records = _split_records(files)
    raw_fields = (
        f"{sql} AS {name}" for name, sql in _extract_fields_sql("record_text").items()
    )
    schema_pattern = ",".join(map(_build_field_pattern, FORECAST_CSV_SCHEMA.values()))
    is_malformed = ~F.col("record_text").rlike(rf"\A{schema_pattern}\z")
    # The pattern does not catch integer overflow or invalid calendar dates.
    cast_failed_sql = " OR ".join(
        f"""({name} NOT IN ('', '""') AND {_cast_field_sql(name, kind)} IS NULL)"""
        for name, kind in FORECAST_CSV_SCHEMA.items()
        if kind in ("bigint", "int", "date")
    )
    typed_fields = (
        f"IF(is_bad, NULL, {_cast_field_sql(name, kind)}) AS {name}"
        for name, kind in FORECAST_CSV_SCHEMA.items()
    )
    return (
        records.selectExpr("*", *raw_fields)
        .withColumn("is_bad", is_malformed | F.expr(cast_failed_sql))
        .selectExpr(*records.columns, "is_bad", *typed_fields)
        .withColumnRenamed("date", "forecast_date")
    )
