"""Input table schemas, schema validation and Parquet I/O."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from demandcast.errors import SchemaError

Schema = Mapping[str, str]

SALES_SCHEMA: Schema = {"sold_at": "timestamp_ntz", "menu": "string"}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "units_sold": {
        "sale_id": "bigint",
        **SALES_SCHEMA,
        "received_at": "timestamp_ntz",
        "remark": "string",
    },
    "sales_workbooks": {
        "workbook_id": "bigint",
        "file_path": "string",
        "uploaded_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
    "sheet_rows": {
        "sheet_id": "bigint",
        "row_no": "int",
        "timestamp_text": "string",
        "menu": "string",
    },
    "menu_codes": {"menu_id": "bigint", "menu": "string"},
    "model_weights": {
        "horizon_days": "int",
        "step": "int",
        "quantile_level": "double",
        "intercept": "double",
        "trend_weight": "double",
        "lag_weights": "array<double>",
    },
    "network_weights": {
        "matrix_name": "string",
        "row_no": "int",
        "weights": "array<double>",
    },
    "raw_predictions": {
        "window_id": "bigint",
        "menu_id": "bigint",
        "decoder_time_idx": "array<int>",
        "prediction": "array<array<float>>",
    },
    "forecast_rows": {
        "forecast_id": "bigint",
        "menu_id": "bigint",
        "time_idx": "int",
        "predicted_quantity": "double",
        "p10": "double",
        "p90": "double",
        "menu": "string",
        "forecast_date": "date",
        "origin_date": "date",
        "issued_at": "timestamp_ntz",
    },
    "forecast_files": {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "file_text": "string",
    },
    "lineitem": {"l_partkey": "bigint", "l_shipdate": "timestamp_ntz"},
    "part": {"p_partkey": "bigint", "p_brand": "string"},
}

# Maps each declared type to the source types that are accepted and cast to it.
_COMPATIBLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("bigint", "smallint", "tinyint"),
    "double": ("float",),
    "timestamp_ntz": ("timestamp", "date"),
}

# Let pages grow to Parquet's page size limit, since larger pages compress better.
_COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.page.row.count.limit": 131_072,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    columns = [f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()]
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def enforce_schema(df: DataFrame, schema: Schema, label: str) -> DataFrame:
    """Validate ``df`` against ``schema`` and cast compatible columns to the declared types.

    Extra columns are preserved. Raises a single ``SchemaError`` listing all mismatches.
    """
    dtypes = dict(df.dtypes)
    errors = [
        f"{name} is {dtypes.get(name, 'missing')}, expected {dtype}"
        for name, dtype in schema.items()
        if dtypes.get(name) not in (dtype, *_COMPATIBLE_TYPES.get(dtype, ()))
    ]
    if errors:
        raise SchemaError(f"{label}: {'; '.join(errors)}")
    casts = {
        name: df[name].cast(dtype)
        for name, dtype in schema.items()
        if dtypes[name] != dtype
    }
    return df.withColumns(casts) if casts else df


def table_path(tables_dir: str, name: str) -> str:
    """Return the Parquet path of table ``name`` under ``tables_dir``."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table from ``tables_dir`` and enforce its schema from ``TABLE_SCHEMAS``."""
    return enforce_schema(
        spark.read.parquet(table_path(tables_dir, name)), TABLE_SCHEMAS[name], name
    )


def write_table(
    df: DataFrame, path: str, *partition_by: str, compact: bool = False
) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a DataFrame that reads from it.

    ``compact`` enables stronger lossless compression, for tables much larger than their source.
    """
    # Doubles rarely repeat, so dictionary encoding only adds overhead.
    double_cols = (name for name, dtype in df.dtypes if dtype == "double")
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False for name in double_cols
    }
    options = encoding_options | (_COMPACT_WRITE_OPTIONS if compact else {})
    df.write.options(**options).parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_write_actions(
    tables: Mapping[str, DataFrame], folder: str
) -> list[Callable[[], None]]:
    """Return one callable per table that writes it as Parquet to ``<folder>/<name>``."""
    return [
        partial(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()
    ]
