"""Ingestion jobs that parse and validate incoming files and quarantine invalid records."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.cluster import materialize, run_concurrently, repartition_small_scan
from demandcast.operators.sales import as_sales, daily_counts, get_rejected_sales
from demandcast.operators.uploads import (
    parse_sheet_rows,
    get_readable_workbook_ids,
    skipped_workbooks,
    get_latest_readable_uploads,
    get_workbook_rows,
)
from demandcast.settings import SeriesSpec
from demandcast.sources.forecast_csv import parse_forecast_files
from demandcast.sources.layouts import write_by_date
from demandcast.sources.publishing import publish
from demandcast.sources.storage import Folder
from demandcast.sources.tables import (
    SALES_SCHEMA,
    TABLE_SCHEMAS,
    enforce_schema,
    empty_table,
    write_table,
)
from demandcast.sources.workbooks import (
    HEADERS,
    decode_workbooks,
    read_sales_workbooks,
    uploads_as_files,
)


def _publish_with_quarantine(
    valid_df: DataFrame, table_name: str, invalid_df: DataFrame, output: str
) -> DataFrame:
    spark = valid_df.sparkSession
    with publish(spark, output) as folder:
        published_df, _ = run_concurrently(
            spark,
            lambda: write_table(valid_df, f"{folder}/{table_name}"),
            lambda: invalid_df.write.parquet(f"{folder}/quarantine"),
        )
    return published_df


def read_sales(spark: SparkSession, path: str, spec: SeriesSpec) -> DataFrame:
    """Read units sold from Parquet as (sold_at, menu); ``spec`` may override the source columns."""
    return as_sales(spark.read.parquet(path), *spec.columns(tuple(SALES_SCHEMA)))


@dataclass(frozen=True)
class WorkbookSales:
    """The ``decoded`` contents of a folder of workbooks and the sales ``rows`` extracted from them."""

    decoded: DataFrame
    rows: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        spec: SeriesSpec,
        manifest: DataFrame | None = None,
    ) -> WorkbookSales:
        """Decode each file once, using the headers configured in ``spec``.

        If a ``manifest`` of (workbook_id, file_path, uploaded_at) is given, file names must contain
        those ids, and only the latest readable upload of each path is used.
        """
        has_manifest = manifest is not None
        headers = spec.columns(HEADERS)
        decoded = materialize(
            read_sales_workbooks(spark, folder, has_manifest, headers)
        )
        rows = get_workbook_rows(decoded)
        if has_manifest:
            rows = rows.join(
                get_latest_readable_uploads(decoded, manifest),
                "workbook_id",
                "left_semi",
            )
        return cls(decoded, rows)

    def losses(self) -> dict[str, DataFrame]:
        """Return ``skipped_workbooks`` with reasons and ``dropped_rows`` counts by workbook and reason."""
        dropped_counts = (
            get_rejected_sales(self.rows).groupBy("workbook_id", "reason").count()
        )
        return {
            "skipped_workbooks": skipped_workbooks(self.decoded),
            "dropped_rows": dropped_counts,
        }


def ingest_workbooks(
    spark: SparkSession, folder: str, output: str, ids_in_names: bool = False
) -> DataFrame:
    """Publish ``sales`` from the workbooks under ``folder`` and a ``quarantine`` of skipped files.

    Every file goes to one of the two tables. A single partitioned write produces both, so nothing
    is stored twice, and each table includes the other's columns as nulls.
    """
    decoded = read_sales_workbooks(spark, folder, ids_in_names)
    tables = {
        "sales": get_workbook_rows(decoded),
        "quarantine": skipped_workbooks(decoded),
    }
    routed = decoded.filter("status != 'ok' OR row_no IS NOT NULL").selectExpr(
        "* EXCEPT (status)",
        "nullif(status, 'ok') AS reason",
        "IF(status = 'ok', 'sales', 'quarantine') AS target",
    )
    with publish(spark, output) as path:
        routed.write.parquet(path, partitionBy="target")
        output_folder = Folder(spark, path)
        for name, table in tables.items():
            if output_folder.exists(f"target={name}"):
                output_folder.move(f"target={name}", name)
            else:
                empty_table(spark, dict(table.dtypes)).write.parquet(f"{path}/{name}")
    return spark.read.schema(tables["sales"].schema).parquet(f"{path}/sales")


def ingest_sheet_rows(rows: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Parse text rows, publish ``sales`` and ``quarantine``, and return every row with its status.

    With ``strict``, any unparseable timestamp fails the job and nothing is published.
    """
    raw_df = repartition_small_scan(
        enforce_schema(rows, TABLE_SCHEMAS["sheet_rows"], "sheet rows")
    )
    parsed = materialize(parse_sheet_rows(raw_df, strict))
    sales_columns = ("sheet_id", "row_no", "sold_at", "menu")
    valid_df = parsed.filter("status = 'ok'").select(*sales_columns)
    _publish_with_quarantine(valid_df, "sales", parsed.filter("status != 'ok'"), output)
    return parsed.select(*sales_columns, "status")


def ingest_forecast_files(files: DataFrame, output: str) -> DataFrame:
    """Publish typed ``forecasts`` and a ``quarantine`` of malformed records; return every record.

    ``files`` has columns (file_id, file_name, content), as returned by ``read_files``.
    """
    bad_record_text = F.expr("IF(is_bad, record_text, NULL)")
    records = materialize(
        parse_forecast_files(files).withColumn("record_text", bad_record_text)
    )
    valid_df = records.filter("NOT is_bad").drop("is_bad", "record_text")
    invalid_df = records.filter("is_bad").select(
        "file_id", "file_name", "record_no", "record_text"
    )
    _publish_with_quarantine(valid_df, "forecasts", invalid_df, output)
    return records.drop("file_name", "record_text")


def combine_sources(
    units_sold: DataFrame, uploads: DataFrame, sheet_rows: DataFrame, output: str
) -> DataFrame:
    """Publish daily ``counts`` and a shared ``quarantine`` from POS, workbook and text exports.

    The three sources are disjoint, so their counts are summed; ``<source>_units`` gives the count
    per source. If a path was uploaded more than once, only its latest readable workbook is used.

    Each quarantine row has the source, the sale, workbook or sheet id (``record_id``), the row
    number if any, and a reason: no_time, bad_time, no_menu, unreadable, no_header or replaced.
    """
    spark = units_sold.sparkSession
    decoded, parsed_sheets = run_concurrently(
        spark,
        lambda: materialize(decode_workbooks(uploads_as_files(uploads))),
        lambda: materialize(parse_sheet_rows(repartition_small_scan(sheet_rows))),
    )
    latest_uploads = get_latest_readable_uploads(decoded, uploads)
    workbook_rows = get_workbook_rows(decoded).join(
        latest_uploads, "workbook_id", "left_semi"
    )
    superseded = get_readable_workbook_ids(decoded).join(
        latest_uploads, "workbook_id", "left_anti"
    )

    sources = {"till": units_sold, "workbook": workbook_rows, "sheet": parsed_sheets}
    tagged_dfs = (
        df.selectExpr(f"'{name}' AS source", *SALES_SCHEMA)
        for name, df in sources.items()
    )
    source_count_exprs = (
        F.expr(f"count_if(source = '{name}') AS {name}_units") for name in sources
    )
    counts = daily_counts(_union_by_name(*tagged_dfs), *source_count_exprs)

    workbook_exprs = ("'workbook' AS source", "workbook_id AS record_id")
    detail_expr = "string(sold_at) AS detail"
    quarantine = _union_by_name(
        get_rejected_sales(workbook_rows).selectExpr(
            *workbook_exprs, "row_no", "reason", "menu", detail_expr
        ),
        skipped_workbooks(decoded).selectExpr(
            *workbook_exprs, "reason", "problem AS detail"
        ),
        superseded.selectExpr(*workbook_exprs, "'replaced' AS reason"),
        get_rejected_sales(units_sold).selectExpr(
            "'till' AS source", "sale_id AS record_id", "reason", "menu", detail_expr
        ),
        parsed_sheets.filter("status != 'ok'").selectExpr(
            "'sheet' AS source",
            "sheet_id AS record_id",
            "row_no",
            "status AS reason",
            "menu",
            "timestamp_text AS detail",
        ),
    )
    with publish(spark, output) as folder:
        published_df, _ = run_concurrently(
            spark,
            lambda: write_by_date(counts, f"{folder}/counts", "sale_date"),
            lambda: quarantine.hint("rebalance").write.parquet(f"{folder}/quarantine"),
        )
    return published_df


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
