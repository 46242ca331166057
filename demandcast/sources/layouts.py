"""Parquet layouts that support partition pruning by date or menu."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.dates import month_key_col, to_month_key
from demandcast.sources.tables import write_table

MENU_BUCKET_COL = "menu_bucket"
_NUM_MENU_BUCKETS = 16


def _write_sorted(
    df: DataFrame, path: str, partition_col: str, *sort_cols: str
) -> DataFrame:
    # Rebalancing splits skewed partitions across tasks and coalesces small ones.
    sorted_df = df.hint("rebalance", partition_col).sortWithinPartitions(
        partition_col, *sort_cols
    )
    return write_table(sorted_df, path, partition_col).drop(partition_col)


def write_by_date(df: DataFrame, path: str, date_col: str) -> DataFrame:
    """Write a table partitioned by month and sorted by date, then read it back."""
    return _write_sorted(
        df.withColumn("month", month_key_col(date_col)), path, "month", date_col
    )


def read_date_range(
    spark: SparkSession, path: str, date_col: str, start: date, end: date
) -> DataFrame:
    """Read an inclusive date range from ``write_by_date`` output, pruning partitions by month."""
    month_filter = F.col("month").between(to_month_key(start), to_month_key(end))
    date_filter = F.col(date_col).between(start, end)
    return spark.read.parquet(path).filter(month_filter & date_filter).drop("month")


def _menu_bucket(menu: Column) -> Column:
    return F.pmod(F.xxhash64(menu), F.lit(_NUM_MENU_BUCKETS)).cast("int")


def with_menu_bucket(df: DataFrame) -> DataFrame:
    """Add the ``MENU_BUCKET_COL`` partition column so single-menu reads can prune partitions.

    Partitions use a hash because menu names can contain any character or exceed path length limits.
    When each partition is sorted by menu, Parquet statistics let readers skip the other menus.
    """
    return df.withColumn(MENU_BUCKET_COL, _menu_bucket(F.col("menu")))


def write_by_menu(df: DataFrame, path: str, *sort_cols: str) -> DataFrame:
    """Write a table partitioned by menu bucket, sorted by menu and ``sort_cols``; read it back."""
    return _write_sorted(
        with_menu_bucket(df), path, MENU_BUCKET_COL, "menu", *sort_cols
    )


def read_menu(spark: SparkSession, path: str, menu: str) -> DataFrame:
    """Read one menu's rows from a table partitioned by ``MENU_BUCKET_COL``."""
    menu_filter = (F.col(MENU_BUCKET_COL) == _menu_bucket(F.lit(menu))) & (
        F.col("menu") == menu
    )
    return spark.read.parquet(path).filter(menu_filter).drop(MENU_BUCKET_COL)
