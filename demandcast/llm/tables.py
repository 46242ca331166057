"""Corpus table readers and DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.cluster import new_scratch_path
from demandcast.operators.skew import find_hot_keys, salted_lookup
from demandcast.sources.storage import Folder
from demandcast.sources.tables import Schema, enforce_schema, table_path, write_table

TABLES: Mapping[str, Schema] = {
    "documents": {"doc_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}

# Default Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` from ``tables_dir`` and validate its required columns."""
    return enforce_schema(
        spark.read.parquet(table_path(tables_dir, name)), TABLES[name], name
    )


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a single small file to use all cores."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    table_folder = Folder(spark, table_path(tables_dir, "documents"))
    if len(docs.inputFiles()) == 1 and table_folder.size() <= _ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def assign_fold(n_folds: int) -> Column:
    """Assign a zero-based fold by hashing ``doc_id``, so splits are reproducible across runs."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def with_struct_fields(
    docs: DataFrame, struct_col: Column, schema: Schema
) -> DataFrame:
    """Add a struct's fields as columns, replacing any existing columns named in ``schema``.

    Unpacking through a generator stops the optimiser from inlining the struct expression into
    every filter and column that uses a field, so it is computed once per row.
    """
    return docs.drop(*schema).select("*", F.inline(F.array(struct_col)))


def write_and_reload(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back with accurate size statistics."""
    return write_table(df, new_scratch_path(df.sparkSession, label))


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, row_id_col: str
) -> DataFrame:
    """Left-join ``lookup_df`` to an already materialized ``df``, salting hot keys to limit skew."""
    return salted_lookup(
        df, lookup_df, [join_key], find_hot_keys(df, [join_key]), row_id_col
    )
