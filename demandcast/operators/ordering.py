"""Sort and number rows without moving a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.cluster import materialize, get_shuffle_partitions

# Zero-based row position within a partition: the low 33 bits of Spark's generated id.
POSITION_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def assign_range_slices(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range partition by ``keys`` into slices of similar size, identified by ``slice_no``.

    Boundaries are sampled from the data, so a large group can span several slices.
    """
    sliced = df.repartitionByRange(get_shuffle_partitions(df.sparkSession), *keys)
    return sliced.withColumn("slice_no", F.spark_partition_id())


def repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Give each slice its own partition for window functions over ``slice_no``.

    Hash partitioning would put several slices in one task.
    """
    return sliced.repartitionById(
        get_shuffle_partitions(sliced.sparkSession), "slice_no"
    )


def preceding_sum_sql(
    value_col: str, group_cols: Sequence[str], order_cols: Sequence[str]
) -> str:
    """Build SQL that sums ``value_col`` over a group's preceding rows (0 for the first row)."""
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order_cols)} ROWS UNBOUNDED PRECEDING"
    return f"(sum({value_col}) OVER ({window}) - {value_col})"


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    start: int = 0,
    within: str | None = None,
) -> DataFrame:
    """Number rows from ``start`` in the given order, as a scalable alternative to ``row_number``.

    ``within`` is an optional low-cardinality column, such as a report name; numbering restarts
    for each of its values. Only one count per slice and group is collected to the driver.
    """
    keys = [within, *order_cols] if within else order_cols
    ordered = assign_range_slices(df, keys).sortWithinPartitions(*keys)
    # Materialize so counts and row numbers use the same slice boundaries, even after executor loss.
    sliced = materialize(ordered.withColumn("slice_pos", F.expr(POSITION_IN_PARTITION)))
    group_key = F.col(within) if within else F.lit("all")
    slice_counts = sorted(sliced.groupBy("slice_no", group_key).count().collect())
    if not slice_counts:
        return df.withColumn(output_col, F.expr("0L")).limit(0)
    slice_offsets, group_offsets, offset = {}, {}, 0
    for slice_no, group_value, row_count in slice_counts:
        slice_offsets.setdefault(slice_no, offset)
        group_offsets.setdefault(group_value, offset - start)
        offset += row_count
    offsets_sql = ", ".join(
        f"{slice_offsets.get(i, 0)}L" for i in range(max(slice_offsets) + 1)
    )
    group_offset = F.create_map(*map(F.lit, chain(*group_offsets.items())))[group_key]
    row_number = F.expr(f"array({offsets_sql})[slice_no] + slice_pos") - group_offset
    return sliced.withColumn(output_col, row_number).drop("slice_no", "slice_pos")


def sort_by_date(df: DataFrame, date_col: str, *tie_breakers: str) -> DataFrame:
    """Sort output rows by date. The tie-breakers also spread a skewed date across tasks."""
    return df.orderBy(date_col, *tie_breakers)


def sort_by_series(df: DataFrame, date_col: str) -> DataFrame:
    """Sort output rows by menu id, then date."""
    return df.orderBy("menu_id", date_col)


def preview(df: DataFrame, order_cols: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows with a 1-based ``row_no``, using a per-partition top-N."""
    other_cols = [name for name in df.columns if name not in order_cols]
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*order_cols, *other_cols))
    ).alias("first")
    top_rows = (
        df.orderBy(*order_cols)
        .limit(num_rows)
        .agg(sorted_rows)
        .select(F.posexplode("first"))
    )
    return top_rows.selectExpr(
        "pos + 1 AS row_no", *(f"col.{name}" for name in df.columns)
    )
