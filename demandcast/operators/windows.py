"""Sliding windows over daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.cluster import materialize, get_shuffle_partitions
from demandcast.operators.calendar import time_bounds
from demandcast.operators.ordering import POSITION_IN_PARTITION, preceding_sum_sql
from demandcast.operators.sales import filter_valid_sales
from demandcast.settings import SeriesSpec, TrainingSettings


def build_sliding_windows(
    series: DataFrame, history: int | str, horizon: int, latest: int | None = None
) -> DataFrame:
    """Build windows of ``history`` days followed by ``horizon`` target days, with a one-day stride.

    ``series`` is the frame of a ``DailySeries``; ``history`` may name one of its columns. The
    result has ``origin_idx`` (the last history day), ``days_seen`` (series length at the origin),
    ``history``, ``history_sum`` and ``targets``; Spark prunes any of these that are unused.
    ``latest`` limits each series to that many of its most recent windows.
    """
    first_end, last_end = history, f"days - {horizon}"
    if latest is not None:
        first_end = f"greatest({first_end}, {last_end} - {latest - 1})"
    origins = series.filter(f"{history} <= {last_end}").selectExpr(
        "*", f"explode(sequence({first_end}, {last_end})) AS days_seen"
    )
    return origins.selectExpr(
        "* EXCEPT (first_idx, days, totals, counts)",
        "first_idx + days_seen - 1 AS origin_idx",
        f"slice(counts, days_seen - {history} + 1, {history}) AS history",
        f"totals[days_seen] - totals[days_seen - {history}] AS history_sum",
        f"slice(counts, days_seen + 1, {horizon}) AS targets",
    )


def get_window_origins(sales: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return (menu, origin_date) for every full window, using date bounds rather than counts."""
    date_bounds = F.expr("min(sale_date) AS first_date"), F.expr(
        "max(sale_date) AS last_date"
    )
    menu_bounds = filter_valid_sales(sales).groupBy("menu").agg(*date_bounds)
    menus = materialize(
        menu_bounds.repartition(get_shuffle_partitions(sales.sparkSession), "menu")
    )
    first_origin = f"date_add(first_date, {spec.history - 1})"
    last_origin = (
        f"date_sub({time_bounds(menus, 'last_date').last_sql}, {spec.horizon})"
    )
    origins = menus.filter(f"{first_origin} <= {last_origin}").selectExpr(
        "menu",
        f"explode(sequence(unix_date({first_origin}), unix_date({last_origin}))) AS day",
    )
    return origins.selectExpr("menu", "date_from_unix_date(day) AS origin_date")


def assign_batches(origins: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Assign (menu, origin_date) rows to full batches, reshuffled deterministically each epoch.

    Windows are ranked by a seeded hash. Hashes are uniform, so equal hash ranges give balanced
    buckets without sampling. Each bucket is sorted independently and offset by the row count of
    the preceding buckets. The result does not depend on the number of buckets.
    """
    num_buckets = get_shuffle_partitions(origins.sparkSession)
    bucketed = (
        origins.selectExpr("*", f"explode(sequence(0, {settings.epochs - 1})) AS epoch")
        .selectExpr(
            "*", f"xxhash64({settings.seed}L, epoch, menu, origin_date) >>> 1 AS draw"
        )
        .selectExpr(
            "*",
            f"epoch * {num_buckets} + int(((draw >> 32) * {num_buckets}) >> 31) AS slice_no",
        )
    )
    bucket_sizes = bucketed.groupBy("epoch", "slice_no").count()
    bucket_offsets = bucket_sizes.selectExpr(
        "slice_no", f"{preceding_sum_sql('count', ['epoch'], ['slice_no'])} AS start"
    )
    # Safe to broadcast: the offsets have only one row per bucket.
    return (
        bucketed.repartitionById(settings.epochs * num_buckets, "slice_no")
        .sortWithinPartitions("draw", "menu", "origin_date")
        .withColumn("position", F.expr(POSITION_IN_PARTITION))
        .join(F.broadcast(bucket_offsets), "slice_no")
        .withColumn("batch_no", F.expr(f"(start + position) DIV {settings.batch_size}"))
        .select("epoch", "menu", "origin_date", "batch_no")
    )
