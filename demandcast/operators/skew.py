"""Hot key detection and salting for skewed joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.cluster import coalesce_for_sketches, get_shuffle_partitions

# A key is hot if it has at least this share of the rows, and enough rows to slow down a task.
_HOT_KEY_MIN_SHARE = 0.02
_HOT_KEY_MIN_ROWS = 10_000


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of up to 50 hot keys, using a frequent-items sketch in a single scan."""
    return find_hot_keys_with_aggregates(df, keys)[0]


def find_hot_keys_with_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: str
) -> tuple:
    """Return the ``find_hot_keys`` result, followed by SQL ``aggregates`` from the same scan."""
    top_k_sql = f"approx_top_k(xxhash64({', '.join(keys)}), {math.ceil(1 / _HOT_KEY_MIN_SHARE)}, 1000)"
    stats = (
        coalesce_for_sketches(df)
        .selectExpr("count(*)", top_k_sql, *aggregates)
        .collect()
    )
    row_count, top_keys, *agg_values = stats[0]
    threshold = max(row_count * _HOT_KEY_MIN_SHARE, _HOT_KEY_MIN_ROWS)
    return [
        key_hash for key_hash, count in top_keys or () if count >= threshold
    ], *agg_values


def salted_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    hot_key_hashes: Sequence[int],
    row_id_col: str,
) -> DataFrame:
    """Left-join ``lookup``, salting hot keys by ``row_id_col`` to spread their rows across tasks.

    Only the lookup rows for hot keys are replicated, so other keys add no overhead.
    """
    if not hot_key_hashes:
        return df.join(lookup, list(join_keys), "left")
    # Use several salts per partition to even out hash partitioning collisions.
    num_salts = F.when(
        F.xxhash64(*join_keys).isin(*hot_key_hashes),
        8 * get_shuffle_partitions(df.sparkSession),
    ).otherwise(1)
    salted_df = df.withColumn("salt", F.pmod(F.hash(row_id_col), num_salts))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*join_keys, "salt"], "left").drop("salt")
