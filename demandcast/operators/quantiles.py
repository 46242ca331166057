"""Exact quantiles for groups too large to fit in memory.

Quantiles use the nearest-rank method, without interpolation: the quantile at level q is the
smallest value with at least a fraction q of the group at or below it.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.ordering import preceding_sum_sql

# Log-scale buckets per factor of e, giving a relative bucket width of about 0.02%.
_BUCKET_RESOLUTION = 4096


def rank_sql(level: float, size_expr: str) -> str:
    """Build SQL for the 1-based rank of a quantile among ``size_expr`` values.

    Uses integer arithmetic, because floating-point error could round the rank up by one.
    """
    fraction = Fraction(str(level))
    return f"(({size_expr}) * {fraction.numerator}L + {fraction.denominator - 1}) DIV {fraction.denominator}"


def _with_ranks(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    return counts.selectExpr(
        "*",
        f"{preceding_sum_sql('count', group_cols, [value_col])} AS below",
        f"sum(count) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {value_col}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS size",
    )


def quantiles_from_histogram(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    levels: Sequence[float],
) -> DataFrame:
    """Compute (group_cols..., size, quantiles) from a (group_cols..., value_col, count) histogram.

    Each task sorts only a group's distinct values. This suits integers, which repeat: the absolute
    values of k distinct integers sum to at least about k * k / 4, so k grows at most with the
    square root of the group's total.
    """
    quantile_exprs = (
        f"min(IF(below + count >= {rank_sql(q, 'size')}, {value_col}, NULL))"
        for q in levels
    )
    return (
        _with_ranks(counts, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            F.expr("max(size) AS size"),
            F.expr(f"array({', '.join(quantile_exprs)}) AS quantiles"),
        )
    )


def exact_quantile(
    df: DataFrame, group_cols: Sequence[str], value_col: str, level: float
) -> DataFrame:
    """Compute (group_cols..., quantile) over finite real values.

    Groups can be any size, but their number must be bounded. Real values rarely repeat, so this
    makes two passes over ``df``: it counts rows in narrow log-scale buckets, then sorts only the
    bucket that contains the target rank.
    """
    bucket_expr = (
        f"floor(signum({value_col}) * log1p(abs({value_col})) * {_BUCKET_RESOLUTION})"
    )
    bucketed = df.selectExpr(
        *group_cols, f"{value_col} AS value", f"{bucket_expr} AS bucket"
    )
    target_buckets = (
        _with_ranks(
            bucketed.groupBy(*group_cols, "bucket").count(), group_cols, "bucket"
        )
        .withColumn("rank", F.expr(f"{rank_sql(level, 'size')} - below"))
        .filter("rank BETWEEN 1 AND count")
        .select(*group_cols, "bucket", "rank")
    )
    # Safe to broadcast: one row per group.
    candidates = (
        bucketed.join(F.broadcast(target_buckets), [*group_cols, "bucket"])
        .groupBy(*group_cols, "rank", "value")
        .count()
    )
    ranked = candidates.withColumn(
        "below", F.expr(preceding_sum_sql("count", group_cols, ["value"]))
    )
    return ranked.filter("rank - below BETWEEN 1 AND count").selectExpr(
        *group_cols, "value AS quantile"
    )
