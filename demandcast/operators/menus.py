"""Dictionary encoding of menu names, and per-menu statistics.

The number of menus grows with the data, so dictionaries are never collected or given a
broadcast hint; Spark decides whether to broadcast one from its measured size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.cluster import materialize
from demandcast.functions.text import folded_name
from demandcast.operators.calendar import time_bounds
from demandcast.operators.ordering import number_rows
from demandcast.operators.sales import daily_counts, filter_valid_sales
from demandcast.settings import SeriesSpec


def distinct_menus(df: DataFrame) -> DataFrame:
    """Return distinct menu names. Matching is sensitive to case, whitespace and Unicode form."""
    return df.select("menu").distinct()


def build_menu_dictionary(df: DataFrame) -> DataFrame:
    """Return (menu, menu_id), with ids assigned from 0 in code-point order."""
    return number_rows(distinct_menus(df), ["menu"], "menu_id")


def encode_menus(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Look up ``menu_id`` by name; it is null for menus missing from the dictionary."""
    return df.join(dictionary.select("menu", "menu_id"), "menu", "left")


def decode_menus(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Look up ``menu`` by id; it is null for ids missing from the dictionary."""
    return df.join(dictionary.select("menu_id", "menu"), "menu_id", "left")


def menu_units(sales: DataFrame) -> DataFrame:
    """Count valid sales per menu, returning (menu, units)."""
    return filter_valid_sales(sales).groupBy("menu").agg(F.expr("count(*) AS units"))


def extend_dictionary(dictionary: DataFrame, units_by_menu: DataFrame) -> DataFrame:
    """Assign the next available ids to new menus, preserving existing ids.

    ``units_by_menu`` has columns (menu, units). Returns (menu, menu_id, status, units), where
    status is ``kept``, ``unsold`` or ``new``.
    """
    next_id = dictionary.selectExpr("coalesce(max(menu_id) + 1, 0)").collect()[0][0]
    existing_menus = dictionary.join(units_by_menu, "menu", "left").selectExpr(
        "menu",
        "menu_id",
        "IF(units IS NULL, 'unsold', 'kept') AS status",
        "coalesce(units, 0) AS units",
    )
    new_menus = number_rows(
        units_by_menu.join(dictionary, "menu", "left_anti"),
        ["menu"],
        "menu_id",
        next_id,
    )
    return existing_menus.unionByName(new_menus.withColumn("status", F.lit("new")))


def count_rows_per_menu(**tables: DataFrame) -> DataFrame:
    """Count rows per menu (including null), with one column per table, named by its keyword."""
    tagged_dfs = (
        df.selectExpr("menu", f"{i} AS source") for i, df in enumerate(tables.values())
    )
    count_exprs = (
        F.expr(f"count_if(source = {i}) AS {name}") for i, name in enumerate(tables)
    )
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy("menu").agg(*count_exprs)


def find_name_collisions(sales: DataFrame) -> DataFrame:
    """Find names that differ only in case, leading or trailing spaces, or Unicode form.

    ``main_spelling`` is the variant with the most units sold.
    """
    normalized = materialize(
        menu_units(sales).withColumn("folded_name", folded_name("menu"))
    )
    spelling_stats = normalized.groupBy("folded_name").agg(
        F.expr("int(count(*)) AS spellings"),
        F.expr("min(struct(-units, menu)).menu AS main_spelling"),
    )
    return normalized.join(
        spelling_stats.filter("spellings > 1"), "folded_name"
    ).select("menu", "folded_name", "units", "spellings", "main_spelling")


def forecast_readiness(sales: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Report each menu's series length, density, longest gap and readiness to train or forecast."""
    prev_sale_date = "lag(sale_date) OVER (PARTITION BY menu ORDER BY sale_date)"
    gaps = daily_counts(sales).withColumn(
        "gap", F.expr(f"datediff(sale_date, {prev_sale_date}) - 1")
    )
    menu_stats = materialize(
        gaps.groupBy("menu").agg(
            F.expr("min(sale_date) AS first_date"),
            F.expr("max(sale_date) AS last_date"),
            F.expr("int(count(*)) AS selling_days"),
            F.expr("max(gap) AS inner_gap"),
        )
    )
    end_date = time_bounds(menu_stats, "last_date").last_sql
    series_days = f"(datediff({end_date}, first_date) + 1)"
    return menu_stats.selectExpr(
        "menu",
        "first_date",
        "last_date",
        f"{series_days} AS series_days",
        "selling_days",
        f"greatest(inner_gap, datediff({end_date}, last_date)) AS longest_gap",
        f"greatest({series_days} - {spec.window_days - 1}, 0) AS training_windows",
        f"{series_days} >= {spec.history} AS can_forecast",
    )
