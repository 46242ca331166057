"""Queries that maintain the menu dictionary and check data quality per menu."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.cluster import new_scratch_path
from demandcast.operators.menus import (
    forecast_readiness,
    find_name_collisions,
    count_rows_per_menu,
)
from demandcast.plans.prepare import update_menu_codes
from demandcast.queries.common import forecast_rows, units_sold
from demandcast.queries.shared_sql import SERIES_CTE
from demandcast.settings import MONTH
from demandcast.sources.tables import read_table


def extend_menu_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign ids to new menus, preserving the existing ids that saved models depend on."""
    menu_codes = read_table(spark, tables_dir, "menu_codes")
    sales = units_sold(spark, tables_dir)
    return update_menu_codes(menu_codes, sales, new_scratch_path(spark, "menu-codes"))


EXTEND_MENU_CODES_SQL = f"""WITH {SERIES_CTE}
SELECT menu,
    coalesce(c.menu_id, (SELECT coalesce(max(menu_id), -1) FROM menu_codes)
        + row_number() OVER (PARTITION BY c.menu_id IS NULL ORDER BY menu)) AS menu_id,
    CASE WHEN c.menu_id IS NULL THEN 'new' WHEN n IS NULL THEN 'unsold' ELSE 'kept' END AS status,
    coalesce(n, 0) AS units
FROM menu_codes c FULL JOIN (SELECT menu, count(*) AS n FROM sales GROUP BY menu) USING (menu)"""


def menu_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count sales and forecast rows per menu to detect missing names and missing forecasts."""
    return count_rows_per_menu(
        sale_count=units_sold(spark, tables_dir),
        forecast_count=forecast_rows(spark, tables_dir),
    )


MENU_FREQUENCIES_SQL = """
SELECT coalesce(s.menu, f.menu) AS menu, coalesce(s.n, 0) AS sale_count,
    coalesce(f.n, 0) AS forecast_count
FROM (SELECT menu, count(*) AS n FROM units_sold GROUP BY menu) s
FULL JOIN (SELECT menu, count(*) AS n FROM forecast_rows GROUP BY menu) f
    ON s.menu IS NOT DISTINCT FROM f.menu"""


def menu_forecast_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which menus have enough history, and which are new, sparse or discontinued."""
    return forecast_readiness(units_sold(spark, tables_dir), MONTH)


MENU_FORECAST_READINESS_SQL = f"""WITH {SERIES_CTE},
aged AS (
    SELECT *,
        time_idx - max(time_idx) FILTER (n > 0) OVER (PARTITION BY menu ORDER BY time_idx) AS gap
    FROM series)
SELECT menu, min(sale_date) AS first_date, max(sale_date) FILTER (n > 0) AS last_date,
    CAST(count(*) AS INT) AS series_days, CAST(count(*) FILTER (n > 0) AS INT) AS selling_days,
    max(gap) AS longest_gap, CAST(count(*) FILTER (day_no >= 60) AS INT) AS training_windows,
    count(*) >= 30 AS can_forecast
FROM aged GROUP BY menu"""


def menu_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find spelling variants that split a menu's series and collide as report column names."""
    return find_name_collisions(units_sold(spark, tables_dir))


MENU_NAME_COLLISIONS_SQL = f"""WITH {SERIES_CTE},
folded AS (
    SELECT menu, nfc_normalize(lower(trim(menu, ' '))) AS folded_name, count(*) AS units
    FROM sales GROUP BY menu)
SELECT *, CAST(count(*) OVER (PARTITION BY folded_name) AS INT) AS spellings,
    first_value(menu) OVER (PARTITION BY folded_name ORDER BY units DESC, menu) AS main_spelling
FROM folded QUALIFY spellings > 1"""
