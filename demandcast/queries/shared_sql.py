"""Common table expressions (CTEs) shared by the queries' SQL definitions."""

LEVEL_NAMES = ("q02", "q10", "q25", "q50", "q75", "q90", "q98")

# Quantile levels as integer percentages, so rank calculations are exact.
PERCENTS = "(SELECT unnest([2, 10, 25, 50, 75, 90, 98]) AS pct)"

# Defines sales, daily, bounds, menu_ids and series (one row per menu and day).
SERIES_CTE = """
sales AS (
    SELECT *, CAST(sold_at AS DATE) AS sale_date FROM units_sold
    WHERE menu IS NOT NULL AND sold_at IS NOT NULL),
daily AS (SELECT menu, sale_date, count(*) AS n FROM sales GROUP BY ALL),
bounds AS (SELECT min(sale_date) AS first_day, max(sale_date) AS last_day FROM daily),
menu_ids AS (
    SELECT menu, min(sale_date) AS first_sale, row_number() OVER (ORDER BY menu) - 1 AS menu_id
    FROM daily GROUP BY menu),
series_days AS (
    SELECT menu, first_day, last_day, first_sale,
        first_sale + CAST(unnest(range(last_day - first_sale + 1)) AS INT) AS sale_date
    FROM (SELECT *, (SELECT first_day FROM bounds) AS first_day,
        (SELECT last_day FROM bounds) AS last_day FROM menu_ids)),
series AS (
    SELECT menu, sale_date, CAST(sale_date - first_day AS INT) AS time_idx, coalesce(n, 0) AS n,
        sale_date - first_sale + 1 AS day_no, last_day - sale_date AS days_left
    FROM series_days LEFT JOIN daily USING (menu, sale_date))"""

FIRST_DAY = "(SELECT first_day FROM bounds)"
LAST_DAY = "(SELECT last_day FROM bounds)"

# histories: series rows with a complete 30-day trailing window.
HISTORIES_CTE = f"""{SERIES_CTE},
histories AS (
    SELECT *, list(n) OVER recent AS history, CAST(sum(n) OVER recent AS BIGINT) AS history_sum
    FROM series WINDOW recent AS (PARTITION BY menu ORDER BY sale_date ROWS 29 PRECEDING)
    QUALIFY day_no >= 30)"""

# forecasts: valid, deduplicated rows. current: the latest forecast per menu and date.
FORECASTS_CTE = """
forecasts AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN isfinite(p10) THEN p10 END AS p10, CASE WHEN isfinite(p90) THEN p90 END AS p90),
        CAST(forecast_date - origin_date AS INT) AS lead_days
    FROM forecast_rows
    WHERE menu IS NOT NULL AND forecast_date IS NOT NULL AND isfinite(predicted_quantity)),
current AS (
    SELECT * FROM forecasts QUALIFY row_number() OVER (
        PARTITION BY menu, forecast_date ORDER BY origin_date DESC, forecast_id DESC) = 1)"""

# future: forecasts after the last sale date. reported: those rows, once per report covering them.
REPORT_FORECASTS_CTE = f"""{SERIES_CTE}, {FORECASTS_CTE},
future AS (SELECT * FROM forecasts WHERE forecast_date > {LAST_DAY}),
reported AS (
    SELECT * FROM future
    JOIN (VALUES ('week', 7), ('month', 30), ('year', 365)) AS reports(report, report_days)
        ON forecast_date - (SELECT min(forecast_date) FROM future) < report_days)"""

# judged: forecasts within the sales date range, with actuals and forecast errors.
FORECAST_ACTUALS_CTE = f"""{SERIES_CTE}, {FORECASTS_CTE},
judged AS (
    SELECT f.*, coalesce(n, 0) AS actual, coalesce(n, 0) - predicted_quantity AS miss
    FROM forecasts f LEFT JOIN daily d ON d.menu = f.menu AND sale_date = forecast_date
    WHERE forecast_date BETWEEN {FIRST_DAY} AND {LAST_DAY})"""

# raw_steps: one row per valid window and step, with its seven quantile predictions in v.
RAW_STEPS_CTE = """
raw_steps AS (
    SELECT window_id, menu_id, CAST(unnest(range(1, 8)) AS INT) AS step,
        unnest(decoder_time_idx) AS time_idx, CAST(unnest(prediction) AS DOUBLE[]) AS v
    FROM (SELECT DISTINCT * FROM raw_predictions)
    WHERE len([x FOR x IN flatten(prediction) IF isfinite(x)]) = 49)"""


def scored(
    source: str, join_condition: str = "horizon_days = 7", cte_name: str = "scored"
) -> str:
    """Build a CTE scoring ``source`` per model and step; ``v`` is clipped at zero and sorted."""
    return f"""
{cte_name} AS (
    SELECT h.*, horizon_days, step, list_sort(list(greatest(0, intercept
        + trend_weight * (time_idx + step)
        + list_dot_product(lag_weights, CAST(history AS DOUBLE[]))))) AS v
    FROM {source} h JOIN model_weights ON {join_condition} GROUP BY ALL)"""


def residuals(horizon: int) -> str:
    """Build the ``residuals`` CTE: trailing-mean residuals for each complete window and step."""
    return f"""
residuals AS (
    SELECT h.menu, h.sale_date, h.days_left, h.history_sum, t.n AS actual,
        t.time_idx - h.time_idx AS step, 30 * t.n - h.history_sum AS residual
    FROM histories h JOIN series t
        ON t.menu = h.menu AND t.time_idx BETWEEN h.time_idx + 1 AND h.time_idx + {horizon}
    WHERE h.days_left >= {horizon})"""


def offsets(source: str = "residuals", keys: str = "step") -> str:
    """Build the ``offsets`` CTE: nearest-rank residual percentiles, grouped by ``keys``."""
    return f"""
offsets AS (
    SELECT {keys}, pct, size, min(residual) AS residual_offset
    FROM (
        SELECT {keys}, residual, sum(count(*)) OVER (PARTITION BY {keys} ORDER BY residual) AS reached,
            CAST(sum(count(*)) OVER (PARTITION BY {keys}) AS BIGINT) AS size
        FROM {source} GROUP BY {keys}, residual)
    JOIN {PERCENTS} ON 100 * reached >= pct * size GROUP BY ALL)"""


def pivot_quantiles(expr: str, names: tuple[str, ...] = LEVEL_NAMES) -> str:
    """Build aggregates that pivot ``expr`` from one row per percentile to one column per level."""
    return ", ".join(
        f"max({expr}) FILTER (pct = {int(name[1:])}) AS {name}" for name in names
    )


def unpack_quantiles(array_expr: str) -> str:
    """Build expressions that expand a seven-element array into one column per quantile level."""
    return ", ".join(
        f"{array_expr}[{i}] AS {name}" for i, name in enumerate(LEVEL_NAMES, 1)
    )
