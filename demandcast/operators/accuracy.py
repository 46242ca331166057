"""Evaluate published forecasts against actual sales."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.cluster import materialize, run_concurrently
from demandcast.functions.dates import date_sql
from demandcast.functions.metrics import mae, point_errors, quantile_loss
from demandcast.operators.calendar import DateSpan
from demandcast.operators.forecasts import (
    future_forecasts,
    usable_forecasts,
    with_lead_days,
    filter_valid_bands,
)
from demandcast.operators.predictions import explode_steps, filter_valid_windows
from demandcast.operators.quantiles import exact_quantile
from demandcast.operators.sales import daily_counts, get_sales_span, to_unit_counts
from demandcast.operators.skew import (
    find_hot_keys,
    find_hot_keys_with_aggregates,
    salted_lookup,
)
from demandcast.settings import LEVELS

_MENU_DAY_KEYS = ("menu", "forecast_date")


@dataclass(frozen=True)
class _ActualsLookup:
    """Sales and the metadata needed to join them to forecasts.

    ``since`` is SQL for the earliest forecast date, and ``hot`` identifies the forecasts' hot keys.
    """

    sales: DataFrame
    span: DateSpan
    since: str
    hot: Sequence[int]

    @classmethod
    def for_rows(cls, forecast_rows: DataFrame, sales: DataFrame) -> _ActualsLookup:
        span, (hot_keys, first_date) = run_concurrently(
            sales.sparkSession,
            lambda: get_sales_span(sales),
            lambda: find_hot_keys_with_aggregates(
                forecast_rows, _MENU_DAY_KEYS, "min(forecast_date)"
            ),
        )
        return cls(sales, span, date_sql(first_date), hot_keys)

    def attach(self, forecasts: DataFrame, **lags: int) -> DataFrame:
        """Filter forecasts to the sales date range and add a units-sold column per lag, in days.

        Sales older than the largest lag requires are filtered out. Counts are grouped by day number
        but joined by date, so each side of the join gets its own shuffle. Adaptive query execution
        needs this plan shape to split any skewed partitions that remain after salting hot keys.
        """
        lag_days_sql = ", ".join(map(str, set(lags.values())))
        sum_exprs = (
            f"sum(IF(lag = {lag}, sold_quantity, 0)) AS {name}"
            for name, lag in lags.items()
        )
        counts = (
            to_unit_counts(self.sales)
            .filter(f"sale_date >= date_sub({self.since}, {max(lags.values())})")
            .selectExpr("*", f"explode(array({lag_days_sql})) AS lag")
            .groupBy("menu", F.expr("unix_date(sale_date) + lag AS day"))
            .agg(*map(F.expr, sum_exprs))
            .selectExpr("menu", "date_from_unix_date(day) AS forecast_date", *lags)
        )
        forecasts_in_span = forecasts.filter(self.span.holds("forecast_date"))
        joined = salted_lookup(
            forecasts_in_span, counts, _MENU_DAY_KEYS, self.hot, "forecast_id"
        )
        return joined.fillna(0, list(lags))


def join_forecasts_to_actuals(forecast_rows: DataFrame, sales: DataFrame) -> DataFrame:
    """Join usable forecasts within the sales date range to the ``actual`` units sold."""
    return _ActualsLookup.for_rows(forecast_rows, sales).attach(
        usable_forecasts(forecast_rows), actual=0
    )


def error_metrics(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Compute point forecast errors per menu, plus a grand total row with a null menu."""
    return forecasts_with_actuals.rollup("menu").agg(
        F.expr("count(*) AS points"),
        *point_errors("actual", "predicted_quantity"),
        F.expr("count_if(actual = 0) AS zero_actuals"),
    )


def band_coverage(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Compute p10-p90 band coverage, mean band width and MAE per lead time."""
    return (
        with_lead_days(forecasts_with_actuals)
        .groupBy("lead_days")
        .agg(
            F.expr("count(*) AS points"),
            F.expr("count_if(actual < p10) AS below_band"),
            F.expr("count_if(actual > p90) AS above_band"),
            F.expr("count_if(actual BETWEEN p10 AND p90) / count(*) AS coverage"),
            F.expr("avg(p90 - p10) AS mean_width"),
            mae("actual", "predicted_quantity").alias("mae"),
        )
    )


def seasonal_naive_skill(
    forecast_rows: DataFrame, sales: DataFrame, season_days: int = 7
) -> DataFrame:
    """Compare the model's MAE with that of a seasonal naive baseline for each menu.

    Lead times beyond one season are excluded, as the baseline value was unknown at forecast time.
    """
    actuals = _ActualsLookup.for_rows(forecast_rows, sales)
    comparable = with_lead_days(usable_forecasts(forecast_rows)).filter(
        f"lead_days BETWEEN 1 AND {season_days}"
        f" AND forecast_date >= date_add({actuals.span.first_sql}, {season_days})"
    )
    errors = (
        actuals.attach(comparable, actual=0, naive=season_days)
        .groupBy("menu")
        .agg(
            F.expr("count(*) AS points"),
            mae("actual", "predicted_quantity").alias("model_mae"),
            mae("actual", "naive").alias("naive_mae"),
        )
    )
    return errors.selectExpr("*", "try_divide(model_mae, naive_mae) AS mae_ratio")


def recalibrated_bands(
    forecast_rows: DataFrame, sales: DataFrame, coverage: float = 0.8
) -> DataFrame:
    """Adjust future bands by the margin that would have achieved ``coverage`` on past sales.

    This is conformalised quantile regression (Romano, Patterson and Candès, 2019), with one
    margin for each lead time.
    """
    actuals = _ActualsLookup.for_rows(forecast_rows, sales)
    forecasts = with_lead_days(usable_forecasts(filter_valid_bands(forecast_rows)))
    scores = actuals.attach(forecasts, actual=0).selectExpr(
        "lead_days", "greatest(p10 - actual, actual - p90) AS score"
    )
    # Safe to broadcast: one row per lead time, bounded by the calendar length.
    margins = exact_quantile(materialize(scores), ["lead_days"], "score", coverage)
    return (
        future_forecasts(forecasts, actuals.span)
        .join(F.broadcast(margins), "lead_days", "left")
        .withColumn("margin", F.expr("coalesce(quantile, 0D)"))
        .selectExpr(
            "forecast_id",
            "menu",
            "forecast_date",
            "lead_days",
            "margin",
            "greatest(0D, p10 - margin) AS new_low",
            "greatest(0D, p10 - margin, p90 + margin) AS new_high",
        )
    )


def join_steps_to_actuals(
    raw: DataFrame, dictionary: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return valid windows' steps within the sales date range, with ``forecasts`` and ``actual``.

    The join keys are menu id and date. Hot menus and hot menu-date keys are detected without
    reading the prediction cubes, then salted. Menu names are mapped to ids after daily
    aggregation, where the number of rows per menu is bounded by the calendar length.
    """
    span, hot_menus = run_concurrently(
        sales.sparkSession,
        lambda: get_sales_span(sales),
        lambda: find_hot_keys(explode_steps(raw), ["menu_id"]),
    )
    join_keys = "menu_id", "forecast_date"
    forecast_date = span.date_of("time_idx").alias("forecast_date")
    menu_dates = explode_steps(raw).select("menu_id", forecast_date)
    hot_keys, first_date = find_hot_keys_with_aggregates(
        menu_dates, join_keys, "min(forecast_date)"
    )
    counts = daily_counts(sales).filter(f"sale_date >= {date_sql(first_date)}")
    actuals = counts.join(dictionary, "menu").selectExpr(
        "menu_id", "sale_date AS forecast_date", "sold_quantity AS actual"
    )
    steps = explode_steps(filter_valid_windows(raw)).select(
        "window_id",
        "menu_id",
        "step",
        forecast_date,
        F.expr("prediction[step - 1] AS forecasts"),
    )
    known_ids = dictionary.selectExpr("menu_id", "true AS is_listed")
    steps_in_span = steps.filter(span.holds("forecast_date"))
    matched_steps = salted_lookup(
        steps_in_span, known_ids, ["menu_id"], hot_menus, "window_id"
    ).filter("is_listed")
    return salted_lookup(
        matched_steps, actuals, join_keys, hot_keys, "window_id"
    ).fillna(0, "actual")


def quantile_calibration(
    raw: DataFrame,
    dictionary: DataFrame,
    sales: DataFrame,
    levels: Sequence[float] = LEVELS,
) -> DataFrame:
    """Compute pinball loss and empirical coverage of raw model output per step and quantile."""
    structs_sql = ", ".join(
        f"struct({q}D, double(forecasts[{i}]))" for i, q in enumerate(levels)
    )
    return (
        join_steps_to_actuals(raw, dictionary, sales)
        .selectExpr(
            "step",
            "actual",
            f"inline(array({structs_sql})) AS (quantile_level, forecast)",
        )
        .groupBy("step", "quantile_level")
        .agg(
            F.expr("count(*) AS points"),
            quantile_loss("actual", "forecast", "quantile_level").alias("pinball_loss"),
            F.expr("count_if(actual <= forecast) / count(*) AS share_covered"),
        )
    )
