"""Process raw model output: one row per window, with a prediction cube (steps x quantiles)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.cubes import forecast_band, point_forecast
from demandcast.functions.numbers import finite_sql
from demandcast.operators.calendar import attach_dates
from demandcast.operators.menus import decode_menus
from demandcast.settings import LEVELS, level_name

_VALUES = "flatten(prediction)"
_VALID_CUBE_PREDICATE = (
    f"coalesce(forall({_VALUES}, value -> {finite_sql('value')}), false)"
)


def filter_valid_windows(raw: DataFrame) -> DataFrame:
    """Deduplicate windows, dropping any whose prediction is null or has null/non-finite values."""
    return raw.filter(_VALID_CUBE_PREDICATE).dropDuplicates(
        ["window_id", "decoder_time_idx"]
    )


def skipped_windows(raw: DataFrame) -> DataFrame:
    """Return (window_id, reason) for the windows rejected by ``filter_valid_windows``."""
    reason = "IF(prediction IS NULL, 'no_prediction', 'not_finite') AS reason"
    return (
        raw.filter(f"NOT {_VALID_CUBE_PREDICATE}")
        .selectExpr("window_id", reason)
        .distinct()
    )


def explode_steps(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per 1-based ``step``, with its ``time_idx``."""
    steps = windows.selectExpr(
        "*", "posexplode_outer(decoder_time_idx) AS (position, time_idx)"
    )
    return steps.selectExpr(
        "* EXCEPT (position, decoder_time_idx)", "position + 1 AS step"
    )


def _outer_band(levels: Sequence[float]):
    return forecast_band("prediction", "step", (levels[0], levels[-1]), levels)


def points_and_bands(windows: DataFrame) -> DataFrame:
    """Extract all point forecast variants and both bands per window and step, unadjusted."""
    outer_low, outer_high = _outer_band(LEVELS)
    p10, p90 = forecast_band("prediction", "step")
    return explode_steps(windows).select(
        "window_id",
        "step",
        "menu_id",
        "time_idx",
        point_forecast("prediction", "step", "median").alias("median_value"),
        point_forecast("prediction", "step", "quantile_mean").alias("quantile_mean"),
        point_forecast("prediction", "step", "horizon_mean").alias("horizon_mean"),
        outer_low.alias("outer_low"),
        outer_high.alias("outer_high"),
        p10.alias("p10"),
        p90.alias("p90"),
    )


def repair_quantiles(windows: DataFrame, levels: Sequence[float] = LEVELS) -> DataFrame:
    """Sort each step's quantiles and clip them at 0, flagging crossings and negative values."""
    steps = explode_steps(windows).selectExpr(
        "window_id",
        "step",
        "prediction[step - 1] AS given",
        "sort_array(prediction[step - 1]) AS sorted",
    )
    crossings = [
        f"given[{low}] > given[{high}]" for low, high in pairwise(range(len(levels)))
    ]
    return steps.selectExpr(
        "window_id",
        "step",
        f"{' OR '.join(crossings) or 'false'} AS was_crossed",
        "sorted[0] < 0 AS was_negative",
        *(
            f"greatest(0D, sorted[{i}]) AS {level_name(level)}"
            for i, level in enumerate(levels)
        ),
    )


def decode_predictions(
    windows: DataFrame, dictionary: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one forecast row per window and step, with menu names, dates and both bands.

    ``reason`` identifies the failed lookup, or is null if both lookups matched.
    """
    band_low, band_high = _outer_band(LEVELS)
    p10, p90 = forecast_band("prediction", "step")
    reason = """CASE WHEN menu IS NULL THEN 'unlisted_menu_id'
        WHEN calendar_date IS NULL THEN 'date_not_in_calendar' END"""
    return attach_dates(
        explode_steps(decode_menus(windows, dictionary)), calendar
    ).select(
        "window_id",
        "step",
        "menu_id",
        "menu",
        "time_idx",
        F.col("calendar_date").alias("forecast_date"),
        point_forecast("prediction", "step").alias("predicted_quantity"),
        band_low.alias("band_low"),
        band_high.alias("band_high"),
        p10.alias("p10"),
        p90.alias("p90"),
        "is_future",
        F.expr(reason).alias("reason"),
    )
