"""Point forecasts and bands from a prediction cube, a nested array indexed by [step][quantile]."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandcast.settings import LEVELS


def quantile_at_level(
    cube: str, step: str, level: float, levels: Sequence[float] = LEVELS
) -> Column:
    """Return the forecast at a quantile level for a 1-based horizon step."""
    if level not in levels:
        raise ValueError(f"level {level} is not one of {tuple(levels)}")
    return F.expr(f"double({cube}[{step} - 1][{levels.index(level)}])")


def forecast_band(
    cube: str,
    step: str,
    band: tuple[float, float] = (0.1, 0.9),
    levels: Sequence[float] = LEVELS,
) -> tuple[Column, Column]:
    """Return a step's lower and upper prediction bounds at the quantile levels in ``band``."""
    return quantile_at_level(cube, step, band[0], levels), quantile_at_level(
        cube, step, band[1], levels
    )


def point_forecast(
    cube: str, step: str, method: str = "median", levels: Sequence[float] = LEVELS
) -> Column:
    """Return the point forecast for a horizon step.

    ``median`` uses the step's 0.5 quantile and ``quantile_mean`` averages its quantiles.
    For step k, ``horizon_mean`` averages the k-th quantile over all steps. This is not a valid
    forecast for that day; it exists to reconcile reports that were averaged along that axis, and
    requires as many steps as quantile levels.
    """
    if method == "median":
        return quantile_at_level(cube, step, 0.5, levels)
    num_levels = len(levels)
    if method == "quantile_mean":
        sum_sql = " + ".join(
            f"double({cube}[{step} - 1][{i}])" for i in range(num_levels)
        )
        return F.expr(f"({sum_sql}) / {num_levels}")
    if method == "horizon_mean":
        sum_sql = " + ".join(
            f"double({cube}[{i}][{step} - 1])" for i in range(num_levels)
        )
        error_sql = "raise_error('horizon_mean needs as many steps as levels')"
        return F.expr(
            f"IF(size({cube}) = {num_levels}, ({sum_sql}) / {num_levels}, {error_sql})"
        )
    raise ValueError(f"unknown point forecast {method!r}")
