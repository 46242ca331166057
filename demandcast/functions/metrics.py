"""Forecast error metrics, as aggregate expressions over actual and forecast columns.

Ratios are fractions, not percentages. See Hyndman and Koehler, "Another look at measures of
forecast accuracy" (2006).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mae(actual: str, forecast: str) -> Column:
    """Mean absolute error."""
    return F.expr(f"avg(abs({actual} - {forecast}))")


def rmse(actual: str, forecast: str) -> Column:
    """Root mean squared error."""
    return F.expr(f"sqrt(avg(pow({actual} - {forecast}, 2)))")


def smape(actual: str, forecast: str) -> Column:
    """Symmetric mean absolute percentage error; the error is 0 when both values are 0."""
    ratio = (
        f"try_divide(2 * abs({actual} - {forecast}), abs({actual}) + abs({forecast}))"
    )
    return F.expr(f"avg(IF({actual} = {forecast}, 0D, {ratio}))")


def mape(actual: str, forecast: str) -> Column:
    """Mean absolute percentage error over nonzero actuals; null if there are none."""
    return F.expr(f"avg(try_divide(abs({actual} - {forecast}), abs({actual})))")


def quantile_loss(actual: str, forecast: str, level: str) -> Column:
    """Mean pinball loss at the given quantile level."""
    error = f"({actual} - {forecast})"
    return F.expr(f"avg(greatest({level} * {error}, ({level} - 1) * {error}))")


def point_errors(actual: str, forecast: str) -> list[Column]:
    """Return ``mae``, ``rmse``, ``smape`` and ``mape`` columns, aliased by metric name."""
    return [
        metric(actual, forecast).alias(metric.__name__)
        for metric in (mae, rmse, smape, mape)
    ]
