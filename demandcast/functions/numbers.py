"""Helpers for handling null, NaN and infinite numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_sql(*values: str) -> str:
    """Build a SQL predicate that is false if any value is null, NaN or infinite, else true."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    predicate = " AND ".join(f"abs({value}) < double('inf')" for value in values)
    return f"coalesce({predicate}, false)"


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinities with null so that they do not propagate through sums."""
    return F.expr(f"IF({finite_sql(value)}, {value}, NULL)")
