"""Date and timestamp helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, in the order of Spark's ``weekday``.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_TIMESTAMP_PATTERN = (
    r"\A *(?!0000)(\d{4})[-/.](\d{1,2})[-/.](\d{1,2})"
    r"(?:[ T]((?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?)(?:Z|[+-]\d\d:\d\d)?)? *\z"
)
_STRICT_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
)

# Excel serial dates for the epoch of the 1904 date system and the end of year 9999, both expressed
# in the 1900 date system.
_SERIAL_OF_1904 = 1462
_SERIAL_OF_10000 = 2_958_466
_SECONDS_PER_DAY = 86_400


def date_sql(day: date | None) -> str:
    """Format a date as a SQL literal."""
    return f"DATE'{day.isoformat()}'" if day else "CAST(NULL AS DATE)"


def event_date(time_col: str) -> Column:
    """Return the calendar date of a timestamp as recorded."""
    return F.expr(f"CAST({time_col} AS DATE)")


def date_key_col(date_col: str) -> Column:
    """Convert a date column to a sortable integer key, such as 20240924."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def to_date_key(day: date) -> int:
    """Convert a Python date to the same key as ``date_key_col``."""
    return day.year * 10000 + day.month * 100 + day.day


def month_key_col(date_col: str) -> Column:
    """Convert a date column to a sortable integer month key, such as 202409."""
    return F.expr(f"year({date_col}) * 100 + month({date_col})")


def to_month_key(day: date) -> int:
    """Convert a Python date to the same key as ``month_key_col``."""
    return day.year * 100 + day.month


def weekday_name(weekday_col: str) -> Column:
    """Return the full English name for a weekday number, where 0 is Monday."""
    return F.expr(f"elt({weekday_col} + 1, {', '.join(map(repr, WEEKDAYS))})")


def parse_timestamp(text_col: str) -> Column:
    """Parse a year-first date with an optional time of day, returning null for invalid input.

    ``-``, ``/`` and ``.`` are all valid date separators. A time zone suffix is accepted but
    ignored, because sales are dated in the outlet's local time.
    """
    normalized = F.regexp_replace(text_col, _TIMESTAMP_PATTERN, "$1-$2-$3 $4")
    return F.when(
        F.col(text_col).rlike(_TIMESTAMP_PATTERN), normalized.try_cast("timestamp_ntz")
    )


def parse_strict_timestamp(text_col: str) -> Column:
    """Parse exactly ``YYYY-MM-DD HH:MM:SS``, returning null for anything else."""
    return F.regexp_extract(text_col, _STRICT_TIMESTAMP_PATTERN, 0).try_cast(
        "timestamp_ntz"
    )


def excel_serial_to_timestamp(serial: str, is_1904: str) -> Column:
    """Convert an Excel serial date to a timestamp rounded to the second; null if out of range.

    The 1900 date system includes the nonexistent date 29 February 1900 as serial 60. Earlier
    serials are therefore shifted forward by one day, and that date itself maps to null.
    """
    day_offset = f"CASE WHEN {is_1904} THEN {_SERIAL_OF_1904} WHEN {serial} < 60 THEN 1"
    day_offset += f" WHEN {serial} >= 61 THEN 0 END"
    seconds = (
        f"({serial} * {_SECONDS_PER_DAY} + 0.5D + ({day_offset}) * {_SECONDS_PER_DAY})"
    )
    return F.expr(
        f"""IF({serial} >= 0 AND {seconds} < {_SERIAL_OF_10000 * _SECONDS_PER_DAY},
            TIMESTAMP_NTZ'1899-12-30 00:00:00' + floor({seconds}) * INTERVAL 1 SECOND, NULL)"""
    )
