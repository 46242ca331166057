"""Column expressions for text processing. Null text is treated as an empty string."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace. Java regex matches a character list faster than a range.
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern``, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def window_starts(items: Column, window_size: int | Column) -> Column:
    """Return the zero-based start index of each sliding window of ``window_size`` items."""
    last_start = F.size(items) - window_size
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array().cast("array<int>")
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]
