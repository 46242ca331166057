"""Brute-force reference implementations that compute expected results for the Spark jobs."""

import csv
import io
import math
import re
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

import numpy as np


def daily_counts(records):
    return Counter(
        (sale["menu"], sale["sold_at"].date())
        for sale in records
        if sale["menu"] is not None and sale["sold_at"] is not None
    )


def build_series(records):
    """Return the earliest sale date and each menu's start index and zero-filled daily counts."""
    counts = daily_counts(records)
    first_date, last_date = (
        agg(sale_date for _, sale_date in counts) for agg in (min, max)
    )
    dates = [
        first_date + timedelta(day_idx)
        for day_idx in range((last_date - first_date).days + 1)
    ]
    series_by_menu = {}
    for menu in {menu for menu, _ in counts}:
        values = np.trim_zeros([counts[menu, sale_date] for sale_date in dates], "f")
        series_by_menu[menu] = len(dates) - len(values), values
    return first_date, series_by_menu


def windows(records, history_days, horizon):
    """Return menu, origin day index, history and target arrays for all complete sliding windows."""
    window_rows = [
        (
            menu,
            start + split - 1,
            values[split - history_days : split],
            values[split : split + horizon],
        )
        for menu, (start, values) in build_series(records)[1].items()
        for split in range(history_days, len(values) - horizon + 1)
    ]
    return [np.array(column) for column in zip(*window_rows)]


def quantile(values, level):
    return sorted(values)[math.ceil(Fraction(str(level)) * len(values)) - 1]


def pinball_loss(actual, forecast, level):
    return np.mean(
        np.maximum(level * (actual - forecast), (level - 1) * (actual - forecast))
    )


def parse_forecast_records(text):
    """Parse forecast CSV text into tuples of seven typed fields, with None for malformed rows."""

    def parse_float(field):
        if not re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan", field, re.IGNORECASE
        ):
            raise ValueError(field)
        return None if field.lower() == "nan" else float(field)

    parsers = (int, int, parse_float, parse_float, parse_float, str, date.fromisoformat)
    records = []
    for fields in filter(
        None, csv.reader(io.StringIO(text.partition("\n")[2], newline=""))
    ):
        try:
            pairs = zip(parsers, fields, strict=True)
            records.append(
                tuple(parse(field) if field else None for parse, field in pairs)
            )
        except ValueError:
            records.append(None)
    return records
