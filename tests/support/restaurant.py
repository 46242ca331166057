"""A small synthetic dataset for a restaurant group, with many edge-case rows.

All data is generated for the tests, including the corrupt files and invalid values.
"""

import csv
import io
import math
from datetime import datetime, time, timedelta
from itertools import product
from random import Random
from typing import NamedTuple

from demandcast.settings import LEVELS, REPORT_DAYS
from tests.support.spreadsheets import workbook
from tests.support.tables import day, noon

DAYS = 400
LAST = DAYS - 1
CLOSED_DAYS = {100, LAST - 5}

# Menu name -> (first day on sale, last day on sale, maximum units sold per weekday).
MENUS = {
    "tea": (0, LAST, 9),
    "Tea": (3, LAST, 2),
    " tea ": (LAST - 59, LAST, 2),
    "café": (LAST - 58, LAST, 1),
    "café": (LAST - 36, LAST, 1),
    "Total": (LAST - 29, LAST, 3),
    "nan": (LAST - 28, LAST, 3),
    "": (250, LAST, 2),
    'a,"b"\r\nc\\': (200, LAST - 45, 4),
    "녹차/`1.5`": (LAST - 90, LAST, 1),
    "\U0001f336 soup": (LAST, LAST, 1),
    "（new）": (LAST - 3, LAST - 3, 1),
    "long " * 100: (300, 300, 1),
}
MENUS_BY_ID = {
    3 * i + 1: menu for i, menu in enumerate([*reversed(MENUS), "never sold"][2:])
}

_random = Random(7)


def _make_units_sold():
    records = []
    for menu, (first_day, last_day, max_units) in MENUS.items():
        for day_idx in sorted(set(range(first_day, last_day + 1)) - CLOSED_DAYS):
            count = _random.randint(day_idx in (first_day, last_day), max_units) * (
                2 if day_idx % 7 > 4 else 1
            )
            for _ in range(count):
                time_of_day = _random.choice(
                    [time(0), time(2, 30), time(23, 59, 59, 999999)]
                )
                sold_at = datetime.combine(day(day_idx), time_of_day)
                delay_days = _random.choice([0] * 30 + [-1, 1, 2, 29, 30, 45])
                records.append(
                    (len(records), sold_at, menu, sold_at + timedelta(delay_days))
                )
    duplicates = [
        (*sale[:3], sale[3] + timedelta(_random.choice([0, 200])))
        for sale in records[::40]
    ]
    reused_id = [(0, noon(5), "Tea", noon(5))]
    # Incomplete rows fall outside the date range of the valid rows and must not extend it.
    incomplete = [(-1, noon(-9), None, noon(0)), (-2, noon(DAYS + 9), None, noon(9))]
    incomplete += [(-3, None, "ghost", noon(-3)), (-4, None, None, noon(7))]
    columns = ("sale_id", "sold_at", "menu", "received_at")
    return [
        dict(zip(columns, sale))
        for sale in records + duplicates + reused_id + incomplete
    ]


def _make_model_weights():
    return [
        {
            "horizon_days": horizon,
            "step": step,
            "quantile_level": level,
            "intercept": 4 * level - 2 + _random.randint(-8, 8) / 8,
            "trend_weight": _random.randint(-4, 4) / 4096,
            "lag_weights": [_random.randint(-1, 5) / 64 for _ in range(30)],
        }
        for horizon in REPORT_DAYS.values()
        for level, step in product(LEVELS, range(1, horizon + 1))
    ]


def _sample_with_edge_cases(value):
    return _random.choice(
        [value] * 40 + [None, math.nan, math.inf, -math.inf, 0.0, 0.0, -1.5]
    )


def _make_forecast_rows():
    runs = [
        (origin, 7)
        for origin in (-3, 2, 9, *range(LAST - 12, LAST + 1), LAST - 2, LAST - 4)
    ]
    runs += [(LAST - 20, 30), (LAST - 1, 371)]
    records = []
    for (menu_id, menu), (run_idx, (origin, horizon)) in product(
        {**MENUS_BY_ID, 99: None}.items(), enumerate(runs)
    ):
        for day_idx in range(
            origin + 1, origin + 1 + (horizon if menu_id % 4 == 0 else min(horizon, 9))
        ):
            quantity = _random.randint(0, 12) / 2
            records.append(
                {
                    "forecast_id": len(records),
                    "menu_id": menu_id,
                    "time_idx": day_idx,
                    "predicted_quantity": _sample_with_edge_cases(quantity),
                    "p10": _sample_with_edge_cases(
                        quantity - _random.randint(-1, 6) / 2
                    ),
                    "p90": _sample_with_edge_cases(
                        quantity + _random.randint(-1, 6) / 2
                    ),
                    "menu": menu,
                    "forecast_date": _random.choice([day(day_idx)] * 50 + [None]),
                    "origin_date": day(origin),
                    "issued_at": noon(LAST - 20 + run_idx),
                }
            )
    return records + records[::25]


def _make_raw_predictions():
    records = []
    for menu_id, origin in product(
        [*MENUS_BY_ID, 99], (-4, *range(LAST - 10, LAST + 3))
    ):
        prediction = [
            [_random.randint(-2, 4) / 2 + level for level in range(7)] for _ in range(7)
        ]
        prediction[3][2] = _random.choice(
            [prediction[3][2]] * 12 + [None, math.nan, -math.inf]
        )
        records.append(
            {
                "window_id": len(records),
                "menu_id": menu_id,
                "decoder_time_idx": list(range(origin + 1, origin + 8)),
                "prediction": None if len(records) % 30 == 7 else prediction,
            }
        )
    return records + records[::9]


# Timestamp strings as they appear in text exports, mapped to their expected parsed values.
VALID_TIMESTAMPS = {
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    " 2025/3.9  ": datetime(2025, 3, 9),
    "2025.12.1T7:05": datetime(2025, 12, 1, 7, 5),
    "2025-06-01 23:59:59.5+09:00": datetime(2025, 6, 1, 23, 59, 59, 500000),
    "2024-02-29T00:00:00.000001Z": datetime(2024, 2, 29, 0, 0, 0, 1),
    "2025-06-01 10:15-03:30": datetime(2025, 6, 1, 10, 15),
    "0001-01-01": datetime(1, 1, 1),
    "1582-10-10": datetime(1582, 10, 10),
}
INVALID_TIMESTAMPS = [
    *(
        "2025-02-29",
        "0000-01-01",
        "2025-13-01",
        "2025-06",
        "25-06-01",
        "45412.52",
        "n/a",
    ),
    *("2025-06-01 24:00", "2025-06-01 10:60", "2025-06-01 10:15:60", "2025-06-01 10:5"),
    *(
        "2025-06-01  10:15",
        "2025-06-01Z",
        "2025-06-01 10:15.5",
        "2025-06-01 10:15:00.1234567",
    ),
    *("2025-06-01\n", "\t2025-06-01", "２025-06-01", "\t"),
]


def _make_sheet_rows():
    timestamp_texts = [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS, None, "", "  "]
    return [
        {"sheet_id": sheet_id, "row_no": row_no, "timestamp_text": text, "menu": menu}
        for (sheet_id, menu), (row_no, text) in product(
            enumerate(["tea", "", None]), enumerate(timestamp_texts)
        )
    ]


class Upload(NamedTuple):
    """An uploaded workbook; ``sales`` holds its expected parsed rows: (row_no, sold_at, menu)."""

    workbook_id: int
    file_path: str
    uploaded_at: datetime
    file_bytes: bytes
    status: str
    sales: list


def _make_sheet(first_day, n_rows):
    sheet_rows, sales = [], []
    for row_no in range(2, n_rows + 2):
        sold_at = noon(first_day + row_no % 45) + timedelta(
            seconds=_random.randint(-43200, 43199)
        )
        timestamp_cases = [(sold_at, sold_at)] * 6 + [
            (str(sold_at), sold_at),
            ("########", None),
            (None, None),
        ]
        menu_cases = [(name, name) for name in list(MENUS)[:9]] + [
            (1004, "1004"),
            (None, None),
        ]
        (time_cell, sold_at), (menu_cell, menu) = _random.choice(
            timestamp_cases
        ), _random.choice(menu_cases)
        sheet_rows.append((time_cell, menu_cell))
        if sheet_rows[-1] != (None, None):
            sales.append((row_no, sold_at, menu))
    return sheet_rows, sales


def _make_uploads():
    def make_valid_upload(path, upload_day, n_rows, first_day=0, **workbook_options):
        sheet_rows, sales = _make_sheet(first_day, n_rows)
        return (
            path,
            noon(upload_day),
            workbook(sheet_rows, **workbook_options),
            "ok",
            sales,
        )

    new_menu_rows = [(noon(46), "newcomer")]
    uploads = [
        make_valid_upload("north/may.xlsx", 50, 120),
        make_valid_upload("north/may.xlsx", 60, 150, text="inline"),
        (
            "north/may.xlsx",
            noon(70),
            workbook([(noon(1), "tea")])[:-30],
            "unreadable",
            [],
        ),
        make_valid_upload("North/may.xlsx", 51, 90, text="runs", from_1904=True),
        make_valid_upload("south/may.xlsx", 55, 40, first_day=3),
        make_valid_upload("south/may.xlsx", 55, 60, first_day=2),
        make_valid_upload("west/may.xlsx", 80, 0),
        make_valid_upload("west/may.xlsx", 40, 30),
        ("east/may.xlsx", noon(52), b"", "unreadable", []),
        (
            "east/may.xlsx",
            noon(53),
            workbook(new_menu_rows, ("timestamp", "Menu")),
            "no_header",
            [],
        ),
        (
            "kiosk/may.xlsx",
            noon(75),
            workbook(new_menu_rows),
            "ok",
            [(2, *new_menu_rows[0])],
        ),
    ]
    return [Upload(10 * i - 10, *upload) for i, upload in enumerate(uploads)]


def _make_forecast_files():
    files = []
    for file_id, (report, line_ending) in enumerate(
        product(REPORT_DAYS, ("\n", "\r\n"))
    ):
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=line_ending)
        writer.writerow(
            "﻿menu_id,time_idx,predicted_quantity,p10,p90,menu,date".split(",")
        )
        for _ in range(80):
            quantity = _random.choice(
                [_random.randint(0, 99) / 8] * 9 + ["", "NaN", "#VALUE!", "1e-2"]
            )
            forecast_date = _random.choice([day(1), day(2)] * 5 + ["", "2025-02-30"])
            writer.writerow(
                [
                    1,
                    2,
                    quantity,
                    -0.5,
                    "nan",
                    _random.choice(list(MENUS)),
                    forecast_date,
                ]
            )
        files.append(
            (
                file_id,
                f"next_{report}_only.csv",
                buffer.getvalue() + f"{line_ending}3,4,0.5",
            )
        )
    files += [
        (20, "next_week_only.csv", ""),
        (21, "next_year_only.csv", "menu_id,time_idx"),
    ]
    files.append((22, "_renamed: 다음 주", files[0][2]))
    return [
        {
            "file_id": file_id,
            "folder": f"run {file_id % 2}",
            "file_name": name,
            "file_text": text,
        }
        for file_id, name, text in files
    ]


def _make_network_weights():
    rng = Random(8)
    shapes = {"encoder": (64, 19), "decoder": (64, 18), "output": (7, 33)}
    shapes |= dict.fromkeys(("query", "key", "value"), (16, 16))
    return [
        {
            "matrix_name": name,
            "row_no": row_no,
            "weights": [
                rng.gauss(0, 0.002 if col == n_cols - 18 else 0.5)
                for col in range(n_cols)
            ],
        }
        for name, (n_rows, n_cols) in shapes.items()
        for row_no in range(n_rows, 0, -1)
    ]


UNITS_SOLD = _make_units_sold()
UPLOADS = _make_uploads()
TABLES = {
    "units_sold": _random.sample(UNITS_SOLD, len(UNITS_SOLD)),
    "sales_workbooks": [upload._asdict() for upload in UPLOADS],
    "sheet_rows": _make_sheet_rows(),
    "menu_codes": [
        {"menu_id": menu_id, "menu": menu} for menu_id, menu in MENUS_BY_ID.items()
    ],
    "model_weights": _make_model_weights(),
    "network_weights": _make_network_weights(),
    "raw_predictions": _make_raw_predictions(),
    "forecast_rows": _make_forecast_rows(),
    "forecast_files": _make_forecast_files(),
    "lineitem": [
        {
            "l_partkey": _random.choice([1, 2, 3, 4, 5, None]),
            "l_shipdate": sale["sold_at"],
        }
        for sale in UNITS_SOLD[::5]
    ],
    "part": [
        {"p_partkey": key, "p_brand": brand}
        for key, brand in enumerate(["a", "A", "A", "", None])
    ],
}
