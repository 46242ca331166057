"""Tests for forecast CSV and wide CSV I/O. All malformed input here is synthetic."""

import csv
import io
import math
from collections import defaultdict
from datetime import date
from pathlib import Path
from statistics import mean, stdev

import pytest
from hypothesis import given
from hypothesis import strategies as st

from demandcast.errors import DataQualityError
from demandcast.operators.reports import WeekdaySummary
from demandcast.plans.ingest import ingest_forecast_files
from demandcast.plans.report import (
    DETAIL_FILE_PATTERN,
    chart_trends,
    export_forecasts,
    verify_export,
    write_date_summaries,
    write_weekday_summary,
)
from demandcast.sources import wide_csv
from demandcast.sources.files import read_files
from demandcast.sources.forecast_csv import (
    FORECAST_CSV_SCHEMA,
    parse_forecast_files,
    write_forecast_csv,
)
from demandcast.sources.publishing import get_published_path
from demandcast.sources.wide_csv import write_wide_csv
from tests.support import brute_force, restaurant
from tests.support.catalog import QUERIES
from tests.support.failures import fail_first_attempt
from tests.support.tables import (
    read_csv_records,
    day,
    rows,
    table,
    read_wide_csv_records,
)

HEADER = "menu_id,time_idx,predicted_quantity,p10,p90,menu,date\n"
VALID_RECORD = "1,2,3.5,1,4,tea,2025-01-06"
VALID_FIELDS = (1, 2, 3.5, 1.0, 4.0, "tea", date(2025, 1, 6))

EDGE_CASE_NAMES = st.text(" ,\"\\\r\n\t#'aA녹﻿ \U0001f336", max_size=6) | st.text(
    max_size=6
)


def make_files_df(spark, *texts):
    records = [
        (file_id, "next_week_only.csv", text.encode())
        for file_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(
        records, "file_id long, file_name string, content binary"
    )


def parse_csv_texts(spark, *texts):
    """Parse each CSV text into an ordered list of field tuples, with None for malformed records."""
    records_by_file = [[] for _ in texts]
    for file_id, _, record_no, _, is_bad, *fields in rows(
        parse_forecast_files(make_files_df(spark, *texts))
    ):
        assert record_no == len(records_by_file[file_id]) + 1
        assert not is_bad or fields == [None] * 7
        records_by_file[file_id].append(None if is_bad else tuple(fields))
    return records_by_file


def test_splits_records_on_unquoted_newlines(spark):
    multiline_fields = (*VALID_FIELDS[:5], 'a\r\n"b",\n', VALID_FIELDS[6])
    expected = {
        "": [],
        HEADER: [],
        HEADER.strip(): [],
        f"{HEADER}\r\n\n": [],
        f"﻿{HEADER}\n{VALID_RECORD}\r\n\r\n{VALID_RECORD}": [VALID_FIELDS] * 2,
        f'{HEADER}1,2,3.5,1,4,"a\r\n""b"",\n",2025-01-06\n{VALID_RECORD}\n': [
            multiline_fields,
            VALID_FIELDS,
        ],
        f'{HEADER}{VALID_RECORD}\n1,2,3,4,5,"tea,2025-01-06\n{VALID_RECORD}\n{VALID_RECORD}\n': [
            VALID_FIELDS,
            None,
        ],
        f"{HEADER} \n{VALID_RECORD}\n1,2,3": [None, VALID_FIELDS, None],
    }
    assert parse_csv_texts(spark, *expected) == list(expected.values())


def test_parses_fields_strictly(spark):
    valid_cases = [
        *[(0, "+7", 7), (0, '"7"', 7), (0, "", None), (1, "-2147483648", -(2**31))],
        *[
            (2, "-1.5E-3", -0.0015),
            (2, ".5", 0.5),
            (2, "5.", 5.0),
            (3, "NaN", None),
            (4, '""', None),
        ],
        *[
            (5, "nan", "nan"),
            (5, " a\\ ", " a\\ "),
            (5, '5" pie', '5" pie'),
            (5, '""""', '"'),
        ],
        *[(5, '""', None), (6, "", None), (6, '"2024-02-29"', date(2024, 2, 29))],
    ]
    invalid_cases = [
        *[
            (0, "1.0"),
            (0, " 1"),
            (0, "nan"),
            (0, str(2**63)),
            (1, str(2**31)),
            (2, "#VALUE!"),
        ],
        *[
            (2, "1,5"),
            (2, '"1,5"'),
            (2, "1e"),
            (3, "inf"),
            (4, "1d"),
            (4, "0x10"),
            (5, '"a"b'),
        ],
        *[(6, "2025-02-29"), (6, "2025-1-06"), (6, "2025-01-06 "), (6, "0000-01-01")],
    ]

    def replace_field(fields, position, value):
        return (*fields[:position], value, *fields[position + 1 :])

    lines = [
        ",".join(replace_field(VALID_RECORD.split(","), *case[:2]))
        for case in valid_cases + invalid_cases
    ]
    expected = [
        replace_field(VALID_FIELDS, position, value)
        for position, _, value in valid_cases
    ]
    assert parse_csv_texts(spark, HEADER + "\n".join(lines)) == [
        expected + [None] * len(invalid_cases)
    ]


def test_parses_large_fields_and_records_without_stack_overflow(spark):
    name = 'a"\n' * 100_000
    record = VALID_RECORD.replace("tea", f'"{name.replace('"', '""')}"')
    actual = parse_csv_texts(spark, f"{HEADER}{record}\n{',' * 100_000}")
    assert actual == [[(*VALID_FIELDS[:5], name, VALID_FIELDS[6]), None]]


@given(st.lists(EDGE_CASE_NAMES.filter(bool), min_size=20, max_size=60))
def test_preserves_names_written_by_stdlib_csv_writer(spark, names):
    records = [(*VALID_FIELDS[:5], name, VALID_FIELDS[6]) for name in names]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert parse_csv_texts(spark, HEADER + buffer.getvalue()) == [records]


def test_archived_files_match_reference_parser(spark, odd_tables):
    expected = [
        (file["file_id"], record_no, fields is None, *(fields or [None] * 7))
        for file in restaurant.TABLES["forecast_files"]
        for record_no, fields in enumerate(
            brute_force.parse_forecast_records(file["file_text"]), 1
        )
    ]
    assert rows(QUERIES["read_forecast_files"](spark, odd_tables)) == expected


def test_quarantines_malformed_records_with_raw_text(spark, output):
    ingest_forecast_files(
        make_files_df(spark, f"{HEADER}{VALID_RECORD}\r\n1,2,x\r\n"), output
    )
    published_path = get_published_path(spark, output)
    assert rows(spark.read.parquet(f"{published_path}/forecasts")) == [
        (0, "next_week_only.csv", 1, *VALID_FIELDS)
    ]
    assert rows(spark.read.parquet(f"{published_path}/quarantine")) == [
        (0, "next_week_only.csv", 2, "1,2,x")
    ]


def test_trend_lines_match_reference_calculation(spark, odd_tables):
    groups = defaultdict(list)
    for file in restaurant.TABLES["forecast_files"]:
        for _, _, value, _, _, menu, forecast_date in filter(
            None, brute_force.parse_forecast_records(file["file_text"])
        ):
            if None not in (value, menu, forecast_date):
                groups[file["file_id"], menu, forecast_date, file["file_name"]].append(
                    value
                )
    actual = {
        row[:4]: row[4:]
        for row in rows(QUERIES["chart_forecast_trends"](spark, odd_tables))
    }
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        interval = [None, None]
        if len(values) > 1:
            interval = [
                mean(values) + z_score * stdev(values) / math.sqrt(len(values))
                for z_score in (-1.96, 1.96)
            ]
        assert actual[key] == pytest.approx((len(values), mean(values), *interval))


def test_chart_job_partitions_by_report_and_counts_excluded_records(
    spark, tmp_path, output
):
    reports_dir = tmp_path / "run 1"
    reports_dir.mkdir()
    for name in ("week_only", "month_only", "year_only", "week_summary"):
        (reports_dir / f"next_{name}.csv").write_text(
            f"{HEADER}{VALID_RECORD}\n1,2\n1,2,,,,tea,\n1,2,3,,,,\n"
        )
    chart_trends(spark, str(reports_dir), output, DETAIL_FILE_PATTERN)
    published_path = get_published_path(spark, output)
    for report in ("week", "month", "year"):
        trends_df = spark.read.parquet(f"{published_path}/trends/report={report}")
        assert rows(trends_df, "file_name", "mean_quantity") == [
            (f"next_{report}_only.csv", 3.5)
        ]
    excluded_counts = rows(
        spark.read.parquet(f"{published_path}/left_out"), "reason", "records"
    )
    assert excluded_counts == [("bad_record", 1)] * 3 + [("incomplete", 2)] * 3


def forecasts(spark, names, quantity=1.0):
    common_fields = {
        "menu_id": 1,
        "time_idx": 2,
        "predicted_quantity": quantity,
        "forecast_date": day(0),
    }
    return table(
        spark, "forecast_rows", ({**common_fields, "menu": name} for name in names)
    )


@given(st.sets(EDGE_CASE_NAMES, min_size=20, max_size=60), st.floats())
def test_export_round_trips_arbitrary_names_and_floats(
    spark, tmp_path_factory, names, quantity
):
    names, output = names | {"", '"\0'}, str(tmp_path_factory.mktemp("export"))
    comparison_df = export_forecasts(forecasts(spark, [None, *names], quantity), output)
    assert rows(comparison_df, "menu", "rows_read") == [
        (name, 1) for name in [None, *sorted(names)]
    ]
    header, *records = read_csv_records(
        f"{get_published_path(spark, output)}/forecasts.csv"
    )
    assert header == list(FORECAST_CSV_SCHEMA)
    assert sorted(record[5] for record in records) == sorted(["", *names])


@pytest.mark.parametrize("written", [["a"], ["a", "b", "b"], ["a", "B"]])
def test_verification_fails_on_missing_extra_or_changed_row(spark, output, written):
    write_forecast_csv(forecasts(spark, written), output)
    with pytest.raises(DataQualityError, match="differs from its source"):
        verify_export(forecasts(spark, ["a", "b"]), output)


def test_verification_fails_without_files(spark, output):
    with pytest.raises(DataQualityError, match="no CSV file"):
        verify_export(forecasts(spark, ["a"]), output)


@pytest.mark.parametrize("fragment_columns", [1, 7, 1024])
def test_wide_csv_preserves_labels_order_and_empty_cells(
    spark, output, configure, fragment_columns
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    labels = ["date", "", *restaurant.MENUS]
    values = {
        (row, column): row + column / 4
        for row in range(12)
        for column in range(15)
        if (row + column) % 4
    }
    columns_df = spark.createDataFrame(
        [("sums", column + 1, label) for column, label in enumerate(labels)],
        "table string, column_no long, label string",
    )
    cells_df = spark.createDataFrame(
        [
            ("sums", row, f"day {row}", column + 1, value)
            for (row, column), value in reversed(values.items())
        ],
        "table string, row_order int, row_label string, column_no long, value double",
    )
    write_wide_csv(
        columns_df, cells_df, output, ["sums", "blank"], "date", fragment_columns
    )

    expected_records = [
        [f"day {row}", *(str(values.get((row, column), "")) for column in range(15))]
        for row in range(12)
    ]
    assert {path.name for path in Path(output).iterdir()} == {"blank.csv", "sums.csv"}
    assert len(list(Path(output).glob("sums.csv/part-*"))) > 1
    assert read_wide_csv_records(f"{output}/blank.csv") == [["date"]]
    assert read_wide_csv_records(f"{output}/sums.csv") == [
        ["date", *labels],
        *expected_records,
    ]


def test_wide_csv_with_20k_menus_is_complete_after_task_retries(
    spark, output, monkeypatch
):
    monkeypatch.setattr(
        wide_csv, "_line_bytes", fail_first_attempt(wide_csv._line_bytes)
    )
    menus = [f"menu {i:05d}" for i in range(20_000)]
    cells_df = spark.range(len(menus)).selectExpr(
        "format_string('menu %05d', id) AS menu",
        f"date_add(DATE'{day(0)}', int(id % 2)) AS forecast_date",
        "double(id) AS predicted_quantity",
        "'week' AS report",
    )
    write_weekday_summary(WeekdaySummary.of(cells_df), output)
    write_date_summaries(cells_df, output, ["week"], {"summary": "predicted_quantity"})

    header, monday, *other_days = read_wide_csv_records(
        f"{output}/weekday_menu_summary.csv"
    )
    expected_sums = [i * (1 - i % 2) for i in range(len(menus))]
    assert header == ["weekday", *menus, "Total"] and len(other_days) == 6
    assert list(map(float, monday[1:])) == [*expected_sums, sum(expected_sums)]
    header, *records = read_wide_csv_records(f"{output}/next_week_summary.csv")
    assert header == ["date", *menus]
    assert records == [
        [
            str(day(parity)),
            *(f"{i}.0" if i % 2 == parity else "" for i in range(len(menus))),
        ]
        for parity in (0, 1)
    ]


def test_record_numbers_are_consecutive_across_part_files(spark, tmp_path):
    names = [f"menu {i:02d}" for i in range(40)]
    partitioned_df = (
        forecasts(spark, names)
        .repartitionByRange(4, "menu")
        .sortWithinPartitions("menu")
    )
    write_forecast_csv(partitioned_df, str(tmp_path / "predictions.csv"))
    (tmp_path / "whole.csv").write_text(f"{HEADER}{VALID_RECORD}")
    records_df = parse_forecast_files(read_files(spark, str(tmp_path)))
    assert records_df.select("file_id").distinct().count() == 2
    assert rows(records_df, "file_name", "record_no", "menu") == [
        *(
            ("predictions.csv", record_no, name)
            for record_no, name in enumerate(names, 1)
        ),
        ("whole.csv", 1, "tea"),
    ]
