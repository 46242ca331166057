"""Test the workbook jobs against the sales records used to generate the synthetic files."""

from collections import Counter
from datetime import datetime
from itertools import accumulate

import numpy as np
import pytest
from demandcast.operators.uploads import skipped_workbooks, get_workbook_rows
from demandcast.plans.incremental import LatestWorkbookSink
from demandcast.plans.ingest import combine_sources, ingest_workbooks
from demandcast.sources.publishing import get_published_path
from demandcast.sources.tables import read_table
from demandcast.sources.workbooks import decode_workbooks
from tests.support import brute_force, restaurant
from tests.support.catalog import QUERIES
from tests.support.restaurant import UPLOADS
from tests.support.spreadsheets import build_xlsx_package, workbook
from tests.support.tables import (
    day,
    sort_nulls_first,
    noon,
    rows,
    table,
    write_tables,
)

READABLE_UPLOADS = [upload for upload in UPLOADS if upload.status == "ok"]
LATEST_UPLOAD_BY_PATH = {
    upload.file_path: upload
    for upload in sorted(
        READABLE_UPLOADS, key=lambda upload: (upload.uploaded_at, upload.workbook_id)
    )
}


def build_sale_records(uploads):
    return [
        {"sold_at": sold_at, "menu": menu}
        for upload in uploads
        for _, sold_at, menu in upload.sales
    ]


def compute_daily_counts(upload):
    return [
        (*key, count)
        for key, count in brute_force.daily_counts(build_sale_records([upload])).items()
    ]


LATEST_UPLOAD_COUNTS = sorted(
    (path, menu, sale_date, upload.workbook_id, count)
    for path, upload in LATEST_UPLOAD_BY_PATH.items()
    for menu, sale_date, count in compute_daily_counts(upload)
)


def decode(spark, *contents):
    files = [
        (file_id, "sales.xlsx", content) for file_id, content in enumerate(contents)
    ]
    return decode_workbooks(
        spark.createDataFrame(files, "file_id long, file_path string, content binary")
    )


def test_decoding_is_consistent_across_string_formats_and_date_systems(spark):
    sold_at = datetime(2025, 3, 9, 2, 30, 1)
    header = ("price", "menu", "Timestamp", "timestamp", "menu")
    cells = [
        (5, " a&<b>\r\n", 1, sold_at, "other"),
        (5,),
        (5, 1004, 1, str(sold_at)),
        (5, ""),
    ]
    files = [
        workbook(cells, header, string_format, use_1904_dates)
        for string_format in ("shared", "inline", "runs")
        for use_1904_dates in (False, True)
    ]
    expected = [(2, sold_at, " a&<b>\r\n"), (4, sold_at, "1004"), (5, None, "")]
    assert rows(get_workbook_rows(decode(spark, *files))) == [
        (file_id, *row) for file_id in range(len(files)) for row in expected
    ]


def test_decodes_uncommon_cell_formats(spark):
    shared_strings = [
        "<t>timestamp</t>",
        "<t>menu</t>",
        "<t>茶_x000D_</t><rPh><t>cha</t></rPh>",
    ]
    sheet_xml = (
        '<row><c r="Z1" t="s"><v>0</v></c><c t="s"><v>1</v></c></row>'
        '<row><c r="Z2" t="b"><v>1</v></c><c r="AA2" t="s"><v>2</v></c></row>'
        '<row r="7"><c r="Z7" s="1"/><c r="AA7" s="1"/></row>'
        '<row r="9"><c r="Z9" t="e"><v>#REF!</v></c>'
        '<c r="AA9" t="str"><f>A1</f><v>tea</v></c></row>'
        '<row><c r="Z10" t="inlineStr"><is><t>45414.5</t></is></c></row>'
    )
    actual = rows(
        get_workbook_rows(decode(spark, build_xlsx_package(sheet_xml, shared_strings))),
        "row_no",
        "sold_at",
        "menu",
    )
    assert actual == [(2, None, "茶\r"), (9, None, "tea"), (10, None, None)]


def test_invalid_workbooks_are_reported_and_yield_no_rows(spark):
    # The corruption in these files is synthetic.
    valid_file = workbook([(noon(0), "tea")] * 50)
    offset = valid_file.index(b"sheet2.xml") + 60
    corrupt_files = [
        b"",
        b"not a zip",
        valid_file[:-1],
        valid_file[:offset] + b"\0\0\0" + valid_file[offset + 3 :],
    ]
    corrupt_files += [
        build_xlsx_package("<row>"),
        build_xlsx_package('<row><c t="s"><v>5</v></c></row>'),
    ]
    headerless_files = [
        workbook([], ("timestamp",)),
        workbook([("timestamp", "menu")], ()),
        build_xlsx_package(""),
    ]
    decoded_df = decode(spark, *corrupt_files, *headerless_files)
    expected = ["unreadable"] * len(corrupt_files) + ["no_header"] * len(
        headerless_files
    )
    assert rows(skipped_workbooks(decoded_df), "workbook_id", "reason") == list(
        enumerate(expected)
    )
    assert not rows(get_workbook_rows(decoded_df))


def test_ingest_keeps_every_row_of_every_upload(spark, odd_tables):
    expected = [
        (upload.workbook_id, *sale) for upload in UPLOADS for sale in upload.sales
    ]
    assert rows(QUERIES["ingest_sales_workbooks"](spark, odd_tables)) == expected


def test_audit_reports_status_and_metrics_per_upload(spark, odd_tables):
    def compute_audit_metrics(upload):
        if upload.status != "ok":
            return (None,) * 5
        timestamps = [sold_at for _, sold_at, _ in upload.sales if sold_at]
        row_count = len(upload.sales)
        null_menu_count = sum(menu is None for *_, menu in upload.sales)
        return (
            row_count,
            row_count - len(timestamps),
            null_menu_count,
            min(timestamps, default=None),
            max(timestamps, default=None),
        )

    expected = [
        (upload.workbook_id, upload.status, *compute_audit_metrics(upload))
        for upload in UPLOADS
    ]
    assert rows(QUERIES["audit_sales_workbooks"](spark, odd_tables)) == expected


def test_stream_counts_every_upload(spark, odd_tables):
    expected = sorted(
        (upload.workbook_id, *row)
        for upload in UPLOADS
        for row in compute_daily_counts(upload)
    )
    assert rows(QUERIES["stream_workbook_counts"](spark, odd_tables)) == expected


def test_keeps_only_latest_readable_upload_per_path(spark, odd_tables):
    assert (
        rows(QUERIES["replace_resent_workbooks"](spark, odd_tables))
        == LATEST_UPLOAD_COUNTS
    )


def test_sink_handles_out_of_order_uploads_and_replayed_batches(spark, output):
    newest_first = sorted(UPLOADS, key=lambda upload: upload.uploaded_at, reverse=True)
    for batch_id, start in [(0, 0), (1, 5), (0, 0), (2, 10), (2, 10), (3, 2)]:
        batch = (upload._asdict() for upload in newest_first[start : start + 5])
        LatestWorkbookSink(spark, output).apply(
            table(spark, "sales_workbooks", batch), batch_id
        )
    assert rows(LatestWorkbookSink(spark, output).read()) == LATEST_UPLOAD_COUNTS


@pytest.fixture
def outlet_folder(tmp_path):
    monthly_workbook = workbook(
        [(noon(day_offset), "tea") for day_offset in range(30)]
        + [(None, "tea"), (noon(0), None)]
    )
    files = {
        "north/may.xlsx": monthly_workbook,
        "south 2/may.xlsx": monthly_workbook,
        "north/empty.xlsx": b"",
        "north/a.txt": b"x",
    }
    for name, content in files.items():
        path = tmp_path / "uploads" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "uploads")


def test_folder_ingestion_is_idempotent(spark, outlet_folder, output):
    for _ in range(2):
        ingest_workbooks(spark, outlet_folder, output)
    published_path = get_published_path(spark, output)
    assert (
        rows(
            spark.read.parquet(f"{published_path}/sales")
            .groupBy("workbook_id")
            .count(),
            "count",
        )
        == [(32,)] * 2
    )
    non_workbook_row, empty_file_row = rows(
        spark.read.parquet(f"{published_path}/quarantine"), "reason", "problem"
    )
    assert (
        non_workbook_row[0] == "not_a_workbook" and "north/a.txt" in non_workbook_row[1]
    )
    assert empty_file_row[0] == "unreadable" and "north/empty.xlsx" in empty_file_row[1]


def test_every_file_is_ingested_or_quarantined_with_unique_id(spark, tmp_path, output):
    names = [
        "UP.XLSX",
        "_x.xlsx",
        ".y.xlsx",
        "_old/z.xlsx",
        "a/id7_may.xlsx",
        "b/id7_may.xlsx",
    ]
    names += [
        "c/part-00001-a.xlsx",
        "c/part-00002-a.xlsx",
        "_k=v/w.xlsx",
        "d/e/_f.Xlsx",
    ]
    names += ["_metadata/g.xlsx", "_metadata.xlsx"]
    for name in [*names, "empty.xlsx", "d/notes"]:
        path = tmp_path / "uploads" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(workbook([(noon(0), name)]) if name in names else b"")
    sales_df = ingest_workbooks(spark, str(tmp_path / "uploads"), output)
    quarantine_df = spark.read.parquet(
        f"{get_published_path(spark, output)}/quarantine"
    )
    assert rows(sales_df, "menu") == [(name,) for name in sorted(names)]
    assert rows(quarantine_df, "reason") == [("not_a_workbook",), ("unreadable",)]
    assert (
        len({*rows(sales_df, "workbook_id"), *rows(quarantine_df, "workbook_id")})
        == len(names) + 2
    )
    single_file_df = ingest_workbooks(
        spark, str(tmp_path / "uploads" / "UP.XLSX"), output
    )
    assert rows(single_file_df, "menu") == [("UP.XLSX",)]


def test_combine_sources_sums_counts_and_writes_shared_quarantine(
    spark, odd_tables, output
):
    table_names = ("units_sold", "sales_workbooks", "sheet_rows")
    combined_df = combine_sources(
        *(read_table(spark, odd_tables, name) for name in table_names), output
    )
    sheet_records = [
        {
            "menu": row["menu"],
            "sold_at": restaurant.VALID_TIMESTAMPS.get(row["timestamp_text"]),
        }
        for row in restaurant.TABLES["sheet_rows"]
    ]
    sources = {
        "till": restaurant.UNITS_SOLD,
        "workbook": build_sale_records(LATEST_UPLOAD_BY_PATH.values()),
        "sheet": sheet_records,
    }
    source_counts = [brute_force.daily_counts(records) for records in sources.values()]
    assert rows(combined_df) == sort_nulls_first(
        (*key, total, *(counts[key] for counts in source_counts))
        for key, total in sum(source_counts, Counter()).items()
    )
    assert rows(QUERIES["combine_sales_sources"](spark, odd_tables)) == rows(
        combined_df
    )

    quarantine_counts = Counter(
        rows(
            spark.read.parquet(f"{get_published_path(spark, output)}/quarantine"),
            "source",
            "reason",
        )
    )
    expected_file_counts = {
        "unreadable": 2,
        "no_header": 1,
        "replaced": len(READABLE_UPLOADS) - len(LATEST_UPLOAD_BY_PATH),
    }
    assert {
        reason: quarantine_counts.pop(("workbook", reason))
        for reason in expected_file_counts
    } == expected_file_counts
    for (name, records), counts in zip(sources.items(), source_counts):
        quarantined_row_count = sum(
            count for (source, _), count in quarantine_counts.items() if source == name
        )
        assert quarantined_row_count + counts.total() == len(records)
