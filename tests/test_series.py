"""Tests for daily counts, series and windows, mostly on data small enough to verify by hand."""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from demandcast.errors import SchemaError
from demandcast.operators.calendar import DateSpan, with_time_index
from demandcast.operators.menus import decode_menus, encode_menus, build_menu_dictionary
from demandcast.operators.panel import fill_gaps, forecast_panel, future_rows
from demandcast.operators.quality import count_forecast_violations, null_profile
from demandcast.operators.sales import DailyCounts, as_sales
from demandcast.operators.series import DailySeries, compute_mean_drift
from demandcast.operators.windows import build_sliding_windows
from demandcast.settings import SeriesSpec
from tests.support import brute_force, restaurant
from tests.support.catalog import QUERIES
from tests.support.tables import day, noon, rows, sales, table, write_tables

DAILY_COUNTS_BY_MENU = {
    "tea": [2, 0, 3, 1, 0],
    "녹차": [1, 1, 0, 0, 2],
    "new": [0, 0, 0, 4, 0],
}
SHORT_SPEC = SeriesSpec(history=2, horizon=2)


@pytest.fixture(scope="module")
def daily(spark):
    return DailyCounts.of(sales(spark, DAILY_COUNTS_BY_MENU))


@pytest.fixture(scope="module")
def series(spark):
    return DailySeries.of(sales(spark, DAILY_COUNTS_BY_MENU))


def test_time_index_preserves_gaps_in_daily_counts(daily):
    indexed_df = with_time_index(daily.frame, daily.span).filter("menu = 'tea'")
    assert rows(indexed_df, "time_idx", "sold_quantity") == [(0, 2), (2, 3), (3, 1)]
    assert daily.span == DateSpan(day(0), day(4))


def test_fills_gaps_from_first_menu_sale_to_global_end_date(daily):
    filled_df = fill_gaps(daily).filter("menu != '녹차'")
    assert rows(filled_df, "menu", "time_idx", "zero_filled", "forward_filled") == [
        *[("new", 3, 4, 4), ("new", 4, 0, 4)],
        *[
            ("tea", 0, 2, 2),
            ("tea", 1, 0, 2),
            ("tea", 2, 3, 3),
            ("tea", 3, 1, 1),
            ("tea", 4, 0, 1),
        ],
    ]


def test_series_contain_counts_and_running_totals(series):
    assert rows(series.frame, "menu", "first_idx", "days", "counts", "totals") == [
        ("new", 3, 2, [4, 0], [0, 4, 4]),
        ("tea", 0, 5, [2, 0, 3, 1, 0], [0, 2, 2, 5, 6, 6]),
        ("녹차", 0, 5, [1, 1, 0, 0, 2], [0, 1, 2, 2, 2, 4]),
    ]
    assert (series.lengths, series.units, series.window_count(SHORT_SPEC)) == (
        {5: 2, 2: 1},
        14,
        4,
    )


def test_series_span_long_gaps_and_dates_before_1970(spark):
    records = [
        {"menu": "tea", "sold_at": noon(day_idx)}
        for day_idx in (-20_130, -20_094, -20_000)
    ]
    ((counts,),) = rows(
        DailySeries.of(table(spark, "units_sold", records)).frame, "counts"
    )
    assert counts == brute_force.build_series(records)[1]["tea"][1]


def test_series_can_be_truncated_at_either_end(series):
    truncated = series.without_last(2)
    assert rows(truncated.frame, "menu", "counts") == [
        ("tea", [2, 0, 3]),
        ("녹차", [1, 1, 0]),
    ]
    assert (truncated.span.last, truncated.lengths) == (day(2), {3: 2})
    assert rows(series.last_days(3), "first_idx", "counts") == [
        (2, [0, 0, 2]),
        (2, [3, 1, 0]),
        (3, [4, 0]),
    ]


def test_time_index_can_be_rebased_to_another_date(series):
    shifted = series.counted_from(day(-10))
    assert (rows(shifted.frame, "first_idx"), shifted.span.last_idx) == (
        [(10,), (10,), (13,)],
        14,
    )


def test_gap_policies_change_history_but_not_actuals(series):
    policy_rows = rows(
        series.with_gap_policies().filter("menu = 'tea'"),
        "gap_policy",
        "counts",
        "actuals",
    )
    assert policy_rows == [
        ("ffill", [2, 2, 3, 1, 1], DAILY_COUNTS_BY_MENU["tea"]),
        ("zero", DAILY_COUNTS_BY_MENU["tea"], DAILY_COUNTS_BY_MENU["tea"]),
    ]


def test_series_can_be_built_from_forward_filled_counts(daily):
    forward_filled = DailySeries.of_counts(fill_gaps(daily), "forward_filled")
    assert rows(forward_filled.frame, "counts") == [
        ([1, 1, 1, 1, 2],),
        ([2, 2, 3, 1, 1],),
        ([4, 4],),
    ]


def test_windows_slide_by_one_day(series):
    columns = ("menu", "origin_idx", "history", "history_sum", "targets")
    expected = [
        ("tea", 1, [2, 0], 2, [3, 1]),
        ("tea", 2, [0, 3], 3, [1, 0]),
        ("녹차", 1, [1, 1], 2, [0, 0]),
        ("녹차", 2, [1, 0], 1, [0, 2]),
    ]
    assert rows(build_sliding_windows(series.frame, 2, 2), *columns) == expected
    assert (
        rows(build_sliding_windows(series.frame, 2, 2, latest=1), *columns)
        == expected[1::2]
    )


def test_panel_includes_placeholders_for_discontinued_menus(daily):
    future_df = future_rows(
        forecast_panel(daily, build_menu_dictionary(daily.frame), 2)
    )
    expected = [(menu_id, time_idx, 0) for menu_id in range(3) for time_idx in (5, 6)]
    assert rows(future_df, "menu_id", "time_idx", "sold_quantity") == expected


def test_panel_fails_on_future_row_with_null_menu_id(daily):
    stale_dictionary_df = build_menu_dictionary(daily.frame).filter("menu != 'new'")
    with pytest.raises(SparkRuntimeException, match="menu_id is null"):
        forecast_panel(daily, stale_dictionary_df, 2).count()


def test_menu_ids_follow_code_point_order_and_round_trip(spark):
    names = [str(i) for i in range(12)] + list(restaurant.MENUS)
    menus_df = spark.createDataFrame([(name,) for name in names * 2], "menu string")
    dictionary_df = build_menu_dictionary(menus_df)
    assert rows(dictionary_df, "menu_id", "menu") == list(enumerate(sorted(names)))
    encoded_df = encode_menus(menus_df, dictionary_df).drop("menu")
    assert rows(decode_menus(encoded_df, dictionary_df), "menu") == rows(menus_df)


def test_drift_is_unscaled_when_baseline_has_zero_variance(spark):
    drift_df = compute_mean_drift(
        DailySeries.of(sales(spark, {"tea": [3] * 31 + [5] * 30}))
    )
    assert rows(drift_df) == [("tea", 5.0, 3.0, 0.0, 2.0)]


def test_as_sales_maps_and_validates_time_and_item_columns(spark):
    events_df = spark.createDataFrame(
        [(day(0), 7, 1.5)], "seen date, user int, price double"
    )
    assert rows(DailyCounts.of(as_sales(events_df, "seen", "user")).frame) == [
        ("7", day(0), 1)
    ]
    for time_col, item_col in [("absent", "user"), ("user", "user"), ("seen", "price")]:
        with pytest.raises(SchemaError):
            as_sales(events_df, time_col, item_col)


@pytest.mark.parametrize("required", ["sale_id", "received_at"])
def test_null_profile_fails_on_null_in_required_column(spark, required):
    invalid_df = table(
        spark, "units_sold", [{"sale_id": 1, "received_at": noon(0), required: None}]
    )
    with pytest.raises(SparkRuntimeException, match=required):
        null_profile(invalid_df).count()


def test_quality_check_fails_on_forecast_with_null_menu_id(spark):
    forecasts_df = table(
        spark, "forecast_rows", [{"forecast_id": 1, "origin_date": day(0)}]
    )
    menu_codes_df = table(spark, "menu_codes", [{"menu_id": 1, "menu": "tea"}])
    with pytest.raises(SparkRuntimeException, match="menu_id is null"):
        count_forecast_violations(forecasts_df, menu_codes_df).count()


def test_training_batches_are_full_shuffled_and_deterministic(
    spark, tmp_path_factory, configure
):
    def assign_batches(records):
        data_dir = write_tables(tmp_path_factory.mktemp("tables"), units_sold=records)
        return rows(QUERIES["assign_training_batches"](spark, data_dir))

    assignments = assign_batches(restaurant.UNITS_SOLD)
    menus, origins, *_ = brute_force.windows(restaurant.UNITS_SOLD, 30, 30)
    rows_by_epoch = [
        [row for row in assignments if row[0] == epoch] for epoch in range(5)
    ]
    assert len(assignments) == 5 * len(menus)
    for epoch in rows_by_epoch:
        assert [row[1:3] for row in epoch] == sorted(zip(menus, map(day, origins)))
        assert Counter(row[3] for row in epoch) == Counter(
            i // 64 for i in range(len(menus))
        )
        first_batch = [row for row in epoch if row[3] == 0]
        assert len({row[1] for row in first_batch}) > 2
        assert len({row[2].month for row in first_batch}) > 8
    assert len({tuple(row[3] for row in epoch) for epoch in rows_by_epoch}) == 5

    configure({"spark.sql.shuffle.partitions": "37"})
    assert assign_batches(restaurant.UNITS_SOLD[::-1]) == assignments
