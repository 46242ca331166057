"""Tests that approximate queries stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np

from demandcast.models.trailing_mean import approximate_offsets, residual_counts
from demandcast.operators.series import DailySeries
from demandcast.settings import LEVELS, WEEK
from tests.support import brute_force, restaurant
from tests.support.catalog import QUERIES
from tests.support.tables import day, noon, rows, make_sale_records, table, write_tables

INCOMPLETE_SALES = [{"menu": "no time"}, {"sold_at": noon(-1)}]


def assert_rank_within(values, estimate, level, rank_error):
    assert np.mean(values < estimate) <= level + rank_error
    assert np.mean(values <= estimate) >= level - rank_error


def assert_offsets_within(offset_rows, horizon, rank_error):
    _, _, history, targets = brute_force.windows(restaurant.UNITS_SOLD, 30, horizon)
    residuals = 30 * targets - history.sum(axis=1, keepdims=True)
    assert [row[:3] for row in offset_rows] == [
        (step, level, len(history))
        for step in range(1, horizon + 1)
        for level in LEVELS
    ]
    for step, level, _, offset in offset_rows:
        assert_rank_within(residuals[:, step - 1], offset, level, rank_error)
    assert (
        np.diff(np.reshape([row[3] for row in offset_rows], (horizon, -1))) >= 0
    ).all()


def test_residual_quantiles(spark, odd_tables):
    assert_offsets_within(
        rows(QUERIES["approx_residual_quantiles"](spark, odd_tables)), 30, 0.002
    )


def test_coarse_residual_histogram_is_smaller_and_within_error_bound(spark):
    series = DailySeries.of(table(spark, "units_sold", restaurant.UNITS_SOLD))
    assert (
        residual_counts(series, WEEK, 0.05).count()
        < residual_counts(series, WEEK).count() / 2
    )
    assert_offsets_within(rows(approximate_offsets(series, WEEK, 0.05)), 7, 0.05)


def test_error_percentiles(spark, odd_tables):
    counts = brute_force.daily_counts(restaurant.UNITS_SOLD)
    errors_by_lead = defaultdict(list)
    for row in {
        row["forecast_id"]: row for row in restaurant.TABLES["forecast_rows"]
    }.values():
        menu = row["menu"]
        forecast_date = row["forecast_date"]
        predicted = row["predicted_quantity"]
        if (
            None not in (menu, forecast_date, predicted)
            and np.isfinite(predicted)
            and day(0) <= forecast_date <= day(restaurant.LAST)
        ):
            errors_by_lead[(forecast_date - row["origin_date"]).days].append(
                abs(predicted - counts[menu, forecast_date])
            )
    percentile_rows = rows(QUERIES["approx_error_percentiles"](spark, odd_tables))
    assert [row[:3] for row in percentile_rows] == [
        (lead, level, len(errors_by_lead[lead]))
        for lead in sorted(errors_by_lead)
        for level in (0.5, 0.9, 0.98)
    ]
    for lead, level, _, estimate in percentile_rows:
        assert_rank_within(np.array(errors_by_lead[lead]), estimate, level, 0.001)


def test_active_menus_with_high_cardinality_long_gap_and_empty_name(spark, tmp_path):
    sales = [(f"menu {i % 9000}", i % 40) for i in range(0, 90_000, 7)] + [("", 80)]
    records = ({"menu": menu, "sold_at": noon(day_idx)} for menu, day_idx in sales)
    data_dir = write_tables(tmp_path, units_sold=[*records, *INCOMPLETE_SALES])
    actual = rows(QUERIES["approx_active_menus"](spark, data_dir))
    assert [row[0] for row in actual] == [day(day_idx) for day_idx in range(81)]
    for window_end, units, estimate in actual:
        menus = [
            menu
            for menu, day_idx in sales
            if window_end - timedelta(30) < day(day_idx) <= window_end
        ]
        assert units == len(menus)
        assert abs(estimate - len(set(menus))) <= 0.05 * len(set(menus))


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    counts = Counter({f"menu {i}": 1 for i in range(28_884)})
    counts.update(
        {"": 10_000, "at one percent": 400, "in between": 397, "too few": 319}
    )
    assert counts.total() == 40_000
    records = make_sale_records({menu: [units] for menu, units in counts.items()})
    partitioned_df = table(spark, "units_sold", records + INCOMPLETE_SALES).repartition(
        3
    )
    partitioned_df.write.parquet(str(tmp_path / "units_sold.parquet"))
    actual = rows(QUERIES["approx_best_sellers"](spark, str(tmp_path)))
    assert (
        {"", "at one percent"}
        <= {row[1] for row in actual}
        <= {
            "",
            "at one percent",
            "in between",
        }
    )
    for month, menu, month_units, estimate in actual:
        assert (month, month_units) == (day(0).replace(day=1), 40_000)
        assert abs(estimate - counts[menu]) <= 0.002 * 40_000
