"""Tests for row numbering, lag/lead logic and quantiles when a group spans multiple partitions."""

from itertools import pairwise
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from demandcast.operators.forecasts import band_series, compute_revisions
from demandcast.operators.ordering import assign_range_slices, number_rows, preview
from demandcast.operators.quantiles import exact_quantile, quantiles_from_histogram
from demandcast.settings import LEVELS
from tests.support import brute_force
from tests.support.tables import day, rows, table


@given(st.sets(st.text(max_size=4), max_size=80), st.integers(-5, 2**40))
def test_rows_are_numbered_in_code_point_order(spark, names, start):
    df = table(spark, "menu_codes", ({"menu": name} for name in names))
    numbered_df = number_rows(df, ["menu"], "number", start)
    assert rows(numbered_df, "number", "menu") == list(enumerate(sorted(names), start))


def test_row_numbers_restart_for_each_group(spark):
    group_sizes = {"a": 1, "b": 500, "c": 3}
    records = [
        (group, -value) for group, size in group_sizes.items() for value in range(size)
    ]
    df = spark.createDataFrame(records, "report string, value int")
    numbered_df = number_rows(df, ["value"], "number", start=1, within="report")
    assert rows(numbered_df) == sorted(
        (group, value, group_sizes[group] + value) for group, value in records
    )


def test_preview_returns_top_rows_with_row_numbers(spark):
    df = spark.range(1000).selectExpr("id", "-id AS rank")
    assert rows(preview(df, ["rank"], 2)) == [(1, 999, -999), (2, 998, -998)]


@pytest.fixture(scope="module")
def much_rerun(spark):
    """Return sorted forecast versions and their DataFrame, skewed to the second of three dates."""
    rng = Random(1)
    day_indices = [1] * 3 + [2] * 900 + [3] * 2
    records = [
        {
            "forecast_id": forecast_id,
            "menu": "tea",
            "forecast_date": day(day_idx),
            "origin_date": day(-rng.randrange(2)),
            "predicted_quantity": float(rng.randrange(1000)),
        }
        for forecast_id, day_idx in enumerate(day_indices)
    ]
    df = table(spark, "forecast_rows", records)
    return (
        sorted(records, key=lambda row: (row["forecast_date"], row["origin_date"])),
        df,
    )


def test_skewed_group_spans_multiple_slices(much_rerun):
    records, df = much_rerun
    slice_sizes_df = (
        assign_range_slices(df, ["menu", "forecast_date", "forecast_id"])
        .groupBy("slice_no")
        .count()
    )
    assert max(size for _, size in slice_sizes_df.collect()) < len(records) / 4


def test_revisions_are_computed_across_slice_boundaries(much_rerun):
    records, df = much_rerun
    values = [
        row["predicted_quantity"] for row in records if row["forecast_date"] == day(2)
    ]
    changes = [abs(later - earlier) for earlier, later in pairwise(values)]
    expected = (900, values[0], values[-1], sum(changes) / 899, max(changes))
    assert rows(compute_revisions(df))[1][2:] == pytest.approx(expected)


def test_chart_points_are_numbered_across_slices(much_rerun):
    records, df = much_rerun
    expected = [
        (point_no, row["predicted_quantity"], point_no in (3, 903, 905))
        for point_no, row in enumerate(records, 1)
    ]
    assert (
        rows(band_series(df), "point_no", "predicted_quantity", "is_current")
        == expected
    )


def test_quantile_ranks_are_exact_at_every_group_size(spark):
    histogram_df = spark.sql(
        "SELECT id AS n, explode(sequence(1, id)) AS value, 1 AS count FROM range(1, 151)"
    )
    expected = [
        (
            size,
            size,
            [brute_force.quantile(range(1, size + 1), level) for level in LEVELS],
        )
        for size in range(1, 151)
    ]
    assert (
        rows(quantiles_from_histogram(histogram_df, ["n"], "value", LEVELS)) == expected
    )


_FINITE_FLOATS = (
    st.floats(allow_nan=False, allow_infinity=False)
    | st.floats(1, 1.0001)
    | st.just(0.0)
)


@given(
    st.lists(st.lists(_FINITE_FLOATS, min_size=1, max_size=40), min_size=3),
    st.sampled_from([0.1, 0.8]),
)
def test_exact_quantile_of_floats_matches_reference(spark, groups, level):
    records = [(key, value) for key, values in enumerate(groups) for value in values]
    actual_df = exact_quantile(
        spark.createDataFrame(records, "key int, score double"), ["key"], "score", level
    )
    assert rows(actual_df) == [
        (key, brute_force.quantile(values, level)) for key, values in enumerate(groups)
    ]
