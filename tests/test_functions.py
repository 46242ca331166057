import math
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from demandcast.functions.cubes import forecast_band, point_forecast
from demandcast.functions.dates import (
    WEEKDAYS,
    parse_timestamp,
    parse_strict_timestamp,
    excel_serial_to_timestamp,
    weekday_name,
)
from demandcast.functions.metrics import point_errors, quantile_loss
from demandcast.functions.numbers import finite_or_null
from demandcast.functions.text import folded_name
from demandcast.settings import SeriesSpec, TrainingSettings, level_name
from tests.support.restaurant import INVALID_TIMESTAMPS, VALID_TIMESTAMPS

THREE_LEVELS = (0.1, 0.5, 0.9)


def evaluate(spark, data_type, values, expression):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_parses_valid_timestamps_and_returns_null_for_invalid(spark):
    expected = VALID_TIMESTAMPS | dict.fromkeys([*INVALID_TIMESTAMPS, "", None])
    assert evaluate(spark, "string", expected, parse_timestamp("value")) == list(
        expected.values()
    )


def test_strict_timestamp_parser_accepts_only_one_format(spark):
    invalid_inputs = [
        "2025-03-09",
        "2025-03-09T02:30:00",
        "2025-3-09 02:30:00",
        " 2025-03-09 02:30:00",
    ]
    invalid_inputs += [
        "2025-02-30 02:30:00",
        "2025-03-09 24:00:00",
        "2025-03-09 02:30:00\n",
        None,
    ]
    actual = evaluate(
        spark,
        "string",
        ["2025-03-09 02:30:00", *invalid_inputs],
        parse_strict_timestamp("value"),
    )
    assert actual == [datetime(2025, 3, 9, 2, 30)] + [None] * len(invalid_inputs)


def test_excel_serial_dates_round_to_seconds_and_skip_1900_leap_day(spark):
    expected = {
        45414.7254166667: datetime(2024, 5, 2, 17, 24, 36),
        45414.999999: datetime(2024, 5, 3),
        1.0: datetime(1900, 1, 1),
        59.5: datetime(1900, 2, 28, 12),
        61.0: datetime(1900, 3, 1),
        2958465.0: datetime(9999, 12, 31),
    } | dict.fromkeys([60.5, -1.0, 2958466.0, 1e300, math.inf, math.nan, None])
    actual = evaluate(
        spark, "double", expected, excel_serial_to_timestamp("value", "false")
    )
    assert actual == list(expected.values())


def test_excel_serial_dates_support_1904_date_system(spark):
    actual = evaluate(
        spark,
        "double",
        [0.0, 60.0, 43952.5],
        excel_serial_to_timestamp("value", "true"),
    )
    assert actual == [
        datetime(1904, 1, 1),
        datetime(1904, 3, 1),
        datetime(2024, 5, 2, 12),
    ]


def test_weekday_names_start_on_monday(spark):
    assert evaluate(spark, "int", range(7), weekday_name("value")) == list(WEEKDAYS)


def test_non_finite_values_become_null(spark):
    values = [1.5, -1e308, math.nan, math.inf, -math.inf, None]
    assert (
        evaluate(spark, "double", values, finite_or_null("value"))
        == [1.5, -1e308] + [None] * 4
    )


def test_folded_name_trims_spaces_and_normalizes_case_and_unicode(spark):
    actual = evaluate(
        spark, "string", [" CAFÉ ", "\ttea", "", None], folded_name("value")
    )
    assert actual == ["café", "\ttea", "", None]


def test_metrics_match_hand_computed_values(spark):
    predictions_df = spark.createDataFrame(
        [(2.0, 1.0), (0.0, 0.0), (4.0, 6.0), (9.0, None)], ["y", "f"]
    )
    metrics = predictions_df.agg(
        *point_errors("y", "f"), quantile_loss("y", "f", "0.9D")
    ).first()
    assert list(metrics) == pytest.approx(
        [1, 1.290994, 0.355556, 0.5, 0.366667], abs=1e-6
    )


@pytest.fixture
def steps(spark):
    cube_expr = "array(array(1, 2, 6), array(2, 4, 12), array(3, 9, 15)) AS values"
    return spark.sql(f"SELECT {cube_expr}, explode(array(1, 2, 3)) AS step")


@pytest.mark.parametrize(
    ("method", "expected"),
    [("median", [2, 4, 9]), ("quantile_mean", [3, 6, 9]), ("horizon_mean", [2, 5, 11])],
)
def test_point_forecast_reduces_along_correct_axis(steps, method, expected):
    actual = steps.select(
        point_forecast("values", "step", method, THREE_LEVELS)
    ).collect()
    assert [value for (value,) in actual] == expected


def test_forecast_band_selects_bounds_by_quantile_level(steps):
    actual = steps.select(
        *forecast_band("values", "step", (0.1, 0.9), THREE_LEVELS)
    ).collect()
    assert actual == [(1, 6), (2, 12), (3, 15)]
    with pytest.raises(ValueError, match="level 0.02"):
        forecast_band("values", "step", (0.02, 0.9), THREE_LEVELS)


def test_horizon_mean_rejects_non_square_cube(steps):
    with pytest.raises(SparkRuntimeException, match="as many steps as levels"):
        steps.select(
            point_forecast("values", "step", "horizon_mean", (0.1, 0.5))
        ).collect()


@pytest.mark.parametrize(
    "wrong",
    [
        {"history": 0},
        {"horizon": -1},
        {"horizon": 7.0},
        {"levels": (0.9, 0.1)},
        {"levels": (0.5, 1)},
    ],
)
def test_series_spec_rejects_invalid_values(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        SeriesSpec(**wrong)


@pytest.mark.parametrize(
    "wrong", [{"epochs": 0}, {"rate": 0}, {"clip": -1}, {"batch_size": 0}]
)
def test_training_settings_reject_invalid_values(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        TrainingSettings(**wrong)


def test_quantile_levels_have_short_column_names():
    assert [level_name(level) for level in (0.02, 0.07, 0.5, 0.975)] == [
        "q02",
        "q07",
        "q50",
        "q97_5",
    ]
