"""Tests for model computations, scoring and persistence."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from demandcast.errors import ModelMismatchError, NoTrainingWindowsError
from demandcast.models.base import WindowBatch
from demandcast.models.linear import LinearModel
from demandcast.models.scoring import (
    all_levels,
    forecast_next,
    forecast_overlapping,
    point_only,
    predict_quantiles,
)
from demandcast.models.store import model_from_weights
from demandcast.models.trailing_mean import (
    TrailingMeanModel,
    fit_empirical_quantiles,
    forecast_quantiles,
    residual_counts,
    residuals,
)
from demandcast.operators.series import DailySeries
from demandcast.settings import WEEK, SeriesSpec
from tests.support import restaurant
from tests.support.tables import day, rows, sales, table

TINY_SPEC = SeriesSpec(history=2, horizon=2, levels=(0.1, 0.5, 0.9))
SMALL_SPEC = SeriesSpec(history=5, horizon=3, levels=(0.1, 0.5, 0.9))


def make_random_windows(num_windows=20):
    rng = np.random.default_rng(0)
    counts = rng.poisson(3, (num_windows, SMALL_SPEC.window_days)).astype(float)
    return WindowBatch(
        *np.hsplit(counts, [SMALL_SPEC.history]), rng.integers(5, 90, num_windows)
    )


def test_trailing_mean_matches_hand_computed_values(spark):
    series = DailySeries.of(
        sales(spark, {"tea": [2, 0, 3, 1, 0], "녹차": [1, 1, 0, 0, 2]})
    )
    model = fit_empirical_quantiles(series, TINY_SPEC)
    assert (model.offsets.tolist(), model.window_count) == (
        [[-2, -1, 4], [-3, -2, 3]],
        4,
    )

    columns = ("menu", "forecast_date", *TINY_SPEC.level_names)
    expected = [
        ("tea", day(5), 0, 0, 2.5),
        ("tea", day(6), 0, 0, 2),
        ("녹차", day(5), 0, 0.5, 3),
        ("녹차", day(6), 0, 0, 2.5),
    ]
    assert rows(forecast_quantiles(series, model), *columns) == expected
    for equivalent_model in (model, LinearModel.like(model, with_root=True)):
        assert (
            rows(
                forecast_next(series, equivalent_model, all_levels(TINY_SPEC)), *columns
            )
            == expected
        )


def test_residual_counts_match_between_sql_and_array_implementations(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    series = DailySeries.of(table(spark, "units_sold", restaurant.UNITS_SOLD))
    sql_counts_df = residuals(series.frame, 30, 7).groupBy("step", "residual").count()
    assert rows(residual_counts(series, WEEK)) == rows(sql_counts_df)


def test_fit_raises_descriptive_error_without_training_windows(spark):
    series = DailySeries.of(sales(spark, {"tea": [1] * 40}))
    with pytest.raises(
        NoTrainingWindowsError, match="no series has 395 days.*the longest has 40"
    ):
        fit_empirical_quantiles(series, SeriesSpec(horizon=365))


def test_overlapping_windows_forecast_first_future_day_seven_times(spark):
    series = DailySeries.of(
        sales(spark, {f"menu {units}": [units] * 40 for units in range(1, 16)})
    )
    model = TrailingMeanModel(WEEK, np.zeros((7, 7), int), 0)
    forecasts_df = forecast_overlapping(series, model, point_only(WEEK))
    assert rows(forecasts_df.groupBy("time_idx").count()) == [
        (40 + day_offset, 15 * (7 - day_offset)) for day_offset in range(7)
    ]
    assert set(rows(forecasts_df, "menu", "forecast")) == {
        (f"menu {units}", units) for units in range(1, 16)
    }


def test_predicted_quantiles_are_clipped_at_zero_and_sorted():
    spec = replace(SMALL_SPEC, levels=WEEK.levels)
    windows = make_random_windows()
    model = LinearModel(spec, np.random.default_rng(2).normal(size=(7, 7, 3)))
    raw_predictions = model.predict(windows.history, windows.origin_idx)
    quantiles = predict_quantiles(model, windows.history, windows.origin_idx)
    assert np.array_equal(quantiles, np.sort(np.maximum(raw_predictions, 0), axis=0))


def measure_peak_memory_bytes(function, *args):
    tracemalloc.start()
    try:
        function(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    ("spec", "change", "complaint"),
    [
        (SeriesSpec(history=28), "*", "28 history days"),
        (SeriesSpec(horizon=14), "*", "each of 14 steps"),
        (SeriesSpec(levels=(0.1, 0.5, 0.9)), "*", "each of 7 steps"),
        (WEEK, "* EXCEPT (intercept), double('nan') AS intercept", "not finite"),
    ],
)
def test_rejects_mismatched_or_non_finite_weights(spark, spec, change, complaint):
    weights_df = table(spark, "model_weights", restaurant.TABLES["model_weights"])
    with pytest.raises(ModelMismatchError, match=complaint):
        model_from_weights(
            spark.sql(f"SELECT {change} FROM {{weights}}", weights=weights_df), spec
        )
