"""What twenty queries should return on the made-up restaurant, worked out in plain loops.

Each function follows its query's stated rules and shares nothing with the library or its SQL. It
yields the rows, with the columns that its decorator names; those before the bar are the key.
"""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, pairwise, product
from statistics import fmean, median

from tests.support import brute_force
from tests.support.restaurant import LAST, MENUS_BY_ID, TABLES, UNITS_SOLD
from tests.support.tables import day

LEVELS = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98)
LEVEL_NAMES = "q02 q10 q25 q50 q75 q90 q98"
STEPS = range(1, 8)

ACTUAL_COUNTS = brute_force.daily_counts(UNITS_SOLD)
SERIES = brute_force.build_series(UNITS_SOLD)[1]

EXPECTED = {}


def register_expected(columns):
    def register(function):
        EXPECTED[function.__name__] = (
            *(part.split() for part in columns.split("|")),
            function,
        )
        return function

    return register


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def all_finite(*values):
    return all(value is not None and math.isfinite(value) for value in values)


def windows(history=30, horizon=7):
    """(menu, origin's day number, days seen, history, targets) of every full window."""
    for menu, (start, counts) in SERIES.items():
        for seen in range(history, len(counts) - horizon + 1):
            past = counts[seen - history : seen]
            targets = counts[seen : seen + horizon]
            yield menu, start + seen - 1, seen, past, targets


WEIGHTS = group_by_key(
    ((row["horizon_days"], row["step"]), row) for row in TABLES["model_weights"]
)


def week_forecast(history, origin, model=7):
    def value(row):
        lags = math.sumprod(row["lag_weights"], history)
        return row["intercept"] + row["trend_weight"] * (origin + row["step"]) + lags

    return [max(0, median(map(value, WEIGHTS[model, step]))) for step in STEPS]


FORECASTS = [
    row | {"lead": (row["forecast_date"] - row["origin_date"]).days}
    for row in {row["forecast_id"]: row for row in TABLES["forecast_rows"]}.values()
    if row["menu"] is not None
    and row["forecast_date"]
    and all_finite(row["predicted_quantity"])
]
FORECASTS_WITH_BANDS = [
    row
    for row in FORECASTS
    if all_finite(row["p10"], row["p90"]) and row["p10"] <= row["p90"]
]
FUTURE_FORECASTS = {
    (row["menu"], row["forecast_date"]): row["predicted_quantity"]
    for row in sorted(
        FORECASTS, key=lambda row: (row["origin_date"], row["forecast_id"])
    )
    if row["forecast_date"] > day(LAST)
}
VALID_RAW_PREDICTIONS = [
    row
    for row in {row["window_id"]: row for row in TABLES["raw_predictions"]}.values()
    if row["prediction"] and all_finite(*sum(row["prediction"], []))
]


def pair_with_actuals(forecasts):
    for row in forecasts:
        if day(0) <= row["forecast_date"] <= day(LAST):
            yield row, ACTUAL_COUNTS[row["menu"], row["forecast_date"]]


@register_expected("cutoff_date step | menus mae rmse coverage")
def rolling_origin_backtest():
    for cutoff, step in product((LAST - 7, LAST - 14, LAST - 21, LAST - 28), STEPS):
        cases = [
            (origin, sum(past), week[step - 1])
            for _, origin, _, past, week in windows()
        ]
        residuals = [
            30 * actual - total
            for origin, total, actual in cases
            if origin + 7 <= cutoff
        ]
        offsets = [brute_force.quantile(residuals, level) for level in (0.1, 0.5, 0.9)]
        tested = [
            (actual, *(max(0, total + offset) / 30 for offset in offsets))
            for origin, total, actual in cases
            if origin == cutoff
        ]
        errors = [abs(actual - middle) for actual, _, middle, _ in tested]
        inside = fmean(low <= actual <= high for actual, low, _, high in tested)
        rmse = math.sqrt(fmean(error**2 for error in errors))
        yield day(cutoff), step, len(tested), fmean(errors), rmse, inside


@register_expected("history_days | train_windows points mae is_best")
def choose_history_length():
    scores, cutoff = [], LAST - 28
    for size in (7, 14, 30, 60):
        known = [
            (sum(past), week)
            for _, at, _, past, week in windows(size)
            if at + 7 <= cutoff
        ]
        offsets = [
            brute_force.quantile(
                [size * week[at] - total for total, week in known], 0.5
            )
            for at in range(7)
        ]
        errors = [
            abs(max(0, sum(past) + offset) / size - actual)
            for _, origin, seen, past, targets in windows(size)
            if origin >= cutoff and seen >= 60
            for offset, actual in zip(offsets, targets)
        ]
        scores.append((size, len(known), len(errors), fmean(errors)))
    best = min(scores, key=lambda score: (score[3], score[0]))
    return [(*score, score == best) for score in scores]


@register_expected("menu forecast_date | round_no forecast")
def recursive_month_forecast():
    for menu, (_, counts) in SERIES.items():
        values = list(counts)
        for ahead in range(30) if len(counts) >= 30 else ():
            if ahead % 7 == 0:
                values += week_forecast(values[-30:], LAST + ahead)
            yield menu, day(LAST + ahead + 1), ahead // 7 + 1, values[
                len(counts) + ahead
            ]


@register_expected("menu origin_date | late_units known_total restated_total")
def restate_forecasts_for_late_sales():
    arrivals = group_by_key(
        ((sale["menu"], sale["sold_at"].date()), sale["received_at"].date())
        for sale in UNITS_SOLD
        if sale["sold_at"]
    )
    for menu, origin, _, full, _ in windows(horizon=0):
        days = range(origin - 29, origin + 1)
        known = [
            sum(came <= day(origin) for came in arrivals[menu, day(n)]) for n in days
        ]
        if known != full:
            totals = (sum(week_forecast(history, origin)) for history in (known, full))
            yield menu, day(origin), sum(full) - sum(known), *totals


@register_expected(f"menu | window_count {LEVEL_NAMES}")
def week_total_quantiles():
    by_menu = group_by_key(
        (menu, 30 * sum(week) - 7 * sum(past)) for menu, _, _, past, week in windows()
    )
    for menu, residuals in by_menu.items():
        recent = 7 * sum(SERIES[menu][1][-30:])
        totals = (
            max(0, recent + brute_force.quantile(residuals, q)) / 30 for q in LEVELS
        )
        yield menu, len(residuals), *totals


@register_expected("menu alpha | series_days forecast rmse")
def smoothed_level_forecast():
    for (menu, (_, counts)), alpha in product(SERIES.items(), (0.05, 0.1, 0.2, 0.5)):
        level, squares = counts[0], []
        for count in counts[1:]:
            squares.append((count - level) ** 2)
            level = alpha * count + (1 - alpha) * level
        yield menu, alpha, len(counts), level, (
            math.sqrt(fmean(squares)) if squares else None
        )


@register_expected("menu horizon_days | points mae is_best")
def compare_saved_models():
    errors = group_by_key(
        ((menu, model), abs(forecast - actual))
        for (menu, origin, _, past, targets), model in product(windows(), (7, 30, 365))
        for forecast, actual in zip(week_forecast(past, origin, model), targets)
    )
    for (menu, model), own in errors.items():
        best = min((7, 30, 365), key=lambda other: fmean(errors[menu, other]))
        yield menu, model, len(own), fmean(own), model == best


@register_expected("gap_policy step | points mae bias")
def compare_gap_policies():
    errors = defaultdict(list)
    for menu, origin, seen, past, targets in windows():
        carried = []
        for count in SERIES[menu][1][:seen]:
            carried.append(count or carried[-1])
        for policy, history in {"zero": past, "ffill": carried[-30:]}.items():
            for step, forecast, actual in zip(
                STEPS, week_forecast(history, origin), targets
            ):
                errors[policy, step].append(forecast - actual)
    return [
        (*key, len(own), fmean(map(abs, own)), fmean(own))
        for key, own in errors.items()
    ]


@register_expected("forecast_id | menu forecast_date lead_days margin new_low new_high")
def recalibrate_bands():
    scores = group_by_key(
        (row["lead"], max(row["p10"] - actual, actual - row["p90"]))
        for row, actual in pair_with_actuals(FORECASTS_WITH_BANDS)
    )
    for row in FORECASTS_WITH_BANDS:
        if row["forecast_date"] > day(LAST):
            margin = brute_force.quantile(scores[row["lead"]] or [0], 0.8)
            low = max(0, row["p10"] - margin)
            named = (
                row[name] for name in ("forecast_id", "menu", "forecast_date", "lead")
            )
            yield *named, margin, low, max(low, row["p90"] + margin)


@register_expected("lead_days | points below_band above_band coverage mean_width mae")
def band_coverage_by_lead():
    for lead, own in group_by_key(
        (row["lead"], (row, n)) for row, n in pair_with_actuals(FORECASTS_WITH_BANDS)
    ).items():
        below = sum(actual < row["p10"] for row, actual in own)
        above = sum(actual > row["p90"] for row, actual in own)
        width = fmean(row["p90"] - row["p10"] for row, _ in own)
        mae = fmean(abs(row["predicted_quantity"] - actual) for row, actual in own)
        yield lead, len(own), below, above, 1 - (below + above) / len(own), width, mae


@register_expected("menu | points model_mae naive_mae mae_ratio")
def skill_vs_seasonal_naive():
    errors = defaultdict(list)
    for row, actual in pair_with_actuals(FORECASTS):
        if 1 <= row["lead"] <= 7 and row["forecast_date"] >= day(7):
            naive = ACTUAL_COUNTS[row["menu"], row["forecast_date"] - timedelta(7)]
            guesses = row["predicted_quantity"], naive
            errors[row["menu"]].append([abs(guess - actual) for guess in guesses])
    for menu, own in errors.items():
        model, naive = map(fmean, zip(*own))
        yield menu, len(own), model, naive, model / naive if naive else None


@register_expected("step quantile_level | points pinball_loss share_covered")
def quantile_loss_by_level():
    errors = group_by_key(
        (
            (step, level),
            ACTUAL_COUNTS[MENUS_BY_ID[row["menu_id"]], day(number)] - forecast,
        )
        for row in VALID_RAW_PREDICTIONS
        for step, number, values in zip(
            STEPS, row["decoder_time_idx"], row["prediction"]
        )
        if row["menu_id"] in MENUS_BY_ID and 0 <= number <= LAST
        for level, forecast in zip(LEVELS, values)
    )
    for (step, level), own in errors.items():
        loss = fmean(max(level * error, (level - 1) * error) for error in own)
        yield step, level, len(own), loss, fmean(error <= 0 for error in own)


@register_expected(
    "report menu | days_covered is_complete total_quantity peak_date peak_quantity"
)
def horizon_demand_totals():
    first = min(when for _, when in FUTURE_FORECASTS)
    for report, days in {"week": 7, "month": 30, "year": 365}.items():
        inside = (
            (key, value)
            for key, value in FUTURE_FORECASTS.items()
            if (key[1] - first).days < days
        )
        for menu, own in group_by_key(
            (menu, (when, value)) for (menu, when), value in inside
        ).items():
            peak = max(sorted(own), key=lambda pair: pair[1])
            yield report, menu, len(own), len(own) == days, sum(
                value for _, value in own
            ), *peak


@register_expected("forecast_date place | menu predicted_quantity day_total")
def top_menus_per_day():
    by_day = group_by_key(
        (when, (-value, menu)) for (menu, when), value in FUTURE_FORECASTS.items()
    )
    for when, own in by_day.items():
        for place, (value, menu) in enumerate(sorted(own)[:10], 1):
            yield when, place, menu, -value, -sum(value for value, _ in own)


@register_expected(
    "menu weekday_name | history_days history_mean forecast_days forecast_mean"
)
def weekday_forecast_vs_history():
    ahead = group_by_key(
        ((menu, when.weekday()), value)
        for (menu, when), value in FUTURE_FORECASTS.items()
    )
    for (menu, (start, counts)), weekday in product(SERIES.items(), range(7)):
        sold = [
            count
            for n, count in enumerate(counts, start)
            if day(n).weekday() == weekday
        ]
        figures = [
            (len(own), fmean(own) if own else None)
            for own in (sold, ahead[menu, weekday])
        ]
        yield menu, day(weekday).strftime("%A"), *figures[0], *figures[1]


@register_expected(
    "menu | first_date last_date series_days selling_days longest_gap training_windows can_forecast"
)
def menu_forecast_readiness():
    for menu, (start, counts) in SERIES.items():
        selling = [day(number) for number, count in enumerate(counts, start) if count]
        gap = max(
            (len(list(run)) for count, run in groupby(counts) if count == 0), default=0
        )
        days = len(counts)
        yield menu, selling[0], selling[-1], days, len(selling), gap, max(
            0, days - 59
        ), days >= 30


@register_expected("menu | sale_count forecast_count")
def menu_frequencies():
    sold, issued = (
        Counter(r["menu"] for r in TABLES[t]) for t in ("units_sold", "forecast_rows")
    )
    return [(menu, sold[menu], issued[menu]) for menu in sold | issued]


@register_expected("calendar_date | time_idx weekday_name units menus is_future")
def sales_calendar():
    for number in range(LAST + 8):
        counts = [ACTUAL_COUNTS[menu, day(number)] for menu in SERIES]
        name = day(number).strftime("%A")
        yield day(number), number, name, sum(counts), sum(
            map(bool, counts)
        ), number > LAST


@register_expected(f"window_id step | was_crossed was_negative {LEVEL_NAMES}")
def repair_crossed_quantiles():
    for row in VALID_RAW_PREDICTIONS:
        for step, values in enumerate(row["prediction"], 1):
            crossed = any(lower > upper for lower, upper in pairwise(values))
            repaired = sorted(max(0, value) for value in values)
            yield row["window_id"], step, crossed, min(values) < 0, *repaired


@register_expected(
    "first_date | last_date max_time_idx menus menus_too_new units history_rows future_rows"
    " windows batches"
)
def scoring_input_overview():
    menus = len(SERIES)
    histories = len(list(windows(horizon=0)))
    too_new = sum(len(counts) < 30 for _, counts in SERIES.values())
    sizes = (
        ACTUAL_COUNTS.total(),
        len(ACTUAL_COUNTS),
        7 * menus,
        histories,
        math.ceil(histories / 64),
    )
    yield day(0), day(LAST), LAST + 7, menus, too_new, *sizes
