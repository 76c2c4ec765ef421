"""Test reports and forecasts on small datasets against hand-calculated results.

Most sales values are one less than a power of two, so log-scale errors are multiples of ln 2.
"""

import math
from datetime import date

import pytest

from shelfcast.plans import (
    audits,
    evaluation,
    experiments,
    exploration,
    forecasts,
    weights,
)
from shelfcast.sources.stored_table import StoredTable
from tests.comparison import assert_same_rows
from tests.tables import august, august_at, write_tables

LN2 = math.log(2)
STORES = [(1, "Alder", "North", "A", 1), (2, "Birch", "North", "A", 1)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that takes history and requests as (day of August, store, family, ...) and adds 0-based IDs."""

    def to_table_rows(rows):
        return [
            (row_id, august(day), *rest) for row_id, (day, *rest) in enumerate(rows)
        ]

    def run_job(job, history=(), requests=(), options=(), **tables):
        tables |= {
            "daily_sales": to_table_rows(history),
            "forecast_requests": to_table_rows(requests),
        }
        return job(spark, write_tables(tmp_path / "in", **tables), *options)

    return run_job


def series(sales_by_day: dict, store: int = 1, family: str = "A") -> list[tuple]:
    """Build sales rows with no promotions. Days divisible by seven are Mondays, and the holdout starts on day 1."""
    return [(day, store, family, sales, 0) for day, sales in sales_by_day.items()]


def test_forecast_rollup(run):
    history = series({0: 2}) + series({0: 5}, 2) + series({0: -4}, 3, "B")
    requests = [(7, 1, "A", 0), (7, 1, "A", 0), (7, 2, "A", 0), (7, 3, "B", 0)]
    assert_same_rows(
        run(forecasts.forecast_rollup, history, requests, stores=STORES).drop("date"),
        [
            ("chain", None, None, None, 4, 9.0),
            ("family", None, None, "A", 3, 9.0),
            ("family", None, None, "B", 1, 0.0),
            ("state", "North", None, None, 3, 9.0),
            ("state", None, None, None, 1, 0.0),
            ("state_family", "North", None, "A", 3, 9.0),
            ("state_family", None, None, "B", 1, 0.0),
            ("city", "North", "Alder", None, 2, 4.0),
            ("city", "North", "Birch", None, 1, 5.0),
            ("city", None, None, None, 1, 0.0),
        ],
    )


def test_promotion_what_if(run):
    history = [(0, 1, "A", 10, 0), (-7, 1, "A", 30, 2), (0, 2, "B", 0, 0)]
    # A promoted item count of 2 is in the history and predicts 30; 5 is not, so it falls back to the Monday mean of 20.
    requests = [
        (7, 1, "A", 2),
        (14, 1, "A", 5),
        (21, 1, "A", 0),
        (21, 1, "A", None),
        (7, 2, "B", 1),
        (7, 9, "A", 1),
    ]
    expected = [
        (1, "A", 2, 50.0, 20.0, 2.5),
        (2, "B", 1, 0.0, 0.0, None),
        (9, "A", 1, 20.0, 20.0, 1.0),
    ]
    assert_same_rows(run(forecasts.promotion_what_if, history, requests), expected)


def test_best_model_per_series_forecasts_and_persists_choices(run, folder):
    # For a Monday, the hierarchical model predicts 1 and the baseline predicts 3.
    history = (
        series({-7: 1, -6: 5, 7: 1})
        + series({-7: 1, -6: 5, 7: 3}, 2)
        + series({-7: 7, 7: 7}, 3)
    )
    result = run(
        forecasts.best_model_per_series,
        history,
        [(14, n, "A", 0) for n in (1, 2, 3, 4)],
        [folder.path],
    )
    hierarchy = "hierarchical_mean"
    assert_same_rows(
        result,
        [
            (0, hierarchy, 1.0),
            (1, "baseline", 3.0),
            (2, hierarchy, 7.0),
            (3, hierarchy, 20 / 6),
        ],
    )
    choices = [
        (1, "A", 0.0, LN2, hierarchy),
        (2, "A", LN2, 0.0, "baseline"),
        (3, "A", 0.0, 0.0, hierarchy),
    ]
    assert_same_rows(StoredTable(folder / "reports/model_choices").read(), choices)


def test_outlier_capped_forecast(run):
    history = [(0, 1, "A", sales, 0) for sales in [*range(1, 100), 10_000, None]]
    result = run(
        forecasts.outlier_capped_forecast, history, [(7, 1, "A", 0), (7, 2, "A", 0)]
    )
    assert_same_rows(result, [(0, 99.0, 50.49), (1, None, 50.49)])


def test_forecast_intervals(run):
    # Holdout actuals of 1, 3 and 5 against a forecast of 3 give ratios of 0.5, 1 and 1.5. Family B has no holdout rows.
    history = series({0: 3, 7: 1, 14: 3, 21: 5}) + series({0: 0.5}, family="B")
    result = run(
        forecasts.forecast_intervals, history, [(28, 1, "A", 0), (28, 1, "B", 0)]
    )
    assert_same_rows(result, [(0, 3.0, 1.0, 5.0), (1, 0.5, 0.0, 1.25)])


# Log scale, in units of ln 2: the hierarchical model predicts 1 and the baseline 3; actuals are 2 (family A) and 4 (B).
BLEND_HISTORY = series({-7: 1, -6: 13, 7: 3}) + series(
    {-7: 1, -6: 13, 7: 15}, family="B"
)


def test_family_blend_weights(run):
    result = run(weights.family_blend_weights, BLEND_HISTORY)
    assert_same_rows(
        result, [("A", 1, 0.5, 0.0), ("B", 1, 0.0, LN2)], tolerances=[0, 0, 1e-9, 1e-7]
    )


def test_blended_forecast(run):
    result = run(
        forecasts.blended_forecast,
        BLEND_HISTORY,
        [(14, 1, family, 0) for family in "ABC"],
    )
    assert_same_rows(
        result,
        [
            (0, 0.5, math.sqrt((1 + 2) * (1 + 17 / 3)) - 1),
            (1, 0.0, 29 / 3),
            (2, 1.0, 5.0),
        ],
    )


def test_holdout_error_breakdown(run):
    history = [*series({0: 3, 7: 1, 9: None}), *series({0: 1}, 2), (8, 2, "A", 7, 3)]
    overforecast = (1, LN2, LN2)
    underforecast = (1, 2 * LN2, -2 * LN2)
    overall = (2, math.sqrt(2.5) * LN2, -LN2 / 2)
    members = {
        "store_nbr": ("1", "2"),
        "date": ("2017-08-07", "2017-08-08"),
        "promoted": ("0", "1"),
    }
    expected = [
        (dim, member, *metrics)
        for dim, pair in members.items()
        for member, metrics in zip(pair, (overforecast, underforecast))
    ]
    expected += [("all", "all", *overall), ("family", "A", *overall)]
    assert_same_rows(run(evaluation.holdout_error_breakdown, history), expected)


def test_worst_series_by_family(run):
    exponents = {1: 1, 2: 3, 3: 3, 4: 2, 5: 0, 6: 4}
    history = [
        row
        for store, exponent in exponents.items()
        for row in series({0: 0, 7: 2**exponent - 1}, store)
    ]
    expected = [
        ("A", rank, store, 1, (exponents[store] * LN2) ** 2)
        for rank, store in enumerate((6, 2, 3, 4, 1), 1)
    ]
    assert_same_rows(run(evaluation.worst_series_by_family, history), expected)


def test_rolling_origin_backtest(run):
    # Day -14 (a Monday) starts a fold and day 15 (a Tuesday) ends one. Day 16 is outside all folds.
    history = series({-20: 1, -14: 5, 15: 7, 16: 1000})
    scores = {
        1: (1, 2 * LN2, LN2),
        -14: (1, math.log(3), math.log(3)),
        -29: (1, None, None),
    }
    expected = []
    for start in range(1, -75, -15):
        row_count, hierarchy_rmsle, baseline_rmsle = scores.get(start, (0, None, None))
        expected += [
            (august(start), "hierarchical_mean", row_count, hierarchy_rmsle),
            (august(start), "baseline", row_count, baseline_rmsle),
        ]
    assert_same_rows(run(evaluation.rolling_origin_backtest, history), expected)


def test_hierarchy_ablation(run):
    history = [
        (-21, 1, "A", 1, 2),
        (-14, 1, "A", 7, 2),
        (-7, 1, "A", 19, 5),
        (0, 1, "A", 33, 0),
        (7, 1, "A", 0, 2),
    ]
    events = [
        (august(day), "public", "national", None, None, day == -21)
        for day in (-21, -14, 7)
    ]
    predictions = {
        "full": 4,
        "no_promotion": 15,
        "promotion_flag": 9,
        "with_holiday": 7,
        "log_means": 3,
    }
    result = run(evaluation.hierarchy_ablation, history, holiday_events=events)
    assert_same_rows(
        result,
        [
            (variant, 1, math.log1p(forecast))
            for variant, forecast in predictions.items()
        ],
    )


def test_recursive_error_by_day(run):
    # The recursive forecast stays at 1. The one-step forecast uses the actual 7, giving three lags of 7 and a mean of 4.
    one_step_error = 0.8 * math.log(8) + 0.2 * math.log(5) - math.log(4)
    expected = [
        (august(1), 1, 2 * LN2, 2 * LN2),
        (august(2), 1, LN2, one_step_error),
        (august(3), 0, None, None),
    ]
    assert_same_rows(
        run(evaluation.recursive_error_by_day, series({0: 1, 1: 7, 2: 3, 3: None})),
        expected,
    )


def test_holdout_split_overwrites_previous_split(run, folder):
    for start in (1, 2):
        run(
            evaluation.holdout_split,
            series({0: 1, 1: 1, 2: 1}),
            options=[folder.path, august(start)],
        )
    stored_df = StoredTable(folder / "holdout_split").read()
    assert_same_rows(
        stored_df.select("id", "side"), [(0, "train"), (1, "train"), (2, "valid")]
    )


def test_family_weekday_index(run):
    result = run(
        exploration.family_weekday_index,
        series({0: 1, 7: 3, 5: 8, 6: None}) + series({0: -2}, family="B"),
    )
    stats = {
        ("A", 0): (2, 2.0, 0.5),
        ("A", 5): (1, 8.0, 2.0),
        ("B", 0): (1, -2.0, None),
    }
    assert_same_rows(
        result,
        [
            (f, day, *stats.get((f, day), (0, None, None)))
            for f in "AB"
            for day in range(7)
        ],
    )


def test_promotion_response(run):
    # Store 1 has a non-promoted baseline of 10. Store 2 has none, so it contributes to the means but not to the lift.
    sales = [(1, 8, 0), (1, 12, None), (1, 20, 2), (1, 30, 4), (2, 100, 3), (2, 70, 10)]
    result = run(
        exploration.promotion_response,
        [(0, store, "A", *rest) for store, *rest in sales],
    )
    assert_same_rows(
        result,
        [("A", 0, 2, 10.0, 1.0), ("A", 2, 3, 50.0, 2.5), ("A", 10, 1, 70.0, None)],
    )


def test_holiday_effect(run):
    holidays = [
        *[(1, "city", "Alder", False)] * 2,
        (2, "national", None, False),
        (3, "state", "North", True),
    ]
    events = [
        (august(day), "public", locale, name, None, transferred)
        for day, locale, name, transferred in holidays
    ]
    history = series({1: 10, 3: 1}) + series({1: 4}, 2) + series({1: 6, 2: 20}, 9)
    result = run(
        exploration.holiday_effect, history, stores=STORES, holiday_events=events
    )
    assert_same_rows(
        result,
        [
            ("A", "own_holiday", 2, 15.0),
            ("A", "other_holiday", 2, 5.0),
            ("A", "ordinary", 1, 1.0),
        ],
    )


def test_oil_sales_correlation(run):
    # The forward-filled prices are 10, 10 and 40, and family A's daily mean sales are 2, 4 and 6.
    history = (
        series({1: 1, 2: 4, 3: 6})
        + series({1: 3}, 2)
        + series({1: 5, 2: 9}, family="B")
    )
    result = run(
        exploration.oil_sales_correlation,
        history,
        oil_prices=[(august(1), 10), (august(3), 40)],
    )
    assert_same_rows(result, [("A", 3, math.sqrt(3) / 2), ("B", 2, None)])


def test_sales_per_transaction(run):
    history = series({0: 8, 1: 10, 2: 5, 3: 99, 4: None, 5: 99}) + series(
        {1: 15}, family="B"
    )
    traffic = [
        (august(day), 1, count)
        for day, count in ((0, 2), (1, 4), (1, 4), (2, 6), (3, 0), (4, 50))
    ]
    result = run(exploration.sales_per_transaction, history, store_traffic=traffic)
    assert_same_rows(
        result,
        [(1, date(2017, 7, 1), 1, 8.0, 2, 4.0), (1, august(1), 2, 30.0, 10, 3.0)],
    )


def test_lag_autocorrelation(run):
    alternating_sales = {2 * i: None if i == 5 else i % 2 for i in range(17)}
    expected = [(1, "A", 1, 14, -1.0), (1, "A", 7, 9, -1.0), (1, "A", 14, 3, 1.0)]
    assert_same_rows(
        run(exploration.lag_autocorrelation, series(alternating_sales)), expected
    )


def test_series_integrity_audit(run):
    rows = [(1, 5), (2, 5), (2, 5), (6, -1), (6, None), (8, 5), (1, 5), (12, 5)]
    result = run(
        audits.series_integrity_audit, [(day, 1, "A", sales, 0) for day, sales in rows]
    )
    assert_same_rows(result, [(1, "A", august(1), august(12), 8, 7, 3, 3, 1, 1, 1, 1)])


def test_store_coverage_audit(run):
    history = series({1: 5, 2: 5}) + series({2: None}, family="B")
    requests = [(9, 1, "A", 0), (9, 1, "B", 0), (9, 3, "A", 0)]
    traffic = [
        (august(day), store, None)
        for day, store in ((2, 1), (2, 1), (3, 1), (4, 1), (1, 4))
    ]
    assert_same_rows(
        run(
            audits.store_coverage_audit,
            history,
            requests,
            stores=STORES,
            store_traffic=traffic,
        ),
        [
            (1, True, 2, 3, 1, 2, 2, 1),
            (2, True, *[0] * 6),
            (3, False, 0, 0, 0, 0, 1, 1),
            (4, False, 0, 1, 0, 1, 0, 0),
        ],
    )


def test_zero_sales_streaks(run):
    sales = [*[0] * 7, None, *[0] * 6, -1, *[0] * 8]
    result = run(
        audits.zero_sales_streaks,
        series({2 * i: value for i, value in enumerate(sales)}),
    )
    expected = [
        (0, 1, "A", august(0), august(12), 7, False),
        (15, 1, "A", august(30), august(44), 8, True),
    ]
    assert_same_rows(result, expected)


def test_cv_lb_agreement(run):
    runs = [
        (2, "a", "m", 0.2, 0.5),
        (1, "c", "m", 0.2, None),
        (3, "b", "m", 0.4, 0.3),
        (1, "d", "M", None, 0.1),
    ]
    result = run(
        experiments.cv_lb_agreement,
        run_log=[(august_at(day), *rest, None, None) for day, *rest in runs],
    )
    assert_same_rows(
        result, [("m", 3, 2, 0.1, -1.0, "c", 0.2), ("M", 1, 0, None, None, None, None)]
    )


def test_submission_scoring(run):
    # The latest actual for id 1 is 3. The actual for id 2 was retracted, and id 3 has none.
    versions = [(1, 2, 1, 3), (2, 1, 1, 99), (3, 1, 2, 5), (4, 1, 2, None)]
    updates = [
        (n, august_at(day), row_id, august(1), 1, "A", sales, 0)
        for n, day, row_id, sales in versions
    ]
    submissions = [
        ("a", 1, 7),
        ("a", 1, -5),
        ("a", 1, math.inf),
        ("a", 2, 5),
        ("b", 3, 1),
    ]
    result = run(
        experiments.submission_scoring,
        sales_updates=updates,
        submitted_forecasts=submissions,
    )
    assert_same_rows(result, [("a", 2, 2, math.sqrt(2.5) * LN2), ("b", 0, 1, None)])


def test_history_preview(spark, tmp_path):
    rows = [
        (row_id, august(-row_id), 1, "A", None, None)
        for row_id in (9, -3, 4, 100, 0, 7, 8)
    ]
    preview_df = exploration.history_preview(
        spark, write_tables(tmp_path, daily_sales=rows)
    )
    assert preview_df.collect() == sorted(rows)[:5]
