"""Tests for fallback means and target encodings, using a history small enough to verify by hand."""

import math
from unittest import mock

import pytest

from shelfcast.operators.group_totals import GroupTotals
from shelfcast.operators.holdout import (
    compare_models,
    holdout_forecasts,
    score_by_id,
    split_holdout,
)
from shelfcast.operators.mean_models import (
    BASELINE_LEVELS,
    HIERARCHY_LEVELS,
    MEAN_MODELS,
    MeanModel,
    with_mean_forecast,
    with_mean_forecasts,
    with_smoothed_forecast,
)
from tests.comparison import assert_same_rows
from tests.tables import august, create_df, make_series_rows, stopped_before_publishing

HISTORY = [
    (1, august(7), 1, "A", 10.0, 0),
    (2, august(14), 1, "A", 20.0, 2),
    (3, august(8), 1, "A", 60.0, 0),
    (4, august(8), 1, "C", 22.0, 0),
    (5, august(7), 2, "A", 6.0, 0),
    (6, august(7), 2, "B", -16.0, 0),
    (7, august(7), 3, "A", None, 0),
]

# Each case is (request, baseline forecast, (hierarchical forecast, level, support)).
CASES = [
    ((1, august(21), 1, "A", 2), 30.0, (20.0, 1, 1)),
    (
        (2, august(21), 1, "A", 1),
        30.0,
        (15.0, 2, 2),
    ),  # onpromotion is a count, not a flag
    ((3, august(23), 1, "A", 0), 30.0, (30.0, 3, 3)),  # unseen weekday
    ((4, august(21), 9, "A", 0), 24.0, (12.0, 4, 3)),  # unseen store
    ((5, august(21), 1, "Z", 0), 28.0, (5.0, 5, 4)),  # unseen family
    (
        (6, august(23), 9, "Z", 0),
        17.0,
        (17.0, 6, 6),
    ),  # unseen weekday, store and family
    (
        (7, august(21), 2, "B", 0),
        0.0,
        (0.0, 1, 1),
    ),  # a negative mean is clipped to zero, with no fallback
    (
        (8, august(22), 2, "C", 0),
        22.0,
        (22.0, 4, 1),
    ),  # family takes precedence over store
    (
        (9, august(21), 3, "A", 0),
        24.0,
        (12.0, 4, 3),
    ),  # a series with only null sales falls back
]


@pytest.fixture
def history(spark):
    return create_df(spark, "daily_sales", HISTORY)


@pytest.fixture
def requests(spark):
    return create_df(spark, "forecast_requests", [request for request, _, _ in CASES])


def test_every_fallback_level_of_both_models(history, requests):
    forecasts_df = with_mean_forecasts(history, requests, MEAN_MODELS)
    assert_same_rows(
        forecasts_df,
        [(*request, hierarchy[0], baseline) for request, baseline, hierarchy in CASES],
    )


def test_saved_model_predicts_without_history(history, requests, folder):
    MeanModel.fit(history).save(folder)
    predictions_df = (
        MeanModel.load(folder)
        .predict(requests)
        .select("id", "sales", "level", "support")
    )
    assert_same_rows(
        predictions_df, [(request[0], *hierarchy) for request, _, hierarchy in CASES]
    )


def test_interrupted_refit_preserves_previous_model(history, folder):
    MeanModel.fit(history, BASELINE_LEVELS).save(folder)
    with stopped_before_publishing(folder.path):
        MeanModel.fit(history, HIERARCHY_LEVELS).save(folder)
    assert MeanModel.load(folder).levels == BASELINE_LEVELS


def test_null_promotion_join_key_never_matches(spark):
    history_df = create_df(
        spark,
        "daily_sales",
        [(1, august(7), 1, "A", 10.0, None), (2, august(14), 1, "A", 20.0, 0)],
    )
    requests_df = create_df(spark, "forecast_requests", [(3, august(21), 1, "A", None)])
    assert with_mean_forecast(history_df, requests_df).first().sales == 15.0


@pytest.mark.parametrize(
    ("levels", "expected"), [([("region",), ()], [2.0, 5.0]), ([()], [5.0, 5.0])]
)
def test_levels_support_arbitrary_columns(spark, folder, levels, expected):
    history_df = create_df(
        spark,
        "region string, sales double",
        [("north", 1.0), ("north", 3.0), ("south", 11.0)],
    )
    requests_df = create_df(spark, "region string", [("north",), ("east",)])
    saved_model = MeanModel.fit(history_df, levels).save(folder)
    for forecast_df in (
        with_mean_forecast(history_df, requests_df, levels),
        saved_model.predict(requests_df),
    ):
        assert_same_rows(
            forecast_df.select("region", "sales"),
            zip(["north", "east"], expected, strict=True),
        )


def test_fit_rejects_duplicate_levels(history):
    with pytest.raises(ValueError, match="listed twice"):
        MeanModel.fit(history, [("store_nbr", "family"), ("family", "store_nbr")])


def test_smoothing_weights_baseline_as_pseudo_observations(history, requests):
    smoothed_df = with_smoothed_forecast(
        history, requests.filter("id IN (1, 3)"), prior_weight=4
    )
    assert_same_rows(
        smoothed_df.select("id", "support", "sales"),
        [(1, 2, (30 + 4 * 30) / 6), (3, 0, 30.0)],
    )


def test_holdout_includes_start_date_without_leakage(history):
    train_df, holdout_df = split_holdout(history, august(14))
    assert (train_df.count(), holdout_df.count()) == (6, 1)
    forecasts_df = holdout_forecasts(history, start=august(14))
    assert_same_rows(
        forecasts_df.select("sales", "hierarchical_mean", "baseline"),
        [(20.0, 10.0, 35.0)],
    )


def test_scoring_matches_rows_by_id_not_position(spark):
    forecast_df = create_df(spark, "submission_template", [(1, -5.0), (2, 0.0)])
    actuals_df = create_df(spark, "submission_template", [(2, math.e - 1), (1, 0.0)])
    assert score_by_id(forecast_df, actuals_df) == pytest.approx(math.sqrt(0.5))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(2, 1.0)], [(1, 1.0), (1, 1.0)]])
def test_scoring_rejects_missing_null_unknown_and_duplicate_forecasts(spark, rows):
    with pytest.raises(ValueError, match="exactly one forecast"):
        score_by_id(
            create_df(spark, "submission_template", rows),
            create_df(spark, "submission_template", [(1, 1.0)]),
        )


def test_model_comparison_fails_when_lookup_duplicates_holdout_row(spark):
    history_df = create_df(
        spark, "daily_sales", make_series_rows([1.0, 2.0], first_day=0)
    )
    original_apply = GroupTotals.apply
    with mock.patch.object(
        GroupTotals,
        "apply",
        lambda self, rows, columns: original_apply(self, rows.union(rows), columns),
    ):
        scores_df = compare_models(history_df)
    with pytest.raises(Exception, match="not paired one to one"):
        scores_df.collect()
