"""Tests for recursive forecasting with formulas and arbitrary models, against a plain Python reference."""

import math
from collections import defaultdict

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, explode, expr, lit, log1p

from shelfcast.functions.lag_inputs import LAG_FEATURES
from shelfcast.operators import recursion
from shelfcast.operators.holdout import split_holdout
from shelfcast.operators.lags import with_lag_features
from shelfcast.operators.log_linear import (
    DEFAULT_WEIGHTS,
    FIXED_SCORER,
    WEIGHT_COLUMNS,
    LogLinearScorer,
)
from shelfcast.operators.recursion import clean_demand, forecast_recursively
from shelfcast.plans.common_sql import HOLDOUT_BOTH_FORECASTS
from shelfcast.plans.evaluation import lag_versus_mean_by_day
from shelfcast.plans.forecasts import learned_lag_forecast, recursive_forecast
from shelfcast.plans.weights import linear_lag_model
from shelfcast.sources.dataset import Dataset
from tests.brute_force import rmsle, reference_recursive_forecast
from tests.comparison import assert_same_rows, run_sql
from tests.tables import august, create_df, make_series_rows

RESULT_COLUMNS = ("id", *LAG_FEATURES, "forecast_sales")


class AddPromotionsModel:
    """Stub model that forecasts the previous value plus the number of promoted items."""

    def transform(self, df):
        return df.withColumn("prediction", expr("log1p(sales_lag_1 + onpromotion)"))


def test_model_can_use_request_columns_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(recursion, "STEPS_PER_PASS", 3)
    history_df = create_df(
        spark,
        "daily_sales",
        make_series_rows(range(1, 16)) + make_series_rows([5, 6, 7], store=2),
    )
    days_by_store = {1: [16, *[17] * 20, 19, 20], 2: [16, 16, 30], 3: [18, 19]}
    day_store_pairs = [
        (day, store) for store, days in days_by_store.items() for day in days
    ]
    request_rows = [
        (-n, august(day), store, "A", n % 5)
        for n, (day, store) in enumerate(day_store_pairs)
    ]
    requests_df = create_df(spark, "forecast_requests", request_rows)

    expected = reference_recursive_forecast(
        history_df.collect(),
        requests_df.collect(),
        lambda row, inputs: inputs[0] + row.onpromotion,
    )
    assert_same_rows(
        forecast_recursively(history_df, requests_df, AddPromotionsModel()).select(
            *RESULT_COLUMNS
        ),
        expected,
    )


def test_scenarios_are_isolated_and_ignore_future_actuals(spark):
    history_df = create_df(spark, "daily_sales", make_series_rows([10]))
    future_df = create_df(
        spark, "daily_sales", make_series_rows([500, 500], first_day=2)
    )
    scenarios_df = future_df.withColumn("plan", explode(lit([1, 3]))).withColumn(
        "onpromotion", col("plan")
    )
    result_df = forecast_recursively(
        history_df, scenarios_df, AddPromotionsModel(), scenario=["plan"]
    )
    assert_same_rows(
        result_df.select("plan", "forecast_sales"),
        [(1, 11.0), (1, 12.0), (3, 13.0), (3, 16.0)],
    )


def test_shuffle_count_does_not_grow_with_horizon_or_requests_per_day(spark):
    history_df = create_df(spark, "daily_sales", make_series_rows([1]))

    def count_spark_jobs(days: int, requests_per_day: int) -> int:
        request_rows = [
            (n, august(2 + n % days), 1, "A", 1) for n in range(days * requests_per_day)
        ]
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"{days} days")
        assert len(
            forecast_recursively(
                history_df,
                create_df(spark, "forecast_requests", request_rows),
                AddPromotionsModel(),
            ).collect()
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{days} days"))

    # Each shuffle runs as a job. Spark reports jobs with a short delay, so a count may miss the last one.
    assert (
        count_spark_jobs(days=10, requests_per_day=20)
        <= count_spark_jobs(days=2, requests_per_day=1) + 2
    )


def test_null_forecast_propagates_to_next_lag(spark):
    history_df = create_df(spark, "daily_sales", make_series_rows([5]))
    requests_df = create_df(
        spark,
        "forecast_requests",
        [(1, august(2), 1, "A", None), (2, august(3), 1, "A", 0)],
    )
    result_df = forecast_recursively(history_df, requests_df, AddPromotionsModel())
    assert_same_rows(
        result_df.select("id", "sales_lag_1", "forecast_sales"),
        [(1, 5.0, None), (2, None, None)],
    )


def test_empty_requests_return_no_forecasts(spark):
    history_df = create_df(spark, "daily_sales", make_series_rows([1]))
    requests_df = create_df(spark, "forecast_requests", [])
    assert (
        forecast_recursively(history_df, requests_df, AddPromotionsModel()).count() == 0
    )


def test_accepts_fitted_mllib_model_as_scorer(spark):
    history_df = create_df(
        spark, "daily_sales", make_series_rows([3, 9, 4, 8, 20, 30, 1] * 4)
    )
    train_df = (
        with_lag_features(history_df).dropna().withColumn("label", log1p("sales"))
    )
    stages = [
        SQLTransformer(
            statement="SELECT *, log1p(sales_lag_7) AS last_week FROM __THIS__"
        ),
        VectorAssembler(inputCols=["last_week"], outputCol="features"),
        LinearRegression(),
    ]
    requests_df = create_df(
        spark,
        "forecast_requests",
        [(day, august(day), 1, "A", 0) for day in (29, 30, 31)],
    )
    result_df = forecast_recursively(
        history_df, requests_df, Pipeline(stages=stages).fit(train_df)
    )
    assert_same_rows(
        result_df.select("id", "forecast_sales"), [(29, 3.0), (30, 9.0), (31, 4.0)]
    )


def build_reference_forecaster(scorer: LogLinearScorer):
    """Build a plain Python equivalent of the scorer. Families without learned weights use the defaults."""
    weight_rows = [] if scorer.by_family is None else scorer.by_family.collect()
    coefficients = {
        row.family: [row[name] for name in ("intercept", *WEIGHT_COLUMNS)]
        for row in weight_rows
    }

    def predict(request, inputs):
        intercept, *weights = coefficients.get(request.family, (0.0, *DEFAULT_WEIGHTS))
        terms = (
            weight * math.log1p(value)
            for weight, value in zip(weights, inputs, strict=True)
        )
        return max(math.expm1(intercept + sum(terms)), 0.0)

    return predict


def test_saved_and_in_memory_weights_produce_same_forecast(spark, awkward_dir, folder):
    linear_lag_model(spark, awkward_dir, folder.path)
    saved_scorer = LogLinearScorer.load(folder / "models/linear_lags")
    data = Dataset(spark, awkward_dir)
    expected = reference_recursive_forecast(
        clean_demand(data.history).collect(),
        data.requests.collect(),
        build_reference_forecaster(saved_scorer),
    )
    assert_same_rows(
        recursive_forecast(spark, awkward_dir, saved_scorer).select(*RESULT_COLUMNS),
        expected,
    )
    assert_same_rows(
        learned_lag_forecast(spark, awkward_dir).select(*RESULT_COLUMNS), expected
    )


def test_daily_scores_of_lag_and_mean_models(spark, awkward_dir):
    train_df, holdout_df = split_holdout(Dataset(spark, awkward_dir).history)
    holdout_by_id = {row.id: row for row in holdout_df.collect()}
    forecast_actual_pairs = defaultdict(list)
    for name, scorer in {
        "fixed_lags": FIXED_SCORER,
        "learned_lags": LogLinearScorer.fit(train_df),
    }.items():
        for row_id, *_, forecast in reference_recursive_forecast(
            clean_demand(train_df).collect(),
            holdout_by_id.values(),
            build_reference_forecaster(scorer),
        ):
            if holdout_by_id[row_id].sales is not None:
                forecast_actual_pairs[holdout_by_id[row_id].date, name].append(
                    (forecast, holdout_by_id[row_id].sales)
                )
    mean_forecasts = run_sql(
        f"SELECT date, sales, forecast, baseline_forecast FROM {HOLDOUT_BOTH_FORECASTS}",
        awkward_dir,
    )
    for day, sales, hierarchy, baseline in mean_forecasts.fetchall():
        forecast_actual_pairs[day, "hierarchical_mean"].append((hierarchy, sales))
        forecast_actual_pairs[day, "baseline"].append((baseline, sales))
    expected = [
        (*key, len(pairs), rmsle(pairs)) for key, pairs in forecast_actual_pairs.items()
    ]
    assert_same_rows(lag_versus_mean_by_day(spark, awkward_dir), expected)
