"""Forecasting jobs that use the mean models, their variants and the fixed-weight lag model."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from shelfcast.operators.error_analysis import (
    blend_forecasts,
    fit_blend_weights,
    select_model_per_series,
    with_prediction_intervals,
)
from shelfcast.operators.group_totals import Levels
from shelfcast.operators.holdout import HoldoutAndRefit
from shelfcast.operators.joins import lookup, union_all
from shelfcast.operators.lags import build_start_state
from shelfcast.operators.log_linear import FIXED_SCORER, LogLinearScorer
from shelfcast.operators.mean_models import (
    HIERARCHY_LEVELS,
    MEAN_MODELS,
    MeanModel,
    with_capped_forecast,
    with_mean_forecast,
    with_smoothed_forecast,
)
from shelfcast.operators.recursion import LagModel, forecast_demand
from shelfcast.operators.scenarios import estimate_promotion_uplift, roll_up_forecast
from shelfcast.panel import HOLDOUT_START, SERIES_KEYS, TRAINING_START
from shelfcast.session import run_concurrently
from shelfcast.sources.dataset import Dataset
from shelfcast.sources.scratch import materialize, resolve_output_folder
from shelfcast.sources.stored_table import StoredTable


def hierarchical_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every request with the six-level hierarchical mean model, without saving any output."""
    data = Dataset(spark, data_dir)
    return with_mean_forecast(data.history, data.requests).select(
        "id", "date", *SERIES_KEYS, "sales"
    )


def hierarchy_means_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the hierarchical mean model, save it for later runs, and return the means read from the saved model."""
    data = Dataset(spark, data_dir)
    model_path = resolve_output_folder(spark, output_dir) / "models/hierarchical_mean"
    return (
        MeanModel.fit(data.history)
        .save(model_path, source=data.signature("daily_sales"))
        .means()
    )


def forecast_from_saved_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Mapping[str, Levels] = MEAN_MODELS,
) -> DataFrame:
    """Save each mean model, score the requests with the saved models, and report the hierarchy level used per row."""
    data = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    fitted_models = MeanModel.fit_each(data.history, models)

    def save_and_predict(name: str) -> DataFrame:
        saved_model = fitted_models[name].save(
            output / f"models/{name}", source=data.signature("daily_sales")
        )
        predictions_df = saved_model.predict(data.requests)
        return predictions_df.select(
            lit(name).alias("model"), "id", "level", "support", "sales"
        )

    return union_all(run_concurrently(spark, save_and_predict, models))


def forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the hierarchical forecast to daily totals at chain, family, state and city level."""
    data = Dataset(spark, data_dir)
    return roll_up_forecast(
        with_mean_forecast(data.history, data.requests), data.stores
    )


def promotion_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate promotion uplift per series by forecasting its planned promotion days with and without promotions."""
    data = Dataset(spark, data_dir)
    return estimate_promotion_uplift(data.history, data.requests)


def best_model_per_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Forecast each series with the mean model that has the lower holdout error, and save the model selections."""
    data = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    default = "hierarchical_mean"
    challenger = "baseline"
    fitted_models = HoldoutAndRefit.fit(
        data.history_to_split, MEAN_MODELS, holdout_start
    )
    selections_df = select_model_per_series(
        fitted_models.holdout_forecasts(), default, challenger
    )
    saved_selections_df = StoredTable(output / "reports/model_choices").replace(
        selections_df
    )
    return lookup(
        fitted_models.forecasts(data.requests), saved_selections_df, SERIES_KEYS
    ).select(
        "id",
        coalesce("model", lit(default)).alias("model"),
        when(col("model") == challenger, col(challenger))
        .otherwise(col(default))
        .alias("sales"),
    )


def blended_forecast(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Forecast with a log-scale blend of both mean models, using per-family weights tuned on the holdout.

    ``weight`` is the weight of the hierarchical mean, and defaults to 1 for families with no holdout rows.
    """
    data = Dataset(spark, data_dir)
    fitted_models = HoldoutAndRefit.fit(
        data.history_to_split, MEAN_MODELS, holdout_start
    )
    weights_df = materialize(
        fit_blend_weights(fitted_models.holdout_forecasts(), *MEAN_MODELS)
    )
    return blend_forecasts(
        fitted_models.forecasts(data.requests), weights_df, *MEAN_MODELS
    ).select("id", "weight", "sales")


def smoothed_weekday_forecast(
    spark: SparkSession, data_dir: str, prior_weight: float = 10.0
) -> DataFrame:
    """Forecast with weekday means, shrunk toward the baseline when there are few observations."""
    data = Dataset(spark, data_dir)
    return with_smoothed_forecast(data.history, data.requests, prior_weight).select(
        "id", "support", "sales"
    )


def outlier_capped_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with the hierarchical mean, capping each series at its 99th percentile to limit bulk-order outliers."""
    data = Dataset(spark, data_dir)
    return with_capped_forecast(data.history, data.requests).select(
        "id", "cap", "sales"
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Add an 80% prediction interval to each hierarchical forecast, calibrated per family on the holdout."""
    data = Dataset(spark, data_dir)
    fitted_models = HoldoutAndRefit.fit(
        data.history_to_split, {"forecast": HIERARCHY_LEVELS}, holdout_start
    )
    intervals_df = with_prediction_intervals(
        fitted_models.forecasts(data.requests),
        fitted_models.holdout_forecasts(),
        "forecast",
    )
    return intervals_df.selectExpr(
        "id", "forecast AS sales", "lower_sales", "upper_sales"
    )


def forecast_start_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 14 sales values of each requested series and the lag features for its first forecast step."""
    data = Dataset(spark, data_dir)
    return build_start_state(data.history_to_split, data.requests)


def recursive_forecast(
    spark: SparkSession, data_dir: str, model: LagModel = FIXED_SCORER
) -> DataFrame:
    """Forecast the requests day by day, feeding each forecast into the next day's lags."""
    data = Dataset(spark, data_dir)
    return forecast_demand(data.history_to_split, data.requests, model).drop(
        "onpromotion"
    )


def learned_lag_forecast(
    spark: SparkSession, data_dir: str, training_start: date = TRAINING_START
) -> DataFrame:
    """Forecast the requests recursively with lag weights that are learned per family instead of fixed."""
    scorer = LogLinearScorer.fit(Dataset(spark, data_dir).history, training_start)
    return recursive_forecast(spark, data_dir, scorer.stored())
