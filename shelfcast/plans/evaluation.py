"""Holdout evaluation of the models: overall scores and error breakdowns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfcast.operators.error_analysis import (
    compute_error_breakdown,
    rank_worst_series,
)
from shelfcast.operators.holdout import (
    ablate_hierarchy,
    backtest,
    compare_models,
    holdout_forecasts,
    score_models,
    split_holdout,
)
from shelfcast.operators.lag_holdout import (
    error_growth,
    forecast_both_ways,
    recursive_scores,
)
from shelfcast.operators.log_linear import FIXED_SCORER, LogLinearScorer
from shelfcast.operators.mean_models import (
    HIERARCHY_LEVELS,
    MEAN_MODELS,
    with_mean_forecasts,
)
from shelfcast.panel import HOLDOUT_START
from shelfcast.sources.dataset import Dataset
from shelfcast.sources.scratch import resolve_output_folder
from shelfcast.sources.stored_table import StoredTable


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Write the history as training and validation partitions, atomically replacing any previous split."""
    split_label = when(col("date") < holdout_start, "train").otherwise("valid")
    labeled_sales = (
        Dataset(spark, data_dir)
        .raw("daily_sales")
        .select(split_label.alias("side"), "*")
    )
    return StoredTable(
        resolve_output_folder(spark, output_dir) / "holdout_split",
        partition_by=["side"],
    ).replace(labeled_sales)


def holdout_comparison_job(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Score the baseline and the hierarchical mean on the same holdout."""
    return compare_models(
        Dataset(spark, data_dir).history_to_split, start=holdout_start
    )


def holdout_error_breakdown(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Report the hierarchical mean's holdout error and bias by family, store, date and promotion."""
    return compute_error_breakdown(
        _forecast_holdout(Dataset(spark, data_dir), holdout_start), "forecast"
    )


def worst_series_by_family(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """List the five stores per family that contribute most to the hierarchical mean's holdout error."""
    return rank_worst_series(
        _forecast_holdout(Dataset(spark, data_dir), holdout_start), "forecast"
    )


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Score both mean models on six consecutive 15-day holdouts, to check whether one is consistently better."""
    return backtest(Dataset(spark, data_dir).history_to_split, last_start=holdout_start)


def hierarchy_ablation(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Score variants of the hierarchical mean to measure the effect of promotions, holidays and log-scale means."""
    dataset = Dataset(spark, data_dir)
    return ablate_hierarchy(dataset.history_to_split, dataset.events, holdout_start)


def recursive_error_by_day(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Compare the lag formula's recursive and one-step-ahead forecast errors for each holdout date."""
    return error_growth(
        forecast_both_ways(
            Dataset(spark, data_dir).history, FIXED_SCORER, holdout_start
        )
    )


def lag_versus_mean_by_day(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Score both mean models and both recursive lag models per holdout date, to choose between the two approaches.

    Lag models are more accurate at first, but their errors accumulate with each recursive step; this shows
    whether, and on which day, the mean models outperform them. No model is fitted on the holdout.
    """
    history = Dataset(spark, data_dir).history
    train_df, _ = split_holdout(history, holdout_start)
    scorers = {
        "fixed_lags": FIXED_SCORER,
        "learned_lags": LogLinearScorer.fit(train_df).stored(),
    }
    mean_model_scores = score_models(
        holdout_forecasts(history, MEAN_MODELS, holdout_start),
        list(MEAN_MODELS),
        by=["date"],
    )
    return mean_model_scores.unionByName(
        recursive_scores(history, scorers, holdout_start)
    )


def _forecast_holdout(dataset: Dataset, holdout_start: date) -> DataFrame:
    train_df, holdout_df = dataset.split_history(holdout_start)
    return with_mean_forecasts(
        train_df, holdout_df.dropna(subset="sales"), {"forecast": HIERARCHY_LEVELS}
    )
