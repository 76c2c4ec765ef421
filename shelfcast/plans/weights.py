"""Jobs that fit small models with interpretable weights."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.effects import fit_sales_factors
from shelfcast.operators.error_analysis import fit_blend_weights
from shelfcast.operators.holdout import holdout_forecasts
from shelfcast.operators.log_linear import LogLinearScorer
from shelfcast.panel import HOLDOUT_START, TRAINING_START
from shelfcast.sources.dataset import Dataset
from shelfcast.sources.scratch import resolve_output_folder


def store_family_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose sales into family, store and weekday factors, which generalize to unseen combinations."""
    return fit_sales_factors(Dataset(spark, data_dir).history)


def linear_lag_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_start: date = TRAINING_START,
) -> DataFrame:
    """Fit the lag model's coefficients per family, and save them as a scorer for recursive forecasts."""
    scorer = LogLinearScorer.fit(Dataset(spark, data_dir).history, training_start)
    return scorer.save(
        resolve_output_folder(spark, output_dir) / "models/linear_lags"
    ).by_family


def family_blend_weights(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Fit each family's blend weight for the hierarchical mean versus the baseline, minimizing holdout error."""
    forecasts_df = holdout_forecasts(
        Dataset(spark, data_dir).history_to_split, start=holdout_start
    )
    return fit_blend_weights(forecasts_df, "hierarchical_mean", "baseline")
