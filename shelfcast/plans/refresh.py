"""Incremental jobs that apply ``sales_updates`` to tables persisted by earlier runs.

Each job creates its table on the first run and rebuilds it when the source export's files change.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.lag_inputs import LAG_FEATURES
from shelfcast.operators.incremental import (
    StoredForecast,
    StoredHistory,
    StoredLags,
    refresh_saved_means,
)
from shelfcast.operators.log_linear import FIXED_SCORER
from shelfcast.panel import SERIES_KEYS
from shelfcast.sources.dataset import Dataset
from shelfcast.sources.scratch import resolve_output_folder

# Midpoint of the default forecast horizon.
REFORECAST_TIME = datetime(2017, 8, 24, 12, tzinfo=UTC)


def history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert actuals, late-arriving data and corrections into the stored history, and label each row's change type."""
    dataset = Dataset(spark, data_dir)
    history = StoredHistory(
        resolve_output_folder(spark, output_dir) / "history",
        dataset.history,
        dataset.signature("daily_sales"),
    )
    history.merge(dataset.updates)
    return history.read()


def incremental_means_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the saved hierarchical mean model using only the changed rows, and return its means."""
    dataset = Dataset(spark, data_dir)
    root = resolve_output_folder(spark, output_dir) / "models/hierarchical_mean"
    return refresh_saved_means(
        root, dataset.history, dataset.updates, dataset.signature("daily_sales")
    ).means()


def incremental_lag_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the stored lag features that the updates can affect, and return the rewritten rows."""
    dataset = Dataset(spark, data_dir)
    lags = StoredLags(
        resolve_output_folder(spark, output_dir) / "lag_features",
        dataset.history,
        dataset.signature("daily_sales"),
    )
    rewritten_df = lags.refresh(dataset.updates, tag=dataset.signature("sales_updates"))
    return rewritten_df.select("id", "date", *SERIES_KEYS, *LAG_FEATURES)


def rolling_reforecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = REFORECAST_TIME,
) -> DataFrame:
    """Revise the remaining horizon of the stored forecast using the data reported as of ``run_time``."""
    dataset = Dataset(spark, data_dir)
    root = resolve_output_folder(spark, output_dir) / "rolling_forecast"
    source_signature = dataset.signature("daily_sales", "forecast_requests")
    forecast = StoredForecast(
        root, dataset.history, dataset.requests, FIXED_SCORER, source_signature
    )
    forecast.revise(dataset.updates, run_time)
    return forecast.table.read()
