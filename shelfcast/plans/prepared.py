"""Experiments that reuse a materialized sales history table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.functions.lag_inputs import LAG_FEATURES
from shelfcast.operators.joins import union_all
from shelfcast.operators.lags import compute_prepared_lags
from shelfcast.operators.mean_models import HIERARCHY_LEVELS, with_mean_forecasts
from shelfcast.operators.ordered import get_group_limit
from shelfcast.panel import HOLDOUT_START, SALES_COLUMNS
from shelfcast.sources.commits import is_built_from
from shelfcast.sources.dataset import Dataset
from shelfcast.sources.location import Location
from shelfcast.sources.prepared_history import PreparedHistory
from shelfcast.sources.scratch import resolve_output_folder

logger = logging.getLogger(__name__)


def prepared_history_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Materialize the history by month and series, then compute lag features and the holdout forecast from it.

    Later runs on the same input files reuse the table, regardless of their holdout date. Other jobs can read it by
    using the output folder as their input.
    """
    history = prepare_history(
        Dataset(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
    train_history, _ = history.split(holdout_start)
    train_df = compute_prepared_lags(history, before=holdout_start)
    valid_df = compute_prepared_lags(history).filter(col("date") >= holdout_start)
    splits = {
        "train": train_df,
        "valid": with_mean_forecasts(
            train_history, valid_df, {"holdout_forecast": HIERARCHY_LEVELS}
        ),
    }
    combined_df = union_all(
        df.withColumn("side", lit(split_name)) for split_name, df in splits.items()
    )
    return combined_df.select(*SALES_COLUMNS, "side", *LAG_FEATURES, "holdout_forecast")


def prepare_history(dataset: Dataset, output: Location) -> PreparedHistory:
    """Return the prepared history, writing it to ``output`` only if neither the input nor the output has it yet."""
    if dataset.prepared_history:
        return dataset.prepared_history
    root = output / "daily_sales"
    source_signature = dataset.signature("daily_sales")
    if not is_built_from(root, source_signature):
        history = PreparedHistory.write(
            dataset.history, root, get_group_limit(output.spark), source_signature
        )
        logger.info("loaded %s into %s", history.commit.counts(), root)
    return PreparedHistory.load(root)
