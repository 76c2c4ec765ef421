"""Feature engineering jobs, from individual transformations to the full training set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from shelfcast.functions.dates import calendar_parts
from shelfcast.operators.categories import (
    CATEGORIES,
    CODE_COLUMNS,
    CategoryDictionary,
    encode_categories,
)
from shelfcast.operators.enrich import (
    OIL_PRICE,
    forward_backward_fill,
    get_holiday_dates,
    with_store_attributes,
)
from shelfcast.operators.features import FEATURES
from shelfcast.operators.lags import compute_prepared_lags, with_lag_features
from shelfcast.operators.target_encoding import (
    ENCODINGS,
    TargetEncodings,
    target_encode,
)
from shelfcast.panel import SERIES_KEYS, TRAINING_START
from shelfcast.plans.training_data import TrainingData, context_of
from shelfcast.sources.dataset import Dataset
from shelfcast.sources.scratch import resolve_output_folder


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year, month, day, weekday, ISO week and weekend flag for each history row."""
    return (
        Dataset(spark, data_dir)
        .history.select("id", "date")
        .withColumns(calendar_parts())
    )


def holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates of holiday events, excluding events transferred to another day."""
    return get_holiday_dates(Dataset(spark, data_dir).events)


def oil_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing oil prices, backfill leading gaps, and flag the imputed rows."""
    return forward_backward_fill(
        Dataset(spark, data_dir).oil.withColumn("was_missing", isnull(OIL_PRICE))
    )


def enrich_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the history with store attributes, the oil price, the holiday flag and calendar features."""
    data = Dataset(spark, data_dir)
    return context_of(data).enrich(data.history)


def request_time_features(
    spark: SparkSession, data_dir: str, dictionary: CategoryDictionary | None = None
) -> DataFrame:
    """Enrich the requests and label-encode their categorical columns.

    If no ``dictionary`` is given, the encoding is fitted on the requests and may not match a trained model's.
    """
    data = Dataset(spark, data_dir)
    encoded_df, _ = encode_categories(
        context_of(data).enrich(data.requests), dictionary
    )
    return encoded_df.drop("onpromotion", *CATEGORIES)


def category_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save label encodings for the cities, states, store types, clusters and families in the history."""
    dictionary = _fit_history_dictionary(Dataset(spark, data_dir))
    return dictionary.save(
        resolve_output_folder(spark, output_dir) / "models/category_codes"
    ).table


def category_encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the requests' categorical columns with the dictionary fitted on the history; unseen values map to -1."""
    data = Dataset(spark, data_dir)
    encoded_df, _ = encode_categories(
        with_store_attributes(data.requests, data.stores), _fit_history_dictionary(data)
    )
    return encoded_df.select("id", *CODE_COLUMNS)


def target_encoding_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the mean-sales target encodings on the history and save them for later runs."""
    encodings = TargetEncodings.fit(Dataset(spark, data_dir).history)
    return encodings.save(
        resolve_output_folder(spark, output_dir) / "models/target_encodings"
    ).means()


def target_encoding_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each request with the historical mean sales for its series, family, store and weekday."""
    data = Dataset(spark, data_dir)
    return target_encode(data.history, data.requests).select("id", *ENCODINGS)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-series sales lags of 1, 7 and 14 rows and the rolling mean of the previous seven rows to the history."""
    data = Dataset(spark, data_dir)
    lagged_df = (
        compute_prepared_lags(data.prepared_history)
        if data.prepared_history
        else with_lag_features(data.history)
    )
    return lagged_df.drop("onpromotion")


def training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_start: date = TRAINING_START,
) -> DataFrame:
    """Build the tree models' training set from the raw tables: the 24 features in order, followed by the label."""
    data = Dataset(spark, data_dir)
    training_df = TrainingData(
        data, resolve_output_folder(spark, output_dir), "boosted", training_start
    ).fitted_rows()
    return training_df.select("id", "date", *FEATURES, "label")


def _fit_history_dictionary(data: Dataset) -> CategoryDictionary:
    return CategoryDictionary.fit(
        with_store_attributes(data.history.select(*SERIES_KEYS).distinct(), data.stores)
    )
