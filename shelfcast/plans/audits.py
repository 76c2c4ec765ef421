"""Data quality checks on the inputs, to run before relying on a forecast."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.audits import (
    audit_series_integrity,
    audit_store_coverage,
    find_zero_sales_streaks,
)
from shelfcast.sources.dataset import Dataset


def series_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues that distort row-based lags, per series: gaps, duplicates, late rows, null and negative sales."""
    return audit_series_integrity(Dataset(spark, data_dir).history)


def store_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each store's attributes, sales history, traffic counts and forecast requests are consistent."""
    dataset = Dataset(spark, data_dir)
    return audit_store_coverage(
        dataset.history,
        dataset.requests,
        dataset.stores,
        dataset.table("store_traffic"),
    )


def zero_sales_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of seven or more zero sales: stock-outs or inactive series, which bias the means downward."""
    return find_zero_sales_streaks(Dataset(spark, data_dir).history)
