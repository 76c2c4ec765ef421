"""Exploratory reports on the sales history, used to guide feature selection."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.demand_patterns import (
    compute_autocorrelation,
    compute_oil_correlation,
    compute_promotion_lift,
    mean_sales_by_day_type,
    units_per_transaction,
    weekday_index,
)
from shelfcast.operators.joins import union_all
from shelfcast.operators.profiles import (
    date_span,
    extent,
    monthly_summaries,
    period_estimates,
    profile_cells,
    promotion_profile,
    sales_quantiles,
    weekday_profile,
)
from shelfcast.session import run_concurrently
from shelfcast.sources.dataset import Dataset
from shelfcast.sources.scratch import materialize, resolve_output_folder
from shelfcast.sources.stored_table import StoredTable


def exploration_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save reports on dataset size, date range and mean sales by weekday and promotion, and return their union."""
    data = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    aggregates_df = materialize(profile_cells(data.history))
    table_stats = {
        "history": extent(
            aggregates_df,
            len(data.history.columns),
            stores="store_nbr",
            families="family",
        ),
        "requests": extent(data.requests.agg(*date_span()), len(data.requests.columns)),
    }
    reports = {
        "summary": union_all(
            stats_df.selectExpr(f"'{name}' AS section", "*")
            for name, stats_df in table_stats.items()
        ),
        "weekday_profile": weekday_profile(aggregates_df),
        "promotion_profile": promotion_profile(aggregates_df),
    }
    summary_df, weekday_df, promotion_df = run_concurrently(
        spark,
        lambda name: StoredTable(output / f"reports/{name}").replace(reports[name]),
        reports,
    )
    return union_all(
        [
            summary_df,
            weekday_df.selectExpr(
                "'weekday' AS section",
                "string(dayofweek) AS item",
                "mean_sales AS value",
            ),
            promotion_df.selectExpr(
                "'promotion' AS section",
                "string(promoted) AS item",
                "mean_sales AS value",
            ),
        ]
    )


def history_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five history rows, ordered by id."""
    return Dataset(spark, data_dir).raw("daily_sales").orderBy("id").limit(5)


def family_weekday_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each family's weekly seasonality: mean sales per weekday relative to its overall mean."""
    return weekday_index(Dataset(spark, data_dir).history)


def promotion_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each family's sales lift by number of items on promotion."""
    return compute_promotion_lift(Dataset(spark, data_dir).history)


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean sales on a store's own holidays, other regions' holidays and ordinary days.

    Used to check whether a single chain-wide holiday flag is sufficient.
    """
    data = Dataset(spark, data_dir)
    return mean_sales_by_day_type(data.history, data.stores, data.events)


def oil_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between daily sales and the oil price for each family."""
    data = Dataset(spark, data_dir)
    return compute_oil_correlation(data.history, data.oil)


def sales_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold per transaction for each store and month."""
    data = Dataset(spark, data_dir)
    return units_per_transaction(data.history, data.table("store_traffic"))


def lag_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales autocorrelation of each series, to identify where a lag model can help."""
    return compute_autocorrelation(Dataset(spark, data_dir).history)


def approx_panel_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save compact monthly summaries and use them to estimate store and series counts by month, year and overall."""
    summary_table = StoredTable(
        resolve_output_folder(spark, output_dir) / "reports/monthly_summaries"
    )
    return period_estimates(
        summary_table.replace(monthly_summaries(Dataset(spark, data_dir).history))
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each family's long-tailed sales distribution: zero sales, maximum and approximate quantiles."""
    return sales_quantiles(Dataset(spark, data_dir).history)
