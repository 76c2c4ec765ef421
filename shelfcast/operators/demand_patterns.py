"""Demand driver analysis: weekday seasonality, promotions, holidays, oil price, store traffic and autocorrelation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline_outer,
    lit,
    regr_count,
    struct,
    trunc,
    when,
)

from shelfcast.functions.dates import explode_days_of_week
from shelfcast.functions.lag_inputs import LAGS
from shelfcast.functions.metrics import correlation
from shelfcast.operators.enrich import (
    OIL_PRICE,
    join_calendar,
    filter_observed_events,
    get_oil_prices_by_date,
    with_store_attributes,
)
from shelfcast.operators.group_totals import aggregate_cells
from shelfcast.operators.lags import with_lag_features
from shelfcast.panel import SERIES_KEYS

# Inclusive lower bound on the number of promoted items for each band above band 0.
PROMOTION_BANDS = (1, 2, 5, 10)


def weekday_index(history: DataFrame) -> DataFrame:
    """Return seven rows per family with its mean sales on each weekday and their ratio to its overall mean."""
    family_stats = (
        aggregate_cells(history, [("family", "dayofweek")])
        .groupBy("family")
        .agg(
            expr("try_divide(sum(sales_total), sum(sales_count)) AS family_mean"),
            expr(
                "map_from_entries(collect_list((dayofweek, (sales_count, sales_total)))) AS week"
            ),
        )
    )
    weekday_stats = family_stats.select("*", explode_days_of_week()).selectExpr(
        "family",
        "family_mean",
        "dayofweek",
        "zeroifnull(week[dayofweek].sales_count) AS sales_count",
        "try_divide(week[dayofweek].sales_total, week[dayofweek].sales_count) AS mean_sales",
    )
    seasonal_index = expr("IF(family_mean > 0, mean_sales / family_mean, NULL)")
    return weekday_stats.withColumn("weekday_index", seasonal_index).drop("family_mean")


def compute_promotion_lift(
    history: DataFrame, bands: Sequence[int] = PROMOTION_BANDS
) -> DataFrame:
    """Compute mean sales and their ``lift`` over non-promotion days, per family and promotion band.

    Each row is compared with its own series' baseline, so large stores that promote more don't inflate the lift.
    """
    band_cases = (
        when(col("onpromotion") >= band, band) for band in sorted(bands, reverse=True)
    )
    banded_df = history.dropna(subset="sales").withColumn(
        "band", coalesce(*band_cases, lit(0))
    )
    # The window runs after aggregation, so each partition has only one row per band.
    baseline = expr("max(IF(band = 0, sales_total / sales_count, NULL))").over(
        Window.partitionBy(*SERIES_KEYS)
    )
    expected_sql = "sum(base * sales_count)"
    return (
        aggregate_cells(banded_df, [(*SERIES_KEYS, "band")])
        .withColumn("base", baseline)
        .groupBy("family", "band")
        .agg(
            expr("sum(sales_count) AS sales_count"),
            expr("sum(sales_total) / sum(sales_count) AS mean_sales"),
            expr(
                f"IF({expected_sql} > 0, sum(IF(base IS NULL, 0, sales_total)) / {expected_sql}, NULL) AS lift"
            ),
        )
    )


def mean_sales_by_day_type(
    history: DataFrame, stores: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute mean sales per family on a store's own holidays, other locations' holidays and ordinary days."""
    events = filter_observed_events(events)
    event_days = events.groupBy("date").agg(
        expr("bool_or(locale <=> 'national') AS national")
    )
    # Store and date are only needed on days whose events are all local. Null them elsewhere to aggregate them away.
    local_event_keys = {
        name: expr(f"IF(NOT national, {name}, NULL)") for name in ("store_nbr", "date")
    }
    sales_df = join_calendar(history.dropna(subset="sales"), event_days).withColumns(
        local_event_keys
    )
    totals_df = with_store_attributes(
        aggregate_cells(sales_df, [("family", "national", *local_event_keys)]), stores
    )
    for locale in ("state", "city"):
        local_events = events.filter(col("locale") == locale)
        holiday_flags = local_events.selectExpr(
            "date", f"locale_name AS {locale}", f"true AS in_{locale}"
        ).distinct()
        totals_df = totals_df.join(holiday_flags, ["date", locale], "left")

    day_type = expr(
        "CASE WHEN national OR in_state OR in_city THEN 'own_holiday' "
        "WHEN national IS NOT NULL THEN 'other_holiday' ELSE 'ordinary' END AS day_kind"
    )
    return totals_df.groupBy("family", day_type).agg(
        expr("sum(sales_count) AS sales_count"),
        expr("sum(sales_total) / sum(sales_count) AS mean_sales"),
    )


def compute_oil_correlation(history: DataFrame, oil: DataFrame) -> DataFrame:
    """Compute the correlation between each family's daily mean sales and the gap-filled oil price used by models."""
    # Skip averaging when all values are equal, so floating-point error doesn't add variance to constant sales.
    mean_sales = expr("IF(min(sales) = max(sales), min(sales), avg(sales)) AS level")
    daily_df = join_calendar(
        history.groupBy("family", "date").agg(mean_sales),
        get_oil_prices_by_date(history, oil),
    )
    return daily_df.groupBy("family").agg(
        regr_count("level", OIL_PRICE).alias("days"),
        correlation("level", OIL_PRICE).alias("correlation"),
    )


def units_per_transaction(history: DataFrame, traffic: DataFrame) -> DataFrame:
    """Compute units sold per transaction by store and month, over days that have both sales and transactions."""
    join_keys = ["store_nbr", "date"]
    daily_sales = (
        history.dropna(subset="sales")
        .groupBy(*join_keys)
        .agg(F.sum("sales").alias("sales"))
    )
    daily_transactions = (
        traffic.filter("transactions > 0")
        .groupBy(*join_keys)
        .agg(F.max("transactions").alias("receipts"))
    )
    return (
        daily_sales.join(daily_transactions, join_keys)
        .groupBy("store_nbr", trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("matched_days"),
            F.sum("sales").alias("total_sales"),
            F.sum("receipts").alias("total_transactions"),
        )
        .withColumn("units_per_transaction", expr("total_sales / total_transactions"))
    )


def compute_autocorrelation(history: DataFrame) -> DataFrame:
    """Compute the sales autocorrelation and the number of non-null pairs per series and lag."""
    lag_structs = [
        struct(
            lit(lag_rows).alias("lag_rows"),
            regr_count("sales", lag_col).alias("pairs"),
            correlation("sales", lag_col).alias("correlation"),
        )
        for lag_col, lag_rows in LAGS.items()
    ]
    series_stats = (
        with_lag_features(history)
        .groupBy(*SERIES_KEYS)
        .agg(array(*lag_structs).alias("lags"))
    )
    return series_stats.select(*SERIES_KEYS, inline_outer("lags"))
