"""Data quality checks for input problems that would silently distort lags and means."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    struct,
    zeroifnull,
)

from shelfcast.operators.joins import union_all
from shelfcast.operators.ordered import with_running_count, with_running_max
from shelfcast.panel import ROW_ORDER, SERIES_KEYS


def audit_series_integrity(history: DataFrame) -> DataFrame:
    """Count missing, duplicate and conflicting days, late-arriving rows, and null or negative sales per series.

    A row is late if a later date in its series was exported before it, that is, with a smaller id.
    """

    def has_conflict_sql(column: str) -> str:
        return f"NOT (min({column}) <=> max({column})) OR count({column}) NOT IN (0, count(*))"

    daily_stats = (
        with_running_max(history, SERIES_KEYS, ["id"], "reached", "date")
        .groupBy(*SERIES_KEYS, "date")
        .agg(
            count("*").alias("rows"),
            expr(
                f"{has_conflict_sql('sales')} OR {has_conflict_sql('onpromotion')} AS conflicting"
            ),
            expr("count_if(date < reached) AS late_rows"),
            expr("count(*) - count(sales) AS null_sales"),
            expr("count_if(sales < 0) AS negative_sales"),
        )
    )
    # Each series now has one row per date, so the window partition size is bounded by the date range.
    previous_date = lag("date").over(Window.partitionBy(*SERIES_KEYS).orderBy("date"))
    return (
        daily_stats.withColumn(
            "gap", zeroifnull(datediff("date", previous_date) - 1).cast("bigint")
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("rows").alias("row_count"),
            F.sum("gap").alias("missing_days"),
            F.max("gap").alias("longest_gap"),
            expr("count_if(rows > 1) AS repeated_days"),
            count_if("conflicting").alias("conflicting_days"),
            *(
                F.sum(name).alias(name)
                for name in ("late_rows", "null_sales", "negative_sales")
            ),
        )
    )


def find_zero_sales_streaks(history: DataFrame, min_rows: int = 7) -> DataFrame:
    """Return one row per streak of at least ``min_rows`` consecutive zero sales; ``ongoing`` if it ends its series.

    Uses gaps-and-islands: rows in the same streak share the same running count of non-zero (or null) rows.
    """
    with_streak_ids = with_running_count(
        history, SERIES_KEYS, ROW_ORDER, "breaks", where=expr("NOT (sales <=> 0)")
    )
    streaks = (
        with_streak_ids.filter("sales = 0")
        .groupBy(*SERIES_KEYS, "breaks")
        .agg(
            F.min(struct(*ROW_ORDER)).alias("first"),
            F.max("date").alias("last_date"),
            count("*").alias("zero_rows"),
            expr("bool_or(breaks = breaks_final) AS ongoing"),
        )
    )
    return streaks.filter(col("zero_rows") >= min_rows).selectExpr(
        "first.id AS first_id",
        *SERIES_KEYS,
        "first.date AS first_date",
        "last_date",
        "zero_rows",
        "ongoing",
    )


def audit_store_coverage(
    history: DataFrame, requests: DataFrame, stores: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Report, per store in any input, whether it is in ``stores`` and how its history, traffic and requests overlap.

    A cold-start request is one whose series has no sales to forecast from. The inputs are unioned and aggregated
    instead of joined, so every shuffle is preceded by a partial aggregation.
    """
    daily_coverage = (
        history.selectExpr("store_nbr", "date", "true AS sold", "false AS counted")
        .union(traffic.selectExpr("store_nbr", "date", "false", "true"))
        .groupBy("store_nbr", "date")
        .agg(bool_or("sold").alias("sold"), bool_or("counted").alias("counted"))
    )
    series_coverage = (
        history.selectExpr(*SERIES_KEYS, "sales IS NOT NULL AS warm", "0 AS asked")
        .union(requests.selectExpr(*SERIES_KEYS, "false", "1"))
        .groupBy(*SERIES_KEYS)
        .agg(bool_or("warm").alias("warm"), F.sum("asked").alias("asked"))
    )
    combined_df = union_all(
        [
            daily_coverage,
            series_coverage,
            stores.selectExpr("store_nbr", "true AS in_list"),
        ]
    )
    return combined_df.groupBy("store_nbr").agg(
        expr("count(in_list) > 0 AS listed"),
        count_if("sold").alias("history_days"),
        count_if("counted").alias("traffic_days"),
        expr("count_if(sold AND NOT counted) AS days_without_traffic"),
        expr("count_if(counted AND NOT sold) AS days_without_history"),
        expr("zeroifnull(sum(asked)) AS requests"),
        expr("zeroifnull(sum(asked) FILTER (WHERE NOT warm)) AS cold_requests"),
    )
