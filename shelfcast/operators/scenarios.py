"""Planning views of a forecast: rollups by location and product family, and promotion uplift estimates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, try_divide

from shelfcast.operators.enrich import with_store_attributes
from shelfcast.operators.mean_models import with_mean_forecast
from shelfcast.panel import SERIES_KEYS

# Maps each level to its grouping keys, in addition to date. City names are only unique within a state.
ROLLUP_LEVELS = {
    "chain": (),
    "family": ("family",),
    "state": ("state",),
    "state_family": ("state", "family"),
    "city": ("state", "city"),
}
_ROLLUP_KEYS = ("state", "city", "family")


def roll_up_forecast(forecast: DataFrame, stores: DataFrame) -> DataFrame:
    """Sum forecast ``sales`` by date at each of ``ROLLUP_LEVELS``. Unknown locations form their own group."""

    def build_level_predicate(level_keys: tuple[str, ...]) -> str:
        return " AND ".join(
            f"grouping({key}) = {int(key not in level_keys)}" for key in _ROLLUP_KEYS
        )

    when_clauses = " ".join(
        f"WHEN {build_level_predicate(level_keys)} THEN '{name}'"
        for name, level_keys in ROLLUP_LEVELS.items()
    )
    totals = (
        with_store_attributes(forecast, stores)
        .groupingSets(
            [["date", *level_keys] for level_keys in ROLLUP_LEVELS.values()],
            "date",
            *_ROLLUP_KEYS,
        )
        .agg(
            expr(f"CASE {when_clauses} END AS level"),
            count("*").alias("requests"),
            F.sum("sales").alias("forecast_sales"),
        )
    )
    return totals.select("level", "date", *_ROLLUP_KEYS, "requests", "forecast_sales")


def estimate_promotion_uplift(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare the hierarchical forecast of promoted requests with and without the promotion, per series."""
    scenario_requests = (
        requests.filter("onpromotion > 0")
        .withColumn("planned", expr("explode(array(true, false))"))
        .withColumn("onpromotion", expr("IF(planned, onpromotion, 0)"))
    )
    series_totals = (
        with_mean_forecast(history, scenario_requests)
        .groupBy(*SERIES_KEYS)
        .agg(
            count_if("planned").alias("promoted_requests"),
            expr("sum(sales) FILTER (WHERE planned) AS planned_sales"),
            expr("sum(sales) FILTER (WHERE NOT planned) AS unpromoted_sales"),
        )
    )
    return series_totals.withColumn(
        "uplift", try_divide("planned_sales", "unpromoted_sales")
    )
