"""Recursive multi-day forecasts, in which each day's forecast feeds the lag features of the next.

Series are independent, so the state of each is packed into one row and updated without a shuffle
between steps. The row holds three arrays:

* ``path``: the series' recent sales, followed by the forecasts made so far;
* ``queue``: its requests in order;
* ``known``: for each request, the number of ``path`` values that precede its date.

Requests for the same day share their lag features, and only the last ``MAX_LOOKBACK`` of them can affect later
lags. Only those are queued, so the row size is bounded by the horizon regardless of the requests per day.
Each day's lag features are then joined back to all of its requests.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shelfcast.functions.lag_inputs import (
    LAG_FEATURES,
    MAX_LOOKBACK,
    build_lag_features,
)
from shelfcast.functions.values import clip_at_zero, from_log_scale
from shelfcast.functions.windows import full_partition_frame
from shelfcast.operators.joins import lookup, union_all
from shelfcast.operators.lags import prune_history_for_requests, with_recent_sales
from shelfcast.operators.log_linear import LogLinearScorer
from shelfcast.operators.ordered import get_last_n_rows
from shelfcast.panel import ROW_ORDER, SERIES_KEYS
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import materialize

# Number of forecast days chained into one query plan before the result is materialized.
STEPS_PER_PASS = 16


class LagModel(Protocol):
    """A model that scores each row independently, such as a fitted MLlib ``PipelineModel``."""

    def transform(self, df: DataFrame, /) -> DataFrame:
        """Add ``prediction``, an estimate of ln(1 + sales), to requests that have the lag features."""


def clean_demand(history: DataFrame) -> DataFrame:
    """Replace null and negative sales (net returns) with zero, so that every lag input is valid."""
    return history.withColumn("sales", zeroifnull(clip_at_zero("sales")))


def forecast_demand(
    history: DataFrame, requests: DataFrame, model: LagModel
) -> DataFrame:
    """Prune a long, raw history, apply ``clean_demand`` and run ``forecast_recursively`` on the result."""
    return forecast_recursively(
        clean_demand(prune_history_for_requests(requests, history)), requests, model
    )


def forecast_recursively(
    history: DataFrame,
    requests: DataFrame,
    model: LagModel,
    scenario: Sequence[str] = (),
) -> DataFrame:
    """Add the lag features and ``forecast_sales`` to ``requests``, whose dates define the horizon.

    Requests that differ in the ``scenario`` columns start from the same history but are forecast
    independently. Any actual sales in ``requests`` are ignored.
    """
    keys = [*scenario, *SERIES_KEYS]
    requests = requests.drop(*LAG_FEATURES)
    if isinstance(model, LogLinearScorer):
        paths = _forecast_with_formula(
            _pack_series_state(history, requests.select(*keys, *ROW_ORDER), keys), model
        )
    else:
        paths = _forecast_with_model(
            _pack_series_state(history, requests.drop("sales"), keys), keys, model
        )
    return _score(requests, paths, keys, model)


def forecast_one_step(
    history: DataFrame, actuals: DataFrame, requests: DataFrame, model: LagModel
) -> DataFrame:
    """Like ``forecast_recursively``, but compute each day's lags from the ``actuals`` of the preceding days.

    ``actuals`` must follow ``history`` in time and have a row for every requested series and date.
    """
    state = _pack_series_state(
        history, actuals.select(*SERIES_KEYS, *ROW_ORDER, "sales"), SERIES_KEYS
    )
    paths = state.withColumn("path", concat("path", "queue.sales"))
    return _score(requests.drop(*LAG_FEATURES), paths, SERIES_KEYS, model)


def _pack_series_state(
    history: DataFrame, requests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    payload_columns = [
        name for name in requests.columns if name not in (*keys, *ROW_ORDER)
    ]
    # State rows are small but expensive to process. A fixed partition count stops AQE from coalescing by size.
    queues = (
        get_last_n_rows(requests, [*keys, "date"], ["id"], MAX_LOOKBACK)
        .repartition(get_shuffle_partitions(requests.sparkSession), *SERIES_KEYS)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct(*ROW_ORDER, *payload_columns))).alias(
                "queue"
            )
        )
    )
    known_counts_expr = "transform(days, day -> size(recent_sales) + int(array_position(days, day)) - 1)"
    initial_state = with_recent_sales(queues, history).withColumn(
        "days", col("queue.date")
    )
    return initial_state.selectExpr(
        *keys, "queue", f"{known_counts_expr} AS known", "recent_sales AS path"
    )


def _forecast_with_formula(state: DataFrame, scorer: LogLinearScorer) -> DataFrame:
    """Evaluate the scorer's formula inside ``F.aggregate``, so that one pass covers a horizon of any length."""

    def append_forecast(path: Column, known_count: Column) -> Column:
        features = list(build_lag_features(path, known_count).values())
        return array_append(path, from_log_scale(scorer.log_forecast(features)))

    return scorer.with_coefficients(state).withColumn(
        "path", aggregate("known", "path", append_forecast)
    )


def _forecast_with_model(
    state: DataFrame, keys: Sequence[str], model: LagModel
) -> DataFrame:
    """Score the next day of every series in each step, until all queued requests are processed.

    A model scores one request per row, so each state row is exploded into one copy (``lane``) per request of
    its busiest day. After each step, a window appends the forecasts of all lanes to every lane's path.
    """
    max_lane = expr(
        "array_max(transform(known, (before, index) -> known[0] + index - before))"
    )
    lanes = materialize(state.withColumn("lane", explode(sequence(lit(0), max_lane))))
    passthrough_columns = [name for name in lanes.columns if name != "path"]

    num_scored = expr("size(path) - known[0]")
    queue_index = num_scored + col("lane")
    is_finished = num_scored == size("queue")
    # An idle lane scores a placeholder request and discards the result, so the model never receives a null request.
    request = coalesce(get("queue", queue_index), get("queue", 0)).alias("request")
    features = [
        value.alias(name) for name, value in build_lag_features(col("path")).items()
    ]
    forecast = when(
        get("known", queue_index) == size("path"), array(from_log_scale("prediction"))
    )
    series_window = full_partition_frame(Window.partitionBy(*keys).orderBy("lane"))
    next_path = concat(
        "path", flatten(collect_list(forecast).over(series_window))
    ).alias("path")

    num_days = lanes.agg(F.max(size(array_distinct("known")))).first()[0] or 0
    results = []
    for first_step in range(0, num_days, STEPS_PER_PASS):
        results.append(lanes.filter(is_finished))
        lanes = lanes.filter(~is_finished).repartition(
            get_shuffle_partitions(lanes.sparkSession), *keys
        )
        for _ in range(min(STEPS_PER_PASS, num_days - first_step)):
            model_input = lanes.select("*", request).select(
                *passthrough_columns, "path", "request.*", *features
            )
            lanes = model.transform(model_input).select(*passthrough_columns, next_path)
        lanes = materialize(lanes)
    return union_all([*results, lanes]).filter("lane = 0")


def _score(
    requests: DataFrame, paths: DataFrame, keys: Sequence[str], model: LagModel
) -> DataFrame:
    daily_paths = paths.selectExpr(
        *keys, "path", "inline_outer(array_distinct(arrays_zip(queue.date, known)))"
    )
    features = daily_paths.withColumns(
        build_lag_features(col("path"), col("known"))
    ).drop("path", "known")
    scored = model.transform(lookup(requests, features, [*keys, "date"]))
    return scored.select(
        *requests.columns,
        *LAG_FEATURES,
        from_log_scale("prediction").alias("forecast_sales"),
    )
