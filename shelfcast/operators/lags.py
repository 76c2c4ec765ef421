"""Lag features. Offsets are row-based, not date-based: missing dates are not filled and duplicate dates count."""

import operator
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    date_sub,
    lag,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shelfcast.functions.lag_inputs import (
    LAGS,
    MAX_LOOKBACK,
    ROLLING_MEAN,
    ROLLING_ROWS,
    build_lag_features,
)
from shelfcast.operators.joins import lookup, union_all
from shelfcast.operators.ordered import get_last_n_rows, with_trailing_window
from shelfcast.panel import ROW_ORDER, SERIES_KEYS
from shelfcast.sources.prepared_history import (
    MONTH_COLUMN,
    PreparedHistory,
    split_by_date,
)
from shelfcast.sources.scratch import materialize

# Long enough to contain MAX_LOOKBACK rows even for a series with gaps from closures and outages.
_RECENT_DAYS = 2 * MAX_LOOKBACK

# Number of hash buckets. Caps the row count of the broadcast date bounds regardless of the number of series.
_SERIES_CELLS = 1 << 20


def with_lag_features(
    history: DataFrame,
    series: Sequence[str] = SERIES_KEYS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add lagged sales and rolling mean columns, which are null where there is insufficient history."""
    return with_trailing_window(
        history, series, ROW_ORDER, MAX_LOOKBACK, _build_lag_columns, sizes
    )


def compute_prepared_lags(
    history: PreparedHistory, before: date | None = None
) -> DataFrame:
    """Apply ``with_lag_features`` to a prepared history. Only oversized series are shuffled, to split them into slices.

    Lags depend only on earlier rows, so months after the ``before`` cutoff can be pruned.
    """
    return union_all(
        with_lag_features(
            part.split(before)[0] if before else part.read(), sizes=part.sizes
        )
        for part in history.parts()
    )


def get_recent_rows(history: DataFrame) -> DataFrame:
    """Return the last ``MAX_LOOKBACK`` rows of each series."""
    return get_last_n_rows(
        history.select(*SERIES_KEYS, *ROW_ORDER, "sales"),
        SERIES_KEYS,
        ROW_ORDER,
        MAX_LOOKBACK,
    )


def prune_history_for_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Prune ``history`` while preserving the result of ``get_recent_rows`` for every requested series.

    For most series, the last few weeks cover the lookback. Older rows are kept only for series with too
    few recent rows, which avoids sorting nearly all of a long history.
    """
    cutoff_date = requests.agg(date_sub(F.min("date"), _RECENT_DAYS)).first()[0]
    older_rows, recent_rows = (
        df.drop(MONTH_COLUMN) for df in split_by_date(history, cutoff_date)
    )
    row_indicators = requests.selectExpr(*SERIES_KEYS, "0 AS rows").union(
        recent_rows.selectExpr(*SERIES_KEYS, "1")
    )
    sparse_series = (
        row_indicators.groupBy(*SERIES_KEYS)
        .agg(F.sum("rows").alias("rows"))
        .filter(col("rows") < MAX_LOOKBACK)
    )
    return recent_rows.unionByName(
        lookup(
            older_rows,
            materialize(sparse_series.select(*SERIES_KEYS)),
            SERIES_KEYS,
            "left_semi",
        )
    )


def get_rows_since(history: DataFrame, start_dates: DataFrame) -> DataFrame:
    """Return rows on or after ``since`` for each series in ``start_dates``, plus at least the rows their lags need.

    As in ``prune_history_for_requests``, older rows are shuffled only for series with too few rows in the
    weeks before that date.
    """
    cutoff_date = date_sub("since", _RECENT_DAYS)
    is_before_start = col("date") < col("since")
    recent_rows = materialize(
        _join_history_in_range(history, start_dates, cutoff_date, None)
    )
    row_indicators = start_dates.withColumn("rows", lit(0)).union(
        recent_rows.filter(is_before_start).select(*start_dates.columns, lit(1))
    )
    sparse_series = (
        row_indicators.groupBy(*start_dates.columns)
        .agg(F.sum("rows").alias("rows"))
        .filter(col("rows") < MAX_LOOKBACK)
    )
    older_rows = _join_history_in_range(
        history, materialize(sparse_series.drop("rows")), None, cutoff_date
    )
    return recent_rows.unionByName(
        materialize(get_last_n_rows(older_rows, SERIES_KEYS, ROW_ORDER, MAX_LOOKBACK))
    )


def _join_history_in_range(
    history: DataFrame, series: DataFrame, start: Column | None, end: Column | None
) -> DataFrame:
    """Join ``series`` to history rows on or after ``start``, or before ``end`` if ``start`` is None.

    Broadcasts the widest date bound per hash bucket to filter out most non-matching rows before the shuffle.
    """
    bucket = pmod(xxhash64(*SERIES_KEYS), lit(_SERIES_CELLS))
    date_col = col("date")
    bound, agg_func, is_in_range = (
        (end, F.max, operator.lt) if start is None else (start, F.min, operator.ge)
    )
    bucket_bounds = broadcast(
        series.groupBy(bucket.alias("_cell")).agg(agg_func(bound).alias("_bound"))
    )
    candidate_rows = history.join(
        bucket_bounds,
        (bucket == col("_cell")) & is_in_range(date_col, col("_bound")),
        "left_semi",
    )
    return lookup(candidate_rows, series, SERIES_KEYS, "inner").filter(
        is_in_range(date_col, bound)
    )


def with_recent_sales(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add a ``recent_sales`` array of each series' last ``MAX_LOOKBACK`` sales values, oldest first.

    Expects only a few rows per series in ``df``. The array is empty for a series without history.
    """
    sorted_rows = sort_array(collect_list(struct(*ROW_ORDER, "sales")))
    recent_sales = (
        get_recent_rows(history)
        .groupBy(*SERIES_KEYS)
        .agg(sorted_rows["sales"].alias("recent_sales"))
    )
    return df.join(recent_sales, list(SERIES_KEYS), "left").withColumn(
        "recent_sales", coalesce("recent_sales", array())
    )


def build_start_state(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per requested series, with its recent sales and the lag features for its first forecast."""
    state = with_recent_sales(
        requests.select(*SERIES_KEYS).distinct(),
        prune_history_for_requests(requests, history),
    )
    return state.withColumns(build_lag_features(col("recent_sales")))


def _build_lag_columns(series: WindowSpec) -> dict[str, Column]:
    # Summing lags yields null if any lag is null, and is cheaper than a sliding window aggregate.
    oldest_lag, *remaining_lags = (
        lag("sales", offset).over(series) for offset in range(ROLLING_ROWS, 0, -1)
    )
    lags = {name: lag("sales", offset).over(series) for name, offset in LAGS.items()}
    return {**lags, ROLLING_MEAN: sum(remaining_lags, oldest_lag) / ROLLING_ROWS}
