"""DuckDB reference queries for ``evaluation``."""

from shelfcast.plans.common_sql import (
    HISTORY_BEFORE_CUTOFF,
    HIERARCHY_LEVELS,
    HISTORY,
    HOLDOUT,
    HOLDOUT_FORECAST,
    HISTORY_FROM_CUTOFF,
    MEAN_MODELS,
    fixed_score_sql,
    logged,
    mean_forecast_sql,
    recursive_forecast_sql,
    rmsle,
)

_HOLDOUT_ERRORS = f"(SELECT *, {logged('forecast')} - {logged('sales')} AS miss FROM {HOLDOUT_FORECAST})"


def _backtest_fold_sql(offset_days: int, model: str) -> str:
    fold_start = f"(DATE '2017-08-01' - {offset_days})"
    history = f"(SELECT * FROM {HISTORY} WHERE date < {fold_start})"
    holdout = f"(SELECT * FROM {HISTORY} WHERE date BETWEEN {fold_start} AND {fold_start} + 14 AND sales IS NOT NULL)"
    return f"""
        SELECT {fold_start} AS fold_start, '{model}' AS model, count(*) AS scored_rows, {rmsle()} AS rmsle
        FROM {mean_forecast_sql(history, holdout, MEAN_MODELS[model])}
    """


def _ablation_variant_sql(
    name: str, levels: tuple[str, ...], mean_expr: str = "avg(sales)"
) -> str:
    history, holdout = (
        f"""(SELECT *, coalesce(onpromotion > 0, false) AS promoted,
                    date IN (SELECT date FROM holiday_events WHERE NOT transferred) AS holiday FROM {relation})"""
        for relation in (HISTORY_BEFORE_CUTOFF, HOLDOUT)
    )
    forecast_sql = mean_forecast_sql(history, holdout, levels, mean_expr)
    return f"SELECT '{name}' AS variant, count(*) AS scored_rows, {rmsle()} AS rmsle FROM {forecast_sql}"


HOLDOUT_SPLIT = (
    "SELECT IF(date < DATE '2017-08-01', 'train', 'valid') AS side, * FROM daily_sales"
)

HOLDOUT_COMPARISON_JOB = " UNION ALL ".join(f"""
    SELECT '{model}' AS model, (SELECT count(*) FROM {HISTORY_BEFORE_CUTOFF}) AS history_rows, count(*) AS scored_rows,
           (SELECT count(*) FROM {HISTORY_FROM_CUTOFF} WHERE sales IS NULL) AS skipped_rows, {rmsle()} AS rmsle
    FROM {mean_forecast_sql(HISTORY_BEFORE_CUTOFF, HOLDOUT, levels)}
    """ for model, levels in MEAN_MODELS.items())

HOLDOUT_ERROR_BREAKDOWN = f"""
WITH errors AS {_HOLDOUT_ERRORS}, members AS (
    SELECT 'all' AS dimension, 'all' AS member, miss FROM errors
    UNION ALL SELECT 'family', family, miss FROM errors
    UNION ALL SELECT 'store_nbr', store_nbr::VARCHAR, miss FROM errors
    UNION ALL SELECT 'date', date::VARCHAR, miss FROM errors
    UNION ALL SELECT 'promoted', IF(onpromotion > 0, '1', '0'), miss FROM errors
)
SELECT dimension, member, count(*) AS scored_rows, sqrt(avg(miss * miss)) AS rmsle, avg(miss) AS bias
FROM members GROUP BY ALL
"""

WORST_SERIES_BY_FAMILY = f"""
SELECT family,
       row_number() OVER (PARTITION BY family ORDER BY round(squared_error, 6) DESC, store_nbr)::INT AS error_rank,
       store_nbr, scored_rows, squared_error
FROM (
    SELECT family, store_nbr, count(*) AS scored_rows, sum(miss * miss) AS squared_error
    FROM {_HOLDOUT_ERRORS} WHERE miss IS NOT NULL GROUP BY ALL
)
QUALIFY error_rank <= 5
"""

ROLLING_ORIGIN_BACKTEST = " UNION ALL ".join(
    _backtest_fold_sql(days, model)
    for days in range(0, 90, 15)
    for model in MEAN_MODELS
)

HIERARCHY_ABLATION = " UNION ALL ".join(
    [
        _ablation_variant_sql("full", HIERARCHY_LEVELS),
        _ablation_variant_sql("no_promotion", HIERARCHY_LEVELS[1:]),
        _ablation_variant_sql(
            "promotion_flag",
            ("store_nbr, family, dayofweek, promoted", *HIERARCHY_LEVELS[1:]),
        ),
        _ablation_variant_sql(
            "with_holiday", (f"{HIERARCHY_LEVELS[0]}, holiday", *HIERARCHY_LEVELS[1:])
        ),
        _ablation_variant_sql(
            "log_means", HIERARCHY_LEVELS, f"exp(avg({logged('sales')})) - 1"
        ),
    ]
)

RECURSIVE_ERROR_BY_DAY = f"""
WITH pasts AS (
    SELECT days.*, list(greatest(coalesce(earlier.sales, 0), 0) ORDER BY earlier.date, earlier.id) AS past
    FROM (SELECT DISTINCT store_nbr, family, date FROM {HISTORY_FROM_CUTOFF}) AS days
    JOIN {HISTORY} AS earlier USING (store_nbr, family) WHERE earlier.date < days.date GROUP BY ALL
), one_step AS (
    SELECT store_nbr, family, date, {fixed_score_sql("past")} AS one_step_sales FROM pasts
)
SELECT date, count(sales) AS scored_rows, {rmsle("forecast_sales")} AS recursive_rmsle,
       {rmsle("coalesce(one_step_sales, 0)")} AS one_step_rmsle
FROM {recursive_forecast_sql(HISTORY_BEFORE_CUTOFF, HISTORY_FROM_CUTOFF)} LEFT JOIN one_step USING (store_nbr, family, date) GROUP BY date
"""
