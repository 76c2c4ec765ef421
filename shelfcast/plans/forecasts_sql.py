"""DuckDB SQL equivalents of the jobs in ``forecasts``."""

from shelfcast.plans.common_sql import (
    BASELINE_LEVELS,
    HISTORY,
    HOLDOUT_FORECAST,
    HOLDOUT_BOTH_FORECASTS,
    MEAN_MODELS,
    REQUEST_FORECAST,
    clip_at_zero_sql,
    hierarchy_means_sql,
    with_grouping_keys_sql,
    lag_input_columns_sql,
    mean_forecast_sql,
    recursive_forecast_sql,
    rmsle,
)
from shelfcast.plans.weights_sql import FAMILY_BLEND_WEIGHTS

HIERARCHICAL_FORECAST = (
    f"SELECT id, date, store_nbr, family, forecast AS sales FROM {REQUEST_FORECAST}"
)

HIERARCHY_MEANS_FIT = hierarchy_means_sql(HISTORY)

FORECAST_FROM_SAVED_MEANS = " UNION ALL ".join(
    f"SELECT '{model}' AS model, id, level, support, forecast AS sales "
    f"FROM {mean_forecast_sql(HISTORY, 'forecast_requests', levels)}"
    for model, levels in MEAN_MODELS.items()
)

FORECAST_ROLLUP = f"""
WITH placed AS (SELECT * FROM {REQUEST_FORECAST} LEFT JOIN stores USING (store_nbr))
SELECT 'city' AS level, date, state, city, NULL AS family, count(*) AS requests, sum(forecast) AS forecast_sales
FROM placed GROUP BY date, state, city
UNION ALL SELECT 'state_family', date, state, NULL, family, count(*), sum(forecast) FROM placed GROUP BY ALL
UNION ALL SELECT 'state', date, state, NULL, NULL, count(*), sum(forecast) FROM placed GROUP BY ALL
UNION ALL SELECT 'family', date, NULL, NULL, family, count(*), sum(forecast) FROM placed GROUP BY ALL
UNION ALL SELECT 'chain', date, NULL, NULL, NULL, count(*), sum(forecast) FROM placed GROUP BY ALL
"""

_PROMOTED_REQUESTS = "(SELECT * FROM forecast_requests WHERE onpromotion > 0)"
_UNPROMOTED_REQUESTS = (
    f"(SELECT * REPLACE (0 AS onpromotion) FROM {_PROMOTED_REQUESTS})"
)

PROMOTION_WHAT_IF = f"""
SELECT planned.store_nbr, planned.family, count(*) AS promoted_requests, sum(planned.forecast) AS planned_sales,
       sum(plain.forecast) AS unpromoted_sales, planned_sales / nullif(unpromoted_sales, 0) AS uplift
FROM {mean_forecast_sql(HISTORY, _PROMOTED_REQUESTS)} AS planned JOIN {mean_forecast_sql(HISTORY, _UNPROMOTED_REQUESTS)} AS plain USING (id)
GROUP BY 1, 2
"""

BEST_MODEL_PER_SERIES = f"""
WITH baseline_wins AS (
    SELECT store_nbr, family, 'baseline' AS model FROM {HOLDOUT_BOTH_FORECASTS}
    GROUP BY ALL HAVING {rmsle("forecast")} - {rmsle("baseline_forecast")} > 0.000001
), chosen AS (
    SELECT id, coalesce(model, 'hierarchical_mean') AS model
    FROM forecast_requests LEFT JOIN baseline_wins USING (store_nbr, family)
)
SELECT id, model, sales FROM chosen JOIN ({FORECAST_FROM_SAVED_MEANS}) USING (id, model)
"""

BLENDED_FORECAST = f"""
SELECT id, coalesce(weight, 1) AS weight,
       pow(1 + forecast, coalesce(weight, 1)) * pow(1 + baseline, 1 - coalesce(weight, 1)) - 1 AS sales
FROM {REQUEST_FORECAST} LEFT JOIN ({FAMILY_BLEND_WEIGHTS}) USING (family)
JOIN (SELECT id, forecast AS baseline FROM {mean_forecast_sql(HISTORY, "forecast_requests", BASELINE_LEVELS)}) USING (id)
"""

SMOOTHED_WEEKDAY_FORECAST = f"""
WITH weekdays AS (
    SELECT store_nbr, family, dayofweek, count(sales) AS n, sum(sales) AS total FROM {with_grouping_keys_sql(HISTORY)} GROUP BY ALL
)
SELECT id, coalesce(n, 0) AS support,
       {clip_at_zero_sql("(coalesce(total, 0) + 10 * mean) / (coalesce(n, 0) + 10)")} AS sales
FROM {mean_forecast_sql(HISTORY, "forecast_requests", BASELINE_LEVELS)} LEFT JOIN weekdays USING (store_nbr, family, dayofweek)
"""

_CAPPED_HISTORY = f"""(
    SELECT * REPLACE (IF(sales > cap, cap, sales) AS sales) FROM {HISTORY} LEFT JOIN caps USING (store_nbr, family)
)"""

OUTLIER_CAPPED_FORECAST = f"""
WITH caps AS (
    SELECT store_nbr, family, list(sales ORDER BY sales)[ceil(count(*) * 99 / 100)::BIGINT] AS cap
    FROM {HISTORY} WHERE sales IS NOT NULL GROUP BY ALL
)
SELECT id, cap, forecast AS sales
FROM {mean_forecast_sql(_CAPPED_HISTORY, "forecast_requests")} LEFT JOIN caps USING (store_nbr, family)
"""

FORECAST_INTERVALS = f"""
WITH ratios AS (
    SELECT family, (1 + greatest(sales, 0)) / (1 + forecast) AS ratio
    FROM {HOLDOUT_FORECAST} WHERE forecast IS NOT NULL
), spreads AS (
    SELECT family, list(ratio ORDER BY ratio)[ceil(count(*) / 10)::BIGINT] AS low,
           list(ratio ORDER BY ratio)[ceil(count(*) * 9 / 10)::BIGINT] AS high
    FROM ratios GROUP BY ROLLUP (family)
), bounded AS (
    SELECT id, forecast,
           (1 + forecast) * coalesce(low, (SELECT low FROM spreads WHERE family IS NULL)) - 1 AS lower_bound,
           (1 + forecast) * coalesce(high, (SELECT high FROM spreads WHERE family IS NULL)) - 1 AS upper_bound
    FROM {REQUEST_FORECAST} LEFT JOIN spreads USING (family)
)
SELECT id, forecast AS sales, {clip_at_zero_sql("lower_bound")} AS lower_sales, {clip_at_zero_sql("upper_bound")} AS upper_sales
FROM bounded
"""

FORECAST_START_STATE = f"""
WITH pasts AS (SELECT store_nbr, family, list(sales ORDER BY date, id) AS past FROM {HISTORY} GROUP BY ALL),
states AS (
    SELECT store_nbr, family, coalesce(past[greatest(len(past) - 13, 1):], []) AS recent_sales
    FROM (SELECT DISTINCT store_nbr, family FROM forecast_requests) LEFT JOIN pasts USING (store_nbr, family)
)
SELECT *, {lag_input_columns_sql("recent_sales")} FROM states
"""

RECURSIVE_FORECAST = f"SELECT * EXCLUDE (onpromotion) FROM {recursive_forecast_sql(HISTORY, 'forecast_requests')}"
