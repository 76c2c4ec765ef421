"""DuckDB reference query for the job in ``prepared``."""

from shelfcast.plans.common_sql import (
    HISTORY_BEFORE_CUTOFF,
    HISTORY,
    HISTORY_FROM_CUTOFF,
    with_lag_features_sql,
    mean_forecast_sql,
)

PREPARED_HISTORY_JOB = f"""
SELECT id, date, store_nbr, family, sales, onpromotion, IF(date < DATE '2017-08-01', 'train', 'valid') AS side,
       sales_lag_1, sales_lag_7, sales_lag_14, sales_roll_mean_7, forecast AS holdout_forecast
FROM {with_lag_features_sql(HISTORY)} LEFT JOIN (SELECT id, forecast FROM {mean_forecast_sql(HISTORY_BEFORE_CUTOFF, HISTORY_FROM_CUTOFF)}) USING (id)
"""
