"""DuckDB SQL equivalents of the jobs in ``forecast_jobs``."""

from shelfcast.plans.common_sql import (
    BASELINE_LEVELS,
    HISTORY,
    HOLDOUT_FORECAST,
    REQUEST_FORECAST,
    mean_forecast_sql,
    rmsle,
    updated_history_sql,
)
from shelfcast.plans.ingest_sql import UPLOAD_LINES

BASELINE_FORECAST_JOB = f"SELECT id, forecast AS sales FROM {mean_forecast_sql(HISTORY, 'forecast_requests', BASELINE_LEVELS)}"

EVALUATE_REFIT_JOB = f"""
WITH score AS (SELECT {rmsle()} AS cv_rmsle, count(*) AS scored_rows FROM {HOLDOUT_FORECAST})
SELECT id, forecast AS sales, (SELECT cv_rmsle FROM score) AS cv_rmsle,
       (SELECT scored_rows FROM score) AS scored_rows
FROM {REQUEST_FORECAST}
"""

_NEXT_REQUESTS = """(
    SELECT DATE '2017-09-29' + unnest(range(16))::INT AS date, store_nbr, family, NULL::INT AS onpromotion
    FROM (SELECT DISTINCT store_nbr, family FROM reported)
)"""

NEXT_HORIZON_JOB = f"""
WITH uploaded AS (
    SELECT id, date, store_nbr, family, sales, onpromotion FROM {UPLOAD_LINES} WHERE fate = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
), reported AS (
    FROM (FROM uploaded UNION ALL FROM {updated_history_sql()} ANTI JOIN uploaded USING (id))
    WHERE date < DATE '2017-09-29'
)
SELECT date, store_nbr, family, level, support, forecast AS sales FROM {mean_forecast_sql("reported", _NEXT_REQUESTS)}
"""
