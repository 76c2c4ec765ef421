"""DuckDB reference queries for the jobs in ``refresh``, each written as a full rebuild."""

from shelfcast.plans.common_sql import (
    HISTORY,
    UPDATES,
    hierarchy_means_sql,
    with_lag_features_sql,
    latest_updates_sql,
    recursive_forecast_sql,
    updated_history_sql,
)

_SAME_VALUES = " AND ".join(
    f"merged.{name} IS NOT DISTINCT FROM exported.{name}"
    for name in ("date", "store_nbr", "family", "sales", "onpromotion")
)

HISTORY_UPSERT = f"""
SELECT merged.*,
       CASE WHEN exported.id IS NULL THEN 'inserted' WHEN {_SAME_VALUES} THEN 'unchanged' ELSE 'updated' END AS change
FROM {updated_history_sql()} AS merged LEFT JOIN {HISTORY} AS exported ON merged.id = exported.id
"""

INCREMENTAL_MEANS_REFRESH = hierarchy_means_sql(updated_history_sql())

INCREMENTAL_LAG_REFRESH = f"""
WITH touched AS (
    SELECT store_nbr, family, min(date) AS since
    FROM (FROM {latest_updates_sql()} UNION ALL FROM daily_sales WHERE id IN (SELECT id FROM sales_updates)) GROUP BY ALL
)
SELECT * EXCLUDE (sales, onpromotion, since)
FROM {with_lag_features_sql(updated_history_sql())} JOIN touched USING (store_nbr, family) WHERE date >= since
"""

_REPORTED = f"(FROM {UPDATES} WHERE reported_at < TIMESTAMPTZ '2017-08-24 12:00:00+00')"
_KNOWN = f"(FROM {updated_history_sql(_REPORTED)} WHERE date < DATE '2017-08-24')"
_REMAINING = "(FROM forecast_requests WHERE date >= DATE '2017-08-24')"

ROLLING_REFORECAST = f"""
SELECT id, original.date, original.forecast_sales AS original_sales,
       coalesce(revised.forecast_sales, original.forecast_sales) AS forecast_sales
FROM {recursive_forecast_sql(HISTORY, "forecast_requests")} AS original
LEFT JOIN {recursive_forecast_sql(_KNOWN, _REMAINING)} AS revised USING (id)
"""
