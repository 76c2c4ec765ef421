"""DuckDB reference queries for ``audits``."""

from shelfcast.plans.common_sql import HISTORY, SERIES_WINDOW

SERIES_INTEGRITY_AUDIT = f"""
WITH marked AS (
    SELECT *, coalesce(greatest(date - lag(date) OVER ({SERIES_WINDOW}) - 1, 0), 0) AS gap,
           max(date) OVER (PARTITION BY store_nbr, family ORDER BY id) > date AS late,
           count(*) OVER same_day AS copies, count(DISTINCT [sales + 0, onpromotion]) OVER same_day AS variants
    FROM {HISTORY} WINDOW same_day AS (PARTITION BY store_nbr, family, date)
)
SELECT store_nbr, family, min(date) AS first_date, max(date) AS last_date, count(*) AS row_count,
       max(date) - min(date) + 1 - count(DISTINCT date) AS missing_days, max(gap) AS longest_gap,
       count(DISTINCT date) FILTER (copies > 1) AS repeated_days,
       count(DISTINCT date) FILTER (variants > 1) AS conflicting_days,
       count(*) FILTER (late) AS late_rows, count(*) FILTER (sales IS NULL) AS null_sales,
       count(*) FILTER (sales < 0) AS negative_sales
FROM marked GROUP BY ALL
"""

STORE_COVERAGE_AUDIT = f"""
WITH sold AS (SELECT DISTINCT store_nbr, date FROM daily_sales),
counted AS (SELECT DISTINCT store_nbr, date FROM store_traffic),
cold AS (
    FROM forecast_requests ANTI JOIN (FROM {HISTORY} WHERE sales IS NOT NULL) USING (store_nbr, family)
), found(store) AS (
    SELECT store_nbr FROM sold UNION SELECT store_nbr FROM counted
    UNION SELECT store_nbr FROM stores UNION SELECT store_nbr FROM forecast_requests
)
SELECT store AS store_nbr, store IN (SELECT store_nbr FROM stores) AS listed,
       (SELECT count(*) FROM sold WHERE store_nbr = store) AS history_days,
       (SELECT count(*) FROM counted WHERE store_nbr = store) AS traffic_days,
       (SELECT count(*) FROM (FROM sold EXCEPT FROM counted) WHERE store_nbr = store) AS days_without_traffic,
       (SELECT count(*) FROM (FROM counted EXCEPT FROM sold) WHERE store_nbr = store) AS days_without_history,
       (SELECT count(*) FROM forecast_requests WHERE store_nbr = store) AS requests,
       (SELECT count(*) FROM cold WHERE store_nbr = store) AS cold_requests
FROM found
"""

ZERO_SALES_STREAKS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER ({SERIES_WINDOW}) AS place, lead(id) OVER ({SERIES_WINDOW}) IS NULL AS is_last
    FROM {HISTORY}
), zeros AS (SELECT *, place - row_number() OVER ({SERIES_WINDOW}) AS streak FROM numbered WHERE sales = 0)
SELECT arg_min(id, place) AS first_id, store_nbr, family, min(date) AS first_date, max(date) AS last_date,
       count(*) AS zero_rows, bool_or(is_last) AS ongoing
FROM zeros GROUP BY store_nbr, family, streak HAVING count(*) >= 7
"""
