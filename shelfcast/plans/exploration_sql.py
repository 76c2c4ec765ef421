"""DuckDB SQL equivalents of the jobs in ``exploration``, except for the two approximate reports."""

from shelfcast.plans.common_sql import (
    HISTORY,
    correlation,
    with_grouping_keys_sql,
    with_lag_features_sql,
    oil_prices_by_date_sql,
)

EXPLORATION_REPORT_JOB = f"""
SELECT 'history' AS section, 'rows' AS item, count(*)::DOUBLE AS value, NULL::DATE AS date_value FROM daily_sales
UNION ALL SELECT 'history', 'columns', 6, NULL
UNION ALL SELECT 'history', 'first_date', NULL, min(date) FROM daily_sales
UNION ALL SELECT 'history', 'last_date', NULL, max(date) FROM daily_sales
UNION ALL SELECT 'history', 'stores', count(DISTINCT store_nbr), NULL FROM daily_sales
UNION ALL SELECT 'history', 'families', count(DISTINCT family), NULL FROM daily_sales
UNION ALL SELECT 'requests', 'rows', count(*), NULL FROM forecast_requests
UNION ALL SELECT 'requests', 'columns', 5, NULL
UNION ALL SELECT 'requests', 'first_date', NULL, min(date) FROM forecast_requests
UNION ALL SELECT 'requests', 'last_date', NULL, max(date) FROM forecast_requests
UNION ALL SELECT 'weekday', day::VARCHAR, (SELECT avg(sales) FROM {with_grouping_keys_sql(HISTORY)} WHERE dayofweek = day), NULL
          FROM range(7) AS days(day)
UNION ALL SELECT 'promotion', '1', avg(sales), NULL FROM {HISTORY} WHERE onpromotion > 0
UNION ALL SELECT 'promotion', '0', avg(sales), NULL FROM {HISTORY} WHERE coalesce(onpromotion, 0) <= 0
"""

HISTORY_PREVIEW = "SELECT * FROM daily_sales ORDER BY id LIMIT 5"

FAMILY_WEEKDAY_INDEX = f"""
WITH families AS (
    SELECT family, avg(sales) AS family_mean, unnest(range(7))::TINYINT AS dayofweek FROM {HISTORY} GROUP BY family
)
SELECT family, dayofweek, count(sales) AS sales_count, avg(sales) AS mean_sales,
       IF(family_mean > 0, avg(sales) / family_mean, NULL) AS weekday_index
FROM families LEFT JOIN {with_grouping_keys_sql(HISTORY)} USING (family, dayofweek) GROUP BY family, dayofweek, family_mean
"""

PROMOTION_RESPONSE = f"""
WITH banded AS (
    SELECT *, CASE WHEN onpromotion >= 10 THEN 10 WHEN onpromotion >= 5 THEN 5 WHEN onpromotion >= 2 THEN 2
                   WHEN onpromotion >= 1 THEN 1 ELSE 0 END AS band
    FROM {HISTORY} WHERE sales IS NOT NULL
), bases AS (SELECT store_nbr, family, avg(sales) AS base FROM banded WHERE band = 0 GROUP BY ALL)
SELECT family, band, count(*) AS sales_count, avg(sales) AS mean_sales,
       IF(sum(base) > 0, sum(sales) FILTER (base IS NOT NULL) / sum(base), NULL) AS lift
FROM banded LEFT JOIN bases USING (store_nbr, family) GROUP BY ALL
"""

HOLIDAY_EFFECT = f"""
WITH events AS (SELECT * FROM holiday_events WHERE NOT transferred), kinds AS (
    SELECT family, sales, CASE
        WHEN EXISTS (
            FROM events WHERE events.date = sold.date AND (
                locale = 'national' OR (locale = 'state' AND locale_name = stores.state)
                OR (locale = 'city' AND locale_name = stores.city))
        ) THEN 'own_holiday'
        WHEN sold.date IN (SELECT date FROM events) THEN 'other_holiday'
        ELSE 'ordinary' END AS day_kind
    FROM {HISTORY} AS sold LEFT JOIN stores USING (store_nbr) WHERE sales IS NOT NULL
)
SELECT family, day_kind, count(*) AS sales_count, avg(sales) AS mean_sales FROM kinds GROUP BY ALL
"""

OIL_SALES_CORRELATION = f"""
WITH daily AS (SELECT family, date, round(avg(sales), 12) AS level FROM {HISTORY} GROUP BY ALL)
SELECT family, count(level + dcoilwtico) AS days, {correlation("level", "dcoilwtico")} AS correlation
FROM daily JOIN {oil_prices_by_date_sql("daily_sales")} USING (date) GROUP BY family
"""

SALES_PER_TRANSACTION = f"""
WITH days AS (SELECT store_nbr, date, sum(sales) AS sales FROM {HISTORY} WHERE sales IS NOT NULL GROUP BY ALL)
SELECT store_nbr, date_trunc('month', date)::DATE AS month_start, count(*) AS matched_days,
       sum(sales) AS total_sales, sum(transactions)::BIGINT AS total_transactions,
       sum(sales) / sum(transactions) AS units_per_transaction
FROM days JOIN (SELECT DISTINCT * FROM store_traffic WHERE transactions > 0) USING (store_nbr, date) GROUP BY ALL
"""

LAG_AUTOCORRELATION = " UNION ALL ".join(f"""
    SELECT store_nbr, family, {lag} AS lag_rows, count(sales + sales_lag_{lag}) AS pairs,
           {correlation("sales", f"sales_lag_{lag}")} AS correlation
    FROM {with_lag_features_sql(HISTORY)} GROUP BY store_nbr, family
    """ for lag in (1, 7, 14))
