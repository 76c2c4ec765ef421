"""DuckDB SQL equivalents of the jobs in ``features``."""

from shelfcast.plans.common_sql import (
    HISTORY,
    fill_oil_prices_sql,
    with_grouping_keys_sql,
    with_lag_features_sql,
    oil_prices_by_date_sql,
)

_CATEGORY_COLUMNS = ("city", "state", "type", "cluster", "family")
_ENCODING_KEYS = {
    "store_family_mean": "store_nbr, family",
    "family_mean": "family",
    "store_mean": "store_nbr",
    "dow_mean": "dayofweek",
    "store_dow_mean": "store_nbr, dayofweek",
}
_CALENDAR_COLUMNS = """
    year(date)::SMALLINT AS year, month(date)::TINYINT AS month, day(date)::TINYINT AS dayofmonth,
    (isodow(date) - 1)::TINYINT AS dayofweek, week(date)::SMALLINT AS weekofyear,
    (isodow(date) IN (6, 7))::TINYINT AS weekend
"""
_DAILY_FEATURE_COLUMNS = (
    "dcoilwtico, is_holiday, year, month, dayofmonth, dayofweek, weekofyear, weekend"
)


def _enrich_sql(table: str) -> str:
    return f"""(
        SELECT *, (date IN (SELECT date FROM holiday_events WHERE NOT transferred))::TINYINT AS is_holiday,
               {_CALENDAR_COLUMNS}
        FROM {table} LEFT JOIN stores USING (store_nbr) LEFT JOIN {oil_prices_by_date_sql(table)} USING (date)
    )"""


def _category_values_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT id, '{name}' AS column_name, coalesce({name}::VARCHAR, '__missing__') AS value "
        f"FROM {table} LEFT JOIN stores USING (store_nbr)"
        for name in _CATEGORY_COLUMNS
    )


def _category_dictionary_sql(table: str) -> str:
    return f"""
        SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code
        FROM (SELECT DISTINCT column_name, value FROM ({_category_values_sql(table)}))
    """


def _category_codes_sql(table: str, training_table: str) -> str:
    code_columns = ", ".join(
        f"coalesce(max(code) FILTER (column_name = '{name}'), -1) AS {name}_enc"
        for name in _CATEGORY_COLUMNS
    )
    return f"""
        SELECT id, {code_columns}
        FROM ({_category_values_sql(table)}) LEFT JOIN ({_category_dictionary_sql(training_table)}) USING (column_name, value) GROUP BY id
    """


def _mean_encodings_sql(table: str) -> str:
    mean_columns = ", ".join(
        f"coalesce({name}.mean, (SELECT avg(sales) FROM known))::FLOAT AS {name}"
        for name in _ENCODING_KEYS
    )
    join_clauses = " ".join(
        f"LEFT JOIN (SELECT {keys}, avg(sales) AS mean FROM known GROUP BY ALL) AS {name} USING ({keys})"
        for name, keys in _ENCODING_KEYS.items()
    )
    return f"WITH known AS {with_grouping_keys_sql(HISTORY)} SELECT id, {mean_columns} FROM {with_grouping_keys_sql(table)} {join_clauses}"


CALENDAR_FEATURES = f"SELECT id, date, {_CALENDAR_COLUMNS} FROM daily_sales"

HOLIDAY_DATES = "SELECT DISTINCT date, 1::TINYINT AS is_holiday FROM holiday_events WHERE transferred = false"

OIL_GAP_FILL = f"""
SELECT complete.*, coalesce(isnan(oil_prices.dcoilwtico), true) AS was_missing
FROM {fill_oil_prices_sql("(SELECT * FROM oil_prices)")} AS complete JOIN oil_prices USING (date)
"""

ENRICH_HISTORY = f"SELECT * FROM {_enrich_sql(HISTORY)}"

REQUEST_TIME_FEATURES = f"""
SELECT id, date, store_nbr, {_DAILY_FEATURE_COLUMNS}, codes.* EXCLUDE (id)
FROM {_enrich_sql("forecast_requests")} JOIN ({_category_codes_sql("forecast_requests", "forecast_requests")}) AS codes USING (id)
"""

CATEGORY_DICTIONARY = _category_dictionary_sql("daily_sales")

CATEGORY_ENCODE_REQUESTS = _category_codes_sql("forecast_requests", "daily_sales")

_GROUP_MEANS = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS encoding, {keys}, count(sales) AS sales_count, avg(sales) AS mean_sales "
    f"FROM {with_grouping_keys_sql(HISTORY)} GROUP BY {keys}"
    for name, keys in _ENCODING_KEYS.items()
)

TARGET_ENCODING_FIT = f"""
SELECT encoding, store_nbr, family, dayofweek, sales_count, mean_sales FROM ({_GROUP_MEANS})
UNION ALL SELECT 'global_mean', NULL, NULL, NULL, count(sales), avg(sales) FROM {HISTORY}
"""

TARGET_ENCODING_APPLY = _mean_encodings_sql("forecast_requests")

LAG_FEATURES = f"SELECT * EXCLUDE (onpromotion) FROM {with_lag_features_sql(HISTORY)}"

TRAINING_SET = f"""
SELECT id, date, store_nbr, onpromotion, {_DAILY_FEATURE_COLUMNS}, codes.* EXCLUDE (id), means.* EXCLUDE (id),
       sales_lag_1, sales_lag_7, sales_lag_14, sales_roll_mean_7, ln(1 + sales) AS label
FROM {with_lag_features_sql(_enrich_sql(HISTORY))}
JOIN ({_category_codes_sql("daily_sales", "daily_sales")}) AS codes USING (id)
JOIN ({_mean_encodings_sql("daily_sales")}) AS means USING (id)
WHERE date >= DATE '2016-01-01' AND sales > -1
  AND sales_lag_1 + sales_lag_7 + sales_lag_14 + sales_roll_mean_7 IS NOT NULL
"""
