"""Shared SQL fragments for the DuckDB reference queries, written for clarity and correctness over speed.

Queries read the input tables through views of the same names, and assume the jobs' default parameters.
"""

HISTORY = "(SELECT * REPLACE (IF(isnan(sales), NULL, sales) AS sales) FROM daily_sales)"
UPDATES = (
    "(SELECT * REPLACE (IF(isnan(sales), NULL, sales) AS sales) FROM sales_updates)"
)
HISTORY_BEFORE_CUTOFF = f"(SELECT * FROM {HISTORY} WHERE date < DATE '2017-08-01')"
HISTORY_FROM_CUTOFF = f"(SELECT * FROM {HISTORY} WHERE date >= DATE '2017-08-01')"
HOLDOUT = f"(SELECT * FROM {HISTORY_FROM_CUTOFF} WHERE sales IS NOT NULL)"

SERIES_WINDOW = "PARTITION BY store_nbr, family ORDER BY date, id"

BASELINE_LEVELS = ("store_nbr, family", "family", "store_nbr", "everything")
HIERARCHY_LEVELS = (
    "store_nbr, family, dayofweek, onpromotion",
    "store_nbr, family, dayofweek",
    "store_nbr, family",
    "family, dayofweek",
    "dayofweek",
    "everything",
)


def clip_at_zero_sql(expr: str) -> str:
    """Return SQL that clips negative values of ``expr`` to 0, preserving nulls."""
    return f"(CASE WHEN {expr} < 0 THEN 0 ELSE {expr} END)"


def logged(expr: str) -> str:
    """Return SQL that clips ``expr`` at zero and applies log1p, the transform used by RMSLE."""
    return f"ln(1 + {clip_at_zero_sql(expr)})"


def rmsle(forecast: str = "forecast", actual: str = "sales") -> str:
    """Return a SQL aggregate for the root mean squared logarithmic error."""
    return f"sqrt(avg(pow({logged(forecast)} - {logged(actual)}, 2)))"


def correlation(x: str, y: str) -> str:
    """Return a SQL aggregate for the Pearson correlation, which is null unless both inputs vary."""
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"CASE WHEN count(DISTINCT {x}) {non_null_filter} > 1 AND count(DISTINCT {y}) {non_null_filter} > 1 THEN corr({x}, {y}) END"


def with_grouping_keys_sql(relation: str) -> str:
    """Return SQL that adds ``dayofweek`` and a constant key for global aggregation to ``relation``."""
    return f"(SELECT *, (isodow(date) - 1)::TINYINT AS dayofweek, true AS everything FROM {relation})"


def mean_forecast_sql(
    history: str,
    requests: str,
    levels: tuple[str, ...] = HIERARCHY_LEVELS,
    mean_expr: str = "avg(sales)",
) -> str:
    """Return SQL that adds ``mean``, ``forecast``, ``support`` and ``level`` from the first level with sales data."""
    level_numbers = range(1, len(levels) + 1)
    joins = " ".join(
        f"LEFT JOIN (SELECT {keys}, {mean_expr} AS mean{n}, count(*) AS support{n}, {n} AS level{n} "
        f"FROM known GROUP BY {keys}) USING ({keys})"
        for n, keys in enumerate(levels, 1)
    )
    coalesced = {
        name: f"coalesce({', '.join(f'{name}{n}' for n in level_numbers)})"
        for name in ("mean", "support", "level")
    }
    return f"""(
        WITH known AS (SELECT * FROM {with_grouping_keys_sql(history)} WHERE sales IS NOT NULL)
        SELECT asked.*, {coalesced["mean"]} AS mean, {clip_at_zero_sql(coalesced["mean"])} AS forecast,
               coalesce({coalesced["support"]}, 0) AS support, {coalesced["level"]} AS level
        FROM {with_grouping_keys_sql(requests)} AS asked {joins}
    )"""


def hierarchy_means_sql(history: str) -> str:
    """Return SQL for the sales count and mean of every group at every level of the hierarchy."""
    levels_sql = " UNION ALL BY NAME ".join(
        f"SELECT {n} AS level, {keys}, count(*) AS sales_count, avg(sales) AS mean_sales "
        f"FROM {with_grouping_keys_sql(history)} WHERE sales IS NOT NULL GROUP BY {keys}"
        for n, keys in enumerate(HIERARCHY_LEVELS, 1)
    )
    return f"SELECT * EXCLUDE (everything) FROM ({levels_sql}) WHERE level > 1 OR onpromotion IS NOT NULL"


def with_lag_features_sql(history: str) -> str:
    """Return SQL that adds the four lag features to ``history``."""
    return f"""(
        SELECT *, lag(sales, 1) OVER series AS sales_lag_1, lag(sales, 7) OVER series AS sales_lag_7,
               lag(sales, 14) OVER series AS sales_lag_14,
               CASE WHEN count(sales) OVER week = 7 THEN avg(sales) OVER week END AS sales_roll_mean_7
        FROM {history}
        WINDOW series AS ({SERIES_WINDOW}), week AS ({SERIES_WINDOW} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    )"""


def fill_oil_prices_sql(prices: str) -> str:
    """Return SQL for ``date`` and ``dcoilwtico``, with missing prices forward-filled and then back-filled."""
    return f"""(
        WITH prices AS {prices}, known AS (SELECT * FROM prices WHERE NOT isnan(dcoilwtico))
        SELECT date, coalesce(
            (SELECT arg_max(dcoilwtico, date) FROM known WHERE known.date <= prices.date),
            (SELECT arg_min(dcoilwtico, date) FROM known WHERE known.date > prices.date)
        ) AS dcoilwtico
        FROM prices
    )"""


def oil_prices_by_date_sql(relation: str) -> str:
    """Return SQL for the oil price on each date in ``relation``, filling gaps both before and after the join."""
    filled_prices = fill_oil_prices_sql("(SELECT * FROM oil_prices)")
    return fill_oil_prices_sql(
        f"(SELECT * FROM (SELECT DISTINCT date FROM {relation}) LEFT JOIN {filled_prices} USING (date))"
    )


def latest_updates_sql(updates: str = UPDATES) -> str:
    """Return SQL for the latest update per id, in the history schema."""
    window_spec = "PARTITION BY id ORDER BY reported_at DESC, update_id DESC"
    return f"(SELECT * EXCLUDE (update_id, reported_at) FROM {updates} QUALIFY row_number() OVER ({window_spec}) = 1)"


def updated_history_sql(updates: str = UPDATES) -> str:
    """Return SQL for the history with the latest updates upserted."""
    return f"(FROM {latest_updates_sql(updates)} UNION ALL FROM {HISTORY} WHERE id NOT IN (SELECT id FROM {updates}))"


def lag_input_exprs(values: str) -> dict[str, str]:
    """Return a SQL expression for each forecast-time lag feature, computed from the list ``values``."""
    lag_1 = f"IF(len({values}) >= 1, {values}[-1], 0)"
    lag_7 = f"IF(len({values}) >= 7, {values}[-7], {lag_1})"
    lag_14 = f"IF(len({values}) >= 14, {values}[-14], {lag_7})"
    last_7 = f"{values}[greatest(len({values}) - 6, 1):]"
    rolling_mean = f"CASE WHEN len({values}) = 0 THEN 0 WHEN list_count({last_7}) = len({last_7}) THEN list_avg({last_7}) END"
    return {
        "sales_lag_1": lag_1,
        "sales_lag_7": lag_7,
        "sales_lag_14": lag_14,
        "sales_roll_mean_7": rolling_mean,
    }


def lag_input_columns_sql(values: str) -> str:
    """Return ``lag_input_exprs`` formatted as a SELECT list."""
    return ", ".join(
        f"{expr} AS {name}" for name, expr in lag_input_exprs(values).items()
    )


def fixed_score_sql(values: str) -> str:
    """Return SQL that forecasts the next value of the list ``values`` with the fixed-weight lag formula."""
    terms = zip((0.4, 0.3, 0.1, 0.2), lag_input_exprs(values).values(), strict=True)
    return f"(exp({' + '.join(f'{weight} * ln(1 + {expr})' for weight, expr in terms)}) - 1)"


def recursive_forecast_sql(history: str, requests: str) -> str:
    """Return SQL that adds lag features and ``forecast_sales`` to ``requests``, recursing once per requested date."""
    return f"""(
        WITH RECURSIVE days AS (
            SELECT store_nbr, family, date, count(*) AS asked,
                   row_number() OVER (PARTITION BY store_nbr, family ORDER BY date) AS step
            FROM {requests} GROUP BY store_nbr, family, date
        ), pasts AS (
            SELECT store_nbr, family, list(greatest(coalesce(sales, 0), 0) ORDER BY date, id) AS past
            FROM {history} GROUP BY ALL
        ), states AS (
            SELECT store_nbr, family, step, coalesce(past, []) AS past
            FROM days LEFT JOIN pasts USING (store_nbr, family) WHERE step = 1
            UNION ALL
            SELECT store_nbr, family, step + 1, past || repeat([{fixed_score_sql("past")}], asked)
            FROM states JOIN days USING (store_nbr, family, step)
        )
        SELECT asked_for.*, {lag_input_columns_sql("past")}, {fixed_score_sql("past")} AS forecast_sales
        FROM {requests} AS asked_for JOIN days USING (store_nbr, family, date)
        JOIN states USING (store_nbr, family, step)
    )"""


REQUEST_FORECAST = mean_forecast_sql(HISTORY, "forecast_requests")
HOLDOUT_FORECAST = mean_forecast_sql(HISTORY_BEFORE_CUTOFF, HOLDOUT)
HOLDOUT_BOTH_FORECASTS = f"""(
    SELECT hierarchy.*, baseline.forecast AS baseline_forecast
    FROM {HOLDOUT_FORECAST} AS hierarchy JOIN {mean_forecast_sql(HISTORY_BEFORE_CUTOFF, HOLDOUT, BASELINE_LEVELS)} AS baseline USING (id)
)"""
MEAN_MODELS = {"hierarchical_mean": HIERARCHY_LEVELS, "baseline": BASELINE_LEVELS}
RUN_STAMP = "strftime(make_timestamp(epoch_us(timestamp)), '%Y%m%dT%H%M%SZ')"
