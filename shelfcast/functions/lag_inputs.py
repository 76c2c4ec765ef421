"""Lag features computed at forecast time from an array of a series' most recent values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, get, least, lit, size, when

# Feature name -> lag in rows, in ascending order of lag.
LAGS = {"sales_lag_1": 1, "sales_lag_7": 7, "sales_lag_14": 14}
ROLLING_MEAN = "sales_roll_mean_7"
ROLLING_ROWS = 7
LAG_FEATURES = (*LAGS, ROLLING_MEAN)

# The longest lookback of any feature, and therefore the number of values to keep as state per series.
MAX_LOOKBACK = max(ROLLING_ROWS, *LAGS.values())


def build_lag_features(
    values: Column, n_known: Column | None = None
) -> dict[str, Column]:
    """Build lag features for the step after the first ``n_known`` elements of ``values`` (default: all).

    Every request needs a forecast, so short series use fallbacks: each lag falls back to the next shorter lag,
    the shortest lag to 0, and the rolling mean uses the available values. Null elements yield null features.
    """
    n_known = size(values) if n_known is None else n_known
    features = {}
    fallback = lit(0.0)
    for name, lag in LAGS.items():
        features[name] = fallback = when(
            n_known >= lag, get(values, n_known - lag)
        ).otherwise(fallback)

    window_size = least(n_known, lit(ROLLING_ROWS))
    total = aggregate(
        F.slice(values, n_known - window_size + 1, window_size),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    features[ROLLING_MEAN] = when(n_known > 0, total / window_size).otherwise(0.0)
    return features
