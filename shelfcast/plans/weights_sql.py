"""DuckDB reference query for ``weights.family_blend_weights``. The other two jobs are tested against NumPy."""

from shelfcast.plans.common_sql import HOLDOUT_BOTH_FORECASTS, logged

FAMILY_BLEND_WEIGHTS = f"""
WITH logs AS (
    SELECT family, ln(1 + forecast) AS h, ln(1 + baseline_forecast) AS b, {logged("sales")} AS y
    FROM {HOLDOUT_BOTH_FORECASTS} WHERE forecast IS NOT NULL
), weights AS (
    SELECT family, IF(
        max(abs(h - b)) > 1e-9, least(greatest(sum((h - b) * (y - b)) / sum(pow(h - b, 2)), 0), 1), 1
    ) AS weight
    FROM logs GROUP BY family
)
SELECT family, count(*) AS scored_rows, weight, sqrt(avg(pow(weight * h + (1 - weight) * b - y, 2))) AS rmsle
FROM logs JOIN weights USING (family) GROUP BY ALL
"""
