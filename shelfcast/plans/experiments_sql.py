"""DuckDB SQL equivalents of the jobs in ``experiments``."""

from shelfcast.plans.common_sql import (
    HISTORY_BEFORE_CUTOFF,
    HISTORY,
    HOLDOUT,
    MEAN_MODELS,
    RUN_STAMP,
    correlation,
    latest_updates_sql,
    mean_forecast_sql,
    rmsle,
)

_RUNS = """(
    SELECT * REPLACE (IF(isnan(cv_rmsle), NULL, cv_rmsle) AS cv_rmsle, IF(isnan(lb_rmsle), NULL, lb_rmsle) AS lb_rmsle)
    FROM run_log
)"""

SUBMISSION_CHECK = """
WITH marked AS (
    SELECT *, id IN (SELECT id FROM submission_template) AS known,
           count(*) OVER (PARTITION BY submission_path, id) AS copies
    FROM submitted_forecasts
), counts AS (
    SELECT submission_path, count(*) AS row_count, (SELECT count(*) FROM submission_template) AS expected_rows,
           (SELECT count(*) FROM submission_template) - count(DISTINCT id) FILTER (known) AS missing_ids,
           count(DISTINCT id) FILTER (NOT known) AS unknown_ids,
           count(DISTINCT id) FILTER (copies > 1) AS repeated_ids,
           count(*) FILTER (sales IS NULL OR NOT isfinite(sales)) AS bad_values,
           count(*) FILTER (isfinite(sales) AND sales < 0) AS negative_values
    FROM marked GROUP BY submission_path
)
SELECT *, missing_ids + unknown_ids + repeated_ids + bad_values = 0 AS accepted FROM counts
"""

SUBMISSION_SCORING = f"""
WITH paired AS (
    SELECT submission_path, sent.sales AS forecast, isfinite(sent.sales) AND isfinite(actual.sales) AS scored,
           actual.sales
    FROM submitted_forecasts AS sent LEFT JOIN {latest_updates_sql()} AS actual USING (id)
)
SELECT submission_path, count(*) FILTER (scored) AS scored_rows,
       count(*) FILTER (scored IS NOT true) AS skipped_rows, {rmsle("IF(scored, forecast, NULL)")} AS rmsle
FROM paired GROUP BY submission_path
"""

LEADERBOARD_SCORE_MERGE = f"""
WITH scores AS (
    SELECT submission_path, rmsle FROM ({SUBMISSION_CHECK}) JOIN ({SUBMISSION_SCORING}) USING (submission_path)
    WHERE accepted AND rmsle IS NOT NULL
)
SELECT {RUN_STAMP} AS run_stamp, run_name, model, cv_rmsle, coalesce(rmsle, lb_rmsle) AS lb_rmsle,
       submission_path, IF(rmsle IS NULL, 'kept', 'scored') AS change
FROM run_log LEFT JOIN scores USING (submission_path)
UNION ALL
SELECT NULL, NULL, NULL, NULL, rmsle, submission_path, 'inserted'
FROM scores ANTI JOIN run_log USING (submission_path)
"""


def _experiment_sql(run_name: str, model: str) -> str:
    forecast_sql = mean_forecast_sql(HISTORY, "forecast_requests", MEAN_MODELS[model])
    return f"""(
        WITH submitted_forecasts AS (SELECT 'own' AS submission_path, id, forecast AS sales FROM {forecast_sql})
        SELECT '{run_name}' AS run_name, '{model}' AS model, cv_rows, cv_rmsle, coalesce(row_count, 0) AS forecast_rows,
               coalesce(accepted, NOT EXISTS (FROM submission_template)) AS accepted,
               IF(accepted, scored_rows, 0) AS lb_rows, IF(accepted, rmsle, NULL) AS lb_rmsle
        FROM (SELECT count(*) AS cv_rows, {rmsle()} AS cv_rmsle FROM {mean_forecast_sql(HISTORY_BEFORE_CUTOFF, HOLDOUT, MEAN_MODELS[model])})
        LEFT JOIN (FROM ({SUBMISSION_CHECK}) JOIN ({SUBMISSION_SCORING}) USING (submission_path)) ON true
    )"""


EXPERIMENT_RESULTS_JOB = " UNION ALL ".join(
    [
        _experiment_sql("baseline_mean", "baseline"),
        _experiment_sql("hier_mean", "hierarchical_mean"),
    ]
)

FORECAST_FILE_EXPORT = """
SELECT submission_path, 1 + row_number() OVER (PARTITION BY submission_path ORDER BY id, sales NULLS LAST) AS line_no,
       id, sales
FROM (SELECT * REPLACE (IF(isnan(sales), NULL, sales) AS sales) FROM submitted_forecasts)
"""

COMPARABLE_RUNS = f"""
SELECT run_name, cv_rmsle, lb_rmsle FROM {_RUNS} WHERE cv_rmsle IS NOT NULL AND lb_rmsle IS NOT NULL
"""

CV_LB_AGREEMENT = f"""
SELECT model, count(*) AS runs, count(lb_rmsle - cv_rmsle) AS paired_runs, avg(lb_rmsle - cv_rmsle) AS mean_gap,
       {correlation("cv_rmsle", "lb_rmsle")} AS correlation,
       first(run_name ORDER BY cv_rmsle, timestamp, run_name) FILTER (cv_rmsle IS NOT NULL) AS best_run,
       min(cv_rmsle) AS best_cv_rmsle
FROM {_RUNS} GROUP BY model
"""
