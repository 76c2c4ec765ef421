"""Validate, score and export forecast submissions, and maintain the experiment run log."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat, expr, lit

from shelfcast.operators.holdout import HoldoutAndRefit, score_models
from shelfcast.operators.mean_models import MEAN_MODELS
from shelfcast.operators.runs import (
    merge_scores,
    compute_score_agreement,
    filter_comparable_runs,
    with_updated_scores,
    with_run_stamp,
)
from shelfcast.operators.submissions import (
    SUBMISSION_PATH_COLUMN,
    SubmissionValidator,
    validate_and_score,
    score_submissions,
)
from shelfcast.operators.updates import get_latest_updates
from shelfcast.panel import HOLDOUT_START
from shelfcast.plans.forecast_jobs import RUN_NAMES, refresh_comparable_runs
from shelfcast.session import (
    create_df_from_rows,
    run_concurrently,
    run_jobs_concurrently,
)
from shelfcast.sources.csv_tables import read_csv
from shelfcast.sources.dataset import Dataset, replace_nan_with_null
from shelfcast.sources.forecast_export import CSV_HEADER, ForecastExport
from shelfcast.sources.forecast_files import publish_forecast
from shelfcast.sources.location import Location
from shelfcast.sources.logged_files import (
    EXPORTS_FOLDER,
    find_logged_files,
    read_logged_files,
)
from shelfcast.sources.run_log import RunLog
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.scratch import materialize, resolve_output_folder
from shelfcast.sources.stored_table import StoredTable

logger = logging.getLogger(__name__)

_HORIZON_COLUMNS = ("forecast_rows", "accepted", "lb_rows", "lb_rmsle")


def submission_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the ids and values of each submitted file, and save the results and the invalid ids."""
    data = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    validator = SubmissionValidator.of(
        data.table("submitted_forecasts"), data.table("submission_template")
    ).stored()
    validation_df = StoredTable(output / "reports/submission_verdicts").replace(
        validator.verdicts()
    )
    StoredTable(output / "reports/offending_ids").replace(
        validator.offending_ids(validation_df)
    )
    return validation_df


def submission_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every submitted file against the actual sales reported so far."""
    data = Dataset(spark, data_dir)
    return score_submissions(
        data.table("submitted_forecasts"), get_latest_updates(data.updates)
    )


def leaderboard_score_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the scores of accepted files into the run log, and report the unscored files."""
    data = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    validation_df = SubmissionValidator.of(
        data.table("submitted_forecasts"), data.table("submission_template")
    ).verdicts()
    unscored_reason = expr(
        "CASE WHEN NOT accepted THEN 'not_accepted' WHEN rmsle IS NULL THEN 'no_actuals' END"
    )
    results_df = materialize(
        validation_df.join(
            submission_scoring(spark, data_dir), SUBMISSION_PATH_COLUMN
        ).withColumn("obstacle", unscored_reason)
    )

    report_table = StoredTable(output / "reports/unscored_files")
    report_table.replace(results_df.filter("obstacle IS NOT NULL").drop("rmsle"))
    logger.info("files without a score are listed in %s", report_table.root)

    run_log = RunLog.open(output, data)
    run_log.revise(
        lambda runs_df: merge_scores(runs_df, results_df.filter("obstacle IS NULL"))
    )
    return with_run_stamp(run_log.read()).select(
        "run_stamp",
        "run_name",
        "model",
        "cv_rmsle",
        "lb_rmsle",
        SUBMISSION_PATH_COLUMN,
        "change",
    )


def experiment_results_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Run both mean models, publish their forecasts, and log each run with its holdout and horizon scores.

    The published files are read back, then validated and scored like any other submission. Returns both run records.
    """
    data = Dataset(spark, data_dir)
    return run_mean_models(
        data, data.updates, resolve_output_folder(spark, output_dir), holdout_start
    )


def run_mean_models(
    data: Dataset,
    updates_df: DataFrame,
    output: Location,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Run the ``experiment_results_job`` pipeline, scoring against the actuals in ``updates_df``."""
    spark = output.spark
    started_at = datetime.now(UTC)
    fitted_models = HoldoutAndRefit.fit(
        data.history_to_split, MEAN_MODELS, holdout_start
    )
    scores, forecasts_df = run_jobs_concurrently(
        spark,
        score_models(fitted_models.holdout_forecasts(), list(MEAN_MODELS)).collect,
        lambda: materialize(fitted_models.forecasts(data.requests)),
    )

    def publish_model_forecast(score: Row) -> dict:
        forecast_df = forecasts_df.withColumnRenamed(score.model, "sales")
        published_file = publish_forecast(
            forecast_df, output / "forecasts", score.model, started_at
        )
        record = {
            "timestamp": started_at,
            "run_name": RUN_NAMES[score.model],
            "model": score.model,
        }
        notes = f"holdout from {holdout_start}"
        return record | {
            "cv_rows": score.scored_rows,
            "cv_rmsle": score.rmsle,
            **published_file.log_details(notes),
        }

    runs_by_path = {
        record[SUBMISSION_PATH_COLUMN]: record
        for record in run_concurrently(spark, publish_model_forecast, scores)
    }
    file_locations = {path: Location(spark, path) for path in runs_by_path}
    run_log = RunLog.open(output, data)
    file_scores = _score_against_actuals(file_locations, data, updates_df).collect()
    records_df = run_log.record_all(
        runs_by_path[row[SUBMISSION_PATH_COLUMN]] | row.asDict() for row in file_scores
    )
    refresh_comparable_runs(run_log, output)
    return records_df.select(
        "run_name", "model", "cv_rows", "cv_rmsle", *_HORIZON_COLUMNS
    )


def rescore_forecast_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rescore the output folder's logged forecast files against the latest actuals, and return the updated run log.

    If ``run_time`` is given, only actuals reported before it are used. The job does not fit models, add records or
    modify forecast files, so it is safe to run after every batch of actuals, even while other jobs log their runs.
    Missing and rejected files are listed in ``reports/unscored_logged_files`` and keep their existing scores.
    """
    if run_time and run_time.tzinfo is None:
        raise ValueError("run_time needs a time zone")
    data = Dataset(spark, data_dir)
    output = Location(spark, output_dir)
    run_log = RunLog(output)
    updates_df = (
        data.updates.filter(col("reported_at") < run_time) if run_time else data.updates
    )
    logged_paths_df = materialize(
        run_log.read().select(SUBMISSION_PATH_COLUMN).distinct()
    )
    results_df = materialize(
        logged_paths_df.join(
            _score_against_actuals(
                find_logged_files(logged_paths_df, output), data, updates_df
            ),
            SUBMISSION_PATH_COLUMN,
            "left",
        )
    )

    missing_or_rejected_df = results_df.dropna(subset=SUBMISSION_PATH_COLUMN).filter(
        "accepted IS NOT true"
    )
    unscored_df = missing_or_rejected_df.selectExpr(
        SUBMISSION_PATH_COLUMN,
        "IF(accepted IS NULL, 'missing', 'rejected') AS problem",
        "forecast_rows",
    )
    report_table = StoredTable(output / "reports/unscored_logged_files")
    if n_unscored := report_table.replace(unscored_df).count():
        logger.warning(
            "%d logged files are missing or rejected; see %s",
            n_unscored,
            report_table.root,
        )

    run_log.revise(lambda runs_df: with_updated_scores(runs_df, results_df))
    refresh_comparable_runs(run_log, output)
    records_df = run_log.read().select(
        "run_name",
        "model",
        "cv_rmsle",
        SUBMISSION_PATH_COLUMN,
        "accepted",
        "lb_rows",
        "lb_rmsle",
    )
    return replace_nan_with_null(records_df)


def forecast_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forecast_file: str | None = None,
    single_files: bool = False,
) -> DataFrame:
    """Export each submitted forecast as CSV sorted by id, and return the rows read back from the export.

    If ``forecast_file`` (a file published by a forecast job) is given, it is exported instead. Any previous export is
    overwritten. ``reports/exported_files`` lists each file's location and its validation result against the template.
    """
    data = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    if forecast_file:
        published_df = read_csv(
            Location(spark, forecast_file), SCHEMAS["submission_template"]
        )
        forecasts_df = published_df.withColumn(
            SUBMISSION_PATH_COLUMN, lit(forecast_file)
        )
    else:
        forecasts_df = data.table("submitted_forecasts")
    export = ForecastExport.write(forecasts_df, output / EXPORTS_FOLDER, single_files)

    lines_df = export.lines()
    rows_df = lines_df.filter("line_no > 1").select(
        SUBMISSION_PATH_COLUMN, "line_no", "id", "sales"
    )
    headers_df = lines_df.filter("line_no = 1").select(
        SUBMISSION_PATH_COLUMN, (col("value") == CSV_HEADER).alias("has_header")
    )
    validation_df = (
        SubmissionValidator.of(rows_df, data.table("submission_template"))
        .verdicts()
        .join(headers_df, SUBMISSION_PATH_COLUMN)
    )
    locations_df = export.files().select(
        SUBMISSION_PATH_COLUMN,
        concat(lit(export.parts_folder("").path), "file").alias("parts_folder"),
    )
    report_table = StoredTable(output / "reports/exported_files")
    if (
        n_invalid := report_table.replace(
            validation_df.join(locations_df, SUBMISSION_PATH_COLUMN)
        )
        .filter("NOT (accepted AND has_header)")
        .count()
    ):
        logger.warning(
            "%d exported files do not match the template; see %s",
            n_invalid,
            report_table.root,
        )
    logger.info("exported to %s", export.commit.folder)
    return rows_df


def _score_against_actuals(
    file_locations: dict[str, Location], data: Dataset, updates_df: DataFrame
) -> DataFrame:
    spark = data.folder.spark
    paths_df = create_df_from_rows(
        spark, zip(file_locations), f"{SUBMISSION_PATH_COLUMN} string"
    )
    submissions_df = read_logged_files(spark, file_locations)
    return validate_and_score(
        paths_df,
        submissions_df,
        data.table("submission_template"),
        get_latest_updates(updates_df),
    )


def comparable_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs that have both a holdout and a leaderboard score."""
    return filter_comparable_runs(Dataset(spark, data_dir).table("run_log"))


def cv_lb_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's best run and how well its holdout scores predict its leaderboard scores."""
    return compute_score_agreement(Dataset(spark, data_dir).table("run_log"))
