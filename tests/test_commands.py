"""End-to-end tests for CLI commands: output files, run logging and no partial output on failure."""

import logging
import math
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest

from shelfcast.cli import main, parse_arguments
from shelfcast.plans.experiments import (
    experiment_results_job,
    leaderboard_score_merge,
    rescore_forecast_files,
    submission_check,
)
from shelfcast.sources.dataset import Dataset
from shelfcast.sources.run_log import RunLog
from shelfcast.sources.stored_table import StoredTable
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.tables import august, august_at, make_series_rows, write_tables


@pytest.fixture
def raw_dir(tmp_path) -> str:
    """Create a synthetic raw export whose submission template has one extra ID."""
    export_dir = tmp_path / "raw"
    write_tables(
        export_dir, run_log=[(august_at(1), "older", "baseline", 0.7, 0.6, None, None)]
    )
    history_csv = "1,2017-08-07,1,A,3,0\n2,2017-08-14,1,A,7,0\n"
    (export_dir / "train.csv").write_text(
        f"id,date,store_nbr,family,sales,onpromotion\n{history_csv}"
    )
    (export_dir / "test.csv").write_text(
        "onpromotion,family,store_nbr,date,id\n0,A,1,2017-08-21,3\n"
    )
    (export_dir / "sample_submission.csv").write_text("id,sales\n3,0\n4,0\n")
    return str(export_dir)


def test_baseline_command_writes_timestamped_file_and_logs_template_mismatch(
    spark, raw_dir, folder, caplog
):
    with caplog.at_level(logging.WARNING):
        main(["baseline-forecast-job", "--input", raw_dir, "--output", folder.path])

    [forecast_path] = Path(folder.path, "forecasts").iterdir()
    assert re.fullmatch(r"\d{8}T\d{6}Z_baseline\.csv", forecast_path.name)
    assert [part.read_text() for part in forecast_path.glob("part-*")] == [
        "id,sales\n3,5.0\n"
    ]
    runs_df = (
        RunLog(folder).read().select("run_name", "model", "cv_rmsle", "submission_path")
    )
    assert_same_rows(
        runs_df,
        [
            ("older", "baseline", 0.7, None),
            ("baseline_mean", "baseline", None, str(forecast_path)),
        ],
    )
    assert "1 rows for 2, 1 ids missing" in caplog.text


def test_evaluation_command_scores_given_holdout_and_refits(
    spark, raw_dir, folder, tmp_path
):
    result_path = str(tmp_path / "result")
    options = [
        "--input",
        raw_dir,
        "--output",
        folder.path,
        "--holdout-start",
        "2017-08-14",
        "--result",
        result_path,
    ]
    main(["evaluate-refit-job", *options])

    factor_of_two_rmsle = 0.6931471805599453
    assert_same_rows(
        spark.read.parquet(result_path), [(3, 5.0, factor_of_two_rmsle, 1)]
    )
    runs_df = RunLog(folder).read().select("run_name", "cv_rmsle")
    assert_same_rows(runs_df, [("older", 0.7), ("hier_mean", factor_of_two_rmsle)])
    assert_same_rows(
        StoredTable(folder / "reports/comparable_runs").read(), [("older", 0.7, 0.6)]
    )


def test_stream_command_processes_available_data_and_prints_table(
    spark, tmp_path, folder, capsys
):
    landing_dir = write_tables(
        tmp_path / "landing", daily_sales=make_series_rows([4.25])
    )
    main(["stream-series-state", "--landing", landing_dir, "--output", folder.path])
    assert "4.25" in capsys.readouterr().out


def test_options_default_to_full_model_and_utc():
    path_options = ["--input", "in", "--output", "out"]
    train_args = parse_arguments(["boosted-train-job", *path_options, "--seed", "7"])
    assert (train_args.trees, train_args.learning_rate, train_args.seed) == (
        600,
        0.05,
        7,
    )
    reforecast_args = parse_arguments(
        ["rolling-reforecast", *path_options, "--run-time", "2017-08-20T06:00"]
    )
    assert reforecast_args.run_time == datetime(2017, 8, 20, 6, tzinfo=UTC)


def test_help_lists_batch_and_stream_commands(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["--help"])
    assert {"load-export", "forecast-intervals", "stream-daily-totals"} <= set(
        capsys.readouterr().out.split()
    )


def test_submission_check_reports_all_offending_ids(spark, awkward_dir, folder):
    submission_check(spark, awkward_dir, folder.path)
    expected_sql = """
        SELECT submission_path, id, 'unknown_id' FROM submitted_forecasts ANTI JOIN submission_template USING (id)
        UNION SELECT submission_path, id, 'repeated_id' FROM submitted_forecasts GROUP BY ALL HAVING count(*) > 1
        UNION SELECT submission_path, id, 'bad_value' FROM submitted_forecasts WHERE isfinite(sales) IS NOT true
        UNION SELECT *, 'missing_id' FROM (
            SELECT submission_path, unnest((SELECT list(id) FROM submission_template))
            FROM (SELECT DISTINCT submission_path FROM submitted_forecasts)
            EXCEPT SELECT submission_path, id FROM submitted_forecasts
        )
    """
    assert_same_rows(
        StoredTable(folder / "reports/offending_ids").read(),
        run_sql(expected_sql, awkward_dir).fetchall(),
    )


def test_leaderboard_score_merge_is_idempotent(spark, awkward_dir, folder):
    first_merge_df = leaderboard_score_merge(spark, awkward_dir, folder.path).drop(
        "change"
    )
    assert_same_rows(
        leaderboard_score_merge(spark, awkward_dir, folder.path).drop("change"),
        first_merge_df,
    )
    notes = collect_rows(Dataset(spark, awkward_dir).raw("run_log").select("notes"))
    assert_same_rows(RunLog(folder).read().select("notes"), [*notes, (None,)])
    unscored_df = (
        StoredTable(folder / "reports/unscored_files").read().select("submission_path")
    )
    assert_same_rows(
        unscored_df,
        [("short.csv",), ("padded.csv",), ("unusable.csv",), ("foreign.csv",)],
    )


def test_both_models_are_logged_with_cv_and_leaderboard_scores_and_rescored(
    spark, tmp_path, folder
):
    requests = [(day, august(day), 1, "A", 0) for day in (14, 15)]
    data_dir = write_tables(
        tmp_path / "in",
        # Sales are 1 on Mondays and 5 on Tuesdays, so the hierarchical mean is exact and the baseline of 3 is not.
        daily_sales=[
            (day + 20, august(day), 1, "A", sales, 0)
            for day, sales in ((-7, 1), (-6, 5), (7, 1), (8, 5))
        ],
        forecast_requests=requests,
        submission_template=[(14, 0), (15, 0)],
        sales_updates=[],
        run_log=[(august_at(1), "hier_mean", "older", 0.7, 0.6, None, None)],
    )
    baseline_rmsle = math.sqrt((math.log(4 / 2) ** 2 + math.log(4 / 6) ** 2) / 2)
    expected = [
        ("baseline_mean", "baseline", 2, baseline_rmsle),
        ("hier_mean", "hierarchical_mean", 2, 0.0),
    ]
    results_df = experiment_results_job(spark, data_dir, folder.path)
    assert_same_rows(results_df, [(*run, 2, True, 0, None) for run in expected])

    write_tables(
        tmp_path / "in",
        sales_updates=[(1, august_at(15), 14, august(14), 1, "A", 3, 0)],
    )
    expected_scores = [
        ("baseline_mean", baseline_rmsle, 0.0),
        ("hier_mean", 0.0, math.log(2)),
    ]
    rescored_df = rescore_forecast_files(spark, data_dir, folder.path)
    assert_same_rows(
        rescored_df.select("run_name", "cv_rmsle", "lb_rmsle"),
        [*expected_scores, ("hier_mean", 0.7, 0.6)],
    )
    assert RunLog(folder).read().count() == 3
    assert_same_rows(
        StoredTable(folder / "reports/comparable_runs").read(),
        [*expected_scores, ("hier_mean", 0.7, 0.6)],
    )
