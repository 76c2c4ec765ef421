"""Tests for concurrent writes to the run log and rescoring of logged files. All runs and files are synthetic."""

import math
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from shelfcast.plans.experiments import rescore_forecast_files
from shelfcast.sources.dataset import Dataset
from shelfcast.sources.forecast_export import ForecastExport
from shelfcast.sources.logged_files import EXPORTS_FOLDER
from shelfcast.sources.run_log import RunLog
from shelfcast.sources.stored_table import StoredTable
from tests.comparison import assert_same_rows
from tests.tables import (
    august,
    august_at,
    create_df,
    make_series_rows,
    stopped_before_publishing,
    write_tables,
)

OLDER_RUN = (august_at(1), "older", "baseline", 0.7, 0.6, None, None)


@pytest.fixture
def data(spark, tmp_path) -> Dataset:
    tables = {
        "daily_sales": make_series_rows([1.0, 2.0], first_day=0),
        "forecast_requests": [(5, august(9), 1, "A", 0)],
    }
    return Dataset(
        spark, write_tables(tmp_path / "in", run_log=[OLDER_RUN, OLDER_RUN], **tables)
    )


def test_revise_preserves_concurrently_appended_records(data, folder):
    log = RunLog.open(folder, data)

    def rescore_with_concurrent_append(runs_df):
        RunLog(folder).record(august_at(2), "meanwhile", "trees", seed=7)
        return runs_df.withColumn("lb_rmsle", lit(0.1))

    snapshot_df = log.read()
    log.revise(rescore_with_concurrent_append)
    expected = [("older", 0.1, None), ("older", 0.1, None), ("meanwhile", None, 7)]
    assert_same_rows(log.read().select("run_name", "lb_rmsle", "seed"), expected)
    assert_same_rows(snapshot_df, [OLDER_RUN, OLDER_RUN])


def test_log_snapshots_are_isolated_within_one_query(data, folder):
    log = RunLog.open(folder, data)
    snapshot_df = log.read()
    log.record(august_at(2), "newer", "baseline")
    assert_same_rows(
        snapshot_df.union(log.read()).select("run_name"), zip(["older"] * 4 + ["newer"])
    )


def test_failed_write_or_type_mismatch_leaves_log_unchanged(data, folder):
    log = RunLog.open(folder, data)
    log.record(august_at(2), "tuned", "trees", seed=7)
    with pytest.raises(ValueError, match="seed:int, not seed:string"):
        log.record(august_at(3), "mistyped", "trees", seed="seven")
    with pytest.raises(Exception, match="stopped on purpose"):
        log.revise(
            lambda runs_df: runs_df.withColumn(
                "notes", raise_error("stopped on purpose").cast("string")
            )
        )
    assert_same_rows(
        log.read().select("run_name", "seed"),
        [("older", None), ("older", None), ("tuned", 7)],
    )
    assert len(log.root.child_names()) == 2


def test_rescoring_uses_actuals_as_of_run_time_and_skips_invalid_files(
    spark, tmp_path, folder
):
    paths = [
        "../a b+.csv",
        "in/sent +é%.csv",
        "in/junk.csv",
        "in/swapped.csv",
        "in//junk.csv",
        "gone.csv",
        "",
        None,
    ]
    data_dir = write_tables(
        tmp_path / "in",
        run_log=[
            (august_at(1), f"run {path}", "team", 0.5, 9.0, path, "kept")
            for path in [paths[0], *paths]
        ],
        submission_template=[(1, 0.0), (2, 0.0)],
        sales_updates=[
            (n, august_at(10 * n), n, august(1), 1, "A", 3.0, 0) for n in (1, 2)
        ],
    )
    log = RunLog.open(folder, Dataset(spark, data_dir))
    exported_rows = [
        (path, n, sales)
        for path in (paths[0], "unlogged.csv")
        for n, sales in ((1, 3.0), (2, 1.0))
    ]
    ForecastExport.write(
        create_df(spark, "submitted_forecasts", exported_rows), folder / EXPORTS_FOLDER
    )
    Path(folder.path, "in").mkdir()
    contents = [
        '﻿"id","sales"\r\n1,"7"\r\n2,7\r\n'.encode(),
        b"id,sales\n1,2,3\n\xff",
        b"sales,id\n1,1\n2,2\n",
    ]
    for path, content in zip(paths[1:], contents):
        Path(folder.path, path).write_bytes(content)

    def assert_scores(
        run_time, lb_rows: int, export_rmsle: float, csv_rmsle: float
    ) -> None:
        file_results = [
            *[(True, lb_rows, export_rmsle)] * 2,
            (True, lb_rows, csv_rmsle),
            *[(False, 0, 9.0)] * 2,
        ]
        expected = [
            (path, *row)
            for path, row in zip(
                [paths[0], *paths], file_results + [(None, 0, 9.0)] * 4, strict=True
            )
        ]
        rescored_df = rescore_forecast_files(spark, data_dir, folder.path, run_time)
        assert_same_rows(rescored_df.drop("run_name", "model", "cv_rmsle"), expected)

    assert_scores(august_at(10), 0, 9.0, 9.0)
    assert_scores(august_at(20), 1, 0.0, math.log(2))
    with stopped_before_publishing("comparable_runs"):
        rescore_forecast_files(spark, data_dir, folder.path)
    entries = set(log.root.child_names())
    assert_scores(None, 2, math.log(2) / math.sqrt(2), math.log(2))
    assert (
        set(log.root.child_names()) == entries
        and log.read().filter("notes = 'kept'").count() == 9
    )

    unscored_df = (
        StoredTable(folder / "reports/unscored_logged_files")
        .read()
        .select("submission_path", "problem")
    )
    assert_same_rows(unscored_df, zip(paths[2:], ["rejected"] * 2 + ["missing"] * 3))
    assert (
        StoredTable(folder / "reports/comparable_runs")
        .read()
        .filter("lb_rmsle < 1")
        .count()
        == 3
    )
