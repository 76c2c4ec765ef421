"""Tests that incremental updates match a full rebuild despite out-of-order, interrupted and replayed batches."""

import math
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, pmod, xxhash64

from shelfcast.operators import incremental
from shelfcast.operators.incremental import (
    ReportedHistory,
    StoredHistory,
    StoredLags,
    refresh_saved_means,
)
from shelfcast.operators.mean_models import MeanModel
from shelfcast.operators.updates import UPDATE_VERSION_COLUMNS
from shelfcast.operators.uploads import UploadStore
from shelfcast.plans import refresh, refresh_sql
from shelfcast.plans.common_sql import (
    HISTORY,
    hierarchy_means_sql,
    with_lag_features_sql,
    updated_history_sql,
)
from shelfcast.sources.dataset import Dataset
from tests.awkward_data import CSV_HEADER
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.plans import (
    NO_BROADCAST_CONF,
    FULL_PATHS_CONF,
    get_executed_plan,
    get_operators_after_scans,
)
from tests.tables import (
    august,
    august_at,
    create_df,
    make_series_rows,
    settings,
    stopped_before_publishing,
    write_tables,
)


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def feed(data, folder):
    """Pass all updates to a callback in out-of-order batches, interrupting one batch and replaying another."""

    def feed_batches(apply_batch):
        batches = [
            data.updates.filter(pmod(xxhash64("update_id"), 3) == batch_id)
            for batch_id in range(3)
        ]
        apply_batch(batches[0])
        with stopped_before_publishing(folder.path):
            apply_batch(batches[1])
        for batch_id in (1, 2, 0):
            apply_batch(batches[batch_id])

    return feed_batches


def test_history_upsert_matches_full_rebuild(data, awkward_dir, folder, feed):
    feed(lambda updates_df: StoredHistory(folder, data.history).merge(updates_df))
    assert_matches_sql(
        StoredHistory(folder, data.history).read(),
        refresh_sql.HISTORY_UPSERT,
        awkward_dir,
    )


def test_export_is_written_once_when_first_merge_is_interrupted(
    data, awkward_dir, folder
):
    with stopped_before_publishing("commit=000002"):
        StoredHistory(folder, data.history).merge(data.updates)
    history = StoredHistory(folder, data.history)
    assert_same_rows(
        history.read().filter("change = 'unchanged'").drop("change"), data.history
    )
    history.merge(data.updates)
    assert len(list(Path(folder.path).glob("*/originals"))) == 1
    assert_matches_sql(history.read(), refresh_sql.HISTORY_UPSERT, awkward_dir)


def test_daily_merge_writes_only_corrections_and_read_does_not_shuffle_originals(
    spark, sample_dir, folder
):
    data = Dataset(spark, sample_dir)
    reported_at = col("reported_at")
    history = StoredHistory(folder, data.history)
    cumulative_df = data.updates.filter(reported_at < august_at(25))
    history.merge(cumulative_df.filter(reported_at < august_at(24)))
    existing_files = set(Path(folder.path).rglob("*.parquet"))
    history.merge(daily_df := cumulative_df.filter(reported_at >= august_at(24)))

    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in set(Path(folder.path).rglob("*.parquet")) - existing_files
    )
    assert (
        0
        < rows_written
        <= daily_df.count() + cumulative_df.count()
        < data.history.count() / 10
    )
    with settings(spark, NO_BROADCAST_CONF | FULL_PATHS_CONF):
        (operators,) = get_operators_after_scans(
            get_executed_plan(history.read()), "/originals"
        )
    assert "Exchange" not in operators


def test_merge_reads_only_unprocessed_upload_lines(spark, data, folder):
    history = ReportedHistory(folder / "history", data.history.limit(0))
    uploads = UploadStore(folder / "uploads")
    # Synthetic uploads with one data row each.
    files = [
        (n, "week.csv", august_at(n), f"{CSV_HEADER}\n{n},2017-08-01,1,A,{n},0")
        for n in range(3)
    ]
    uploads.load(create_df(spark, "inbound_files", files[:1]))
    history.merge(data.updates.limit(0), uploads)
    for end in (2, 3):
        uploads.load(create_df(spark, "inbound_files", files[:end]))
    with mock.patch.object(
        incremental, "effective_changes", wraps=incremental.effective_changes
    ) as changes_spy:
        history.merge(data.updates.limit(0), uploads)
    assert_same_rows(changes_spy.call_args.args[1].select("id"), zip([1, 2]))
    assert_same_rows(history.read().select("id"), zip(range(3)))


def test_incremental_means_match_full_rebuild(data, awkward_dir, folder, feed):
    MeanModel.fit(data.history).save(folder)
    feed(lambda updates_df: refresh_saved_means(folder, data.history, updates_df))
    assert_matches_sql(
        MeanModel.load(folder).means(),
        refresh_sql.INCREMENTAL_MEANS_REFRESH,
        awkward_dir,
    )


def test_incremental_lags_match_full_rebuild(data, awkward_dir, folder, feed):
    lags = StoredLags(folder, data.history)
    feed(lags.refresh)
    rebuild_sql = f"SELECT * EXCLUDE (onpromotion) FROM {with_lag_features_sql(updated_history_sql())}"
    assert_matches_sql(
        lags.table.read().drop(*UPDATE_VERSION_COLUMNS), rebuild_sql, awkward_dir
    )


@pytest.mark.parametrize(
    "job", [refresh.incremental_lag_refresh, refresh.rolling_reforecast]
)
def test_job_is_idempotent(spark, awkward_dir, folder, job):
    assert_same_rows(
        job(spark, awkward_dir, folder.path), job(spark, awkward_dir, folder.path)
    )


def test_reforecast_uses_only_updates_reported_before_run_time(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path / "in",
        daily_sales=make_series_rows([3.0]),
        forecast_requests=[(day, august(day), 1, "A", 0) for day in (2, 3)],
        sales_updates=[(1, august_at(3, 6), *make_series_rows([8.0])[0])],
    )
    for hour, revised_forecast in ((6, 3.0), (7, 8.0)):
        result_df = refresh.rolling_reforecast(
            spark, data_dir, folder.path, august_at(3, hour)
        )
        assert_same_rows(
            result_df, [(2, august(2), 3.0, 3.0), (3, august(3), 3.0, revised_forecast)]
        )


def test_means_match_full_rebuild_after_correcting_huge_and_infinite_values(
    spark, tmp_path, folder
):
    cases = [
        ([1.1, 2.2, 4006381333931], 3.3),
        ([1.25, 2.5, 1e17], 3),
        ([1, 2, math.inf], 3),
        ([1e308] * 3, -math.inf),
    ]
    history = [
        row
        for store, (sales, _) in enumerate(cases)
        for row in make_series_rows(sales, store)
    ]
    corrections = [
        (*row[:4], corrected_sales, 0)
        for row, (_, corrected_sales) in zip(history[2::3], cases)
    ]
    later_corrections = [(*row[:4], 0.5, 0) for row in history[-3:]]
    export_df = create_df(spark, "daily_sales", history)
    for day, rows in enumerate([corrections, later_corrections], 5):
        updates_df = create_df(
            spark,
            "sales_updates",
            [(100 * day + n, august_at(day), *row) for n, row in enumerate(rows)],
        )
        refreshed_df = refresh_saved_means(folder, export_df, updates_df).means()
    latest_by_id = {row[0]: row for row in history + corrections + later_corrections}
    assert_matches_sql(
        refreshed_df,
        hierarchy_means_sql(HISTORY),
        write_tables(tmp_path / "in", daily_sales=latest_by_id.values()),
    )


@pytest.mark.parametrize(
    "name", "history_upsert incremental_means_refresh incremental_lag_refresh".split()
)
def test_job_detects_newer_export(spark, tmp_path, folder, name):
    job = getattr(refresh, name)
    updates = [(1, august_at(3), *make_series_rows([2.0])[0])]
    job(
        spark,
        write_tables(
            tmp_path / "in", daily_sales=make_series_rows([11.0]), sales_updates=updates
        ),
        folder.path,
    )
    data_dir = write_tables(tmp_path / "in", daily_sales=make_series_rows([2.0, 5.0]))
    assert_matches_sql(
        job(spark, data_dir, folder.path), getattr(refresh_sql, name.upper()), data_dir
    )


def test_reforecast_detects_new_requests_and_newer_export(spark, tmp_path, folder):
    requests = [(day, august(day), 1, "A", 0) for day in (25, 20, 26)]
    initial_tables = {
        "daily_sales": make_series_rows([3.0]),
        "forecast_requests": requests[:1],
        "sales_updates": [],
    }
    for tables in (
        initial_tables,
        {"forecast_requests": requests},
        {"daily_sales": make_series_rows([3.0, 9.0])},
    ):
        data_dir = write_tables(tmp_path / "in", **tables)
        result_df = refresh.rolling_reforecast(spark, data_dir, folder.path)
        assert_matches_sql(result_df, refresh_sql.ROLLING_REFORECAST, data_dir)
