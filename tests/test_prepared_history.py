"""Tests that bucketing and partitioning the history reduces shuffles and scans without changing results."""

from datetime import date
from unittest import mock

import pytest

from shelfcast.operators.ordered import GROUP_LIMIT_SETTING
from shelfcast.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
)
from shelfcast.plans.prepared import prepare_history, prepared_history_job
from shelfcast.plans.prepared_sql import PREPARED_HISTORY_JOB
from shelfcast.sources import bucketed_table
from shelfcast.sources.counted_writes import Counts
from shelfcast.sources.dataset import Dataset
from shelfcast.sources.location import Location
from shelfcast.sources.prepared_history import PreparedHistory
from tests.awkward_data import generate_edge_case_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.plans import (
    NO_BROADCAST_CONF,
    FULL_PATHS_CONF,
    get_executed_plan,
    count_scanned_files,
    get_operators_after_scans,
)
from tests.tables import (
    august,
    make_series_rows,
    settings,
    stopped_before_publishing,
    write_tables,
)

DAYS = range(-60, 16)
REGULAR_ROWS = [
    (
        1000 * store + day,
        august(day),
        store,
        "A",
        None if day % 25 == 0 else float(store * day % 7),
        day % 2,
    )
    for store in range(1, 13)
    for day in DAYS
]
# One skewed series holds over a third of all rows; another has a two-month gap before the holdout.
OVERSIZED_SERIES_ROWS = [
    (10**6 + 10 * day + n, august(day), 99, "A", float(n + day), None)
    for day in DAYS
    for n in range(7)
]
HISTORY = [
    *REGULAR_ROWS,
    *OVERSIZED_SERIES_ROWS,
    (1, august(-60), 50, "A", 5.0, 0),
    (2, august(9), 50, "A", 6.0, 0),
]
LARGE_DATA_CONF = {GROUP_LIMIT_SETTING: "100", **NO_BROADCAST_CONF, **FULL_PATHS_CONF}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("history"), daily_sales=HISTORY)


@pytest.fixture(scope="module")
def loaded(spark, data_dir, tmp_path_factory) -> Location:
    """Return an output location containing the history in three buckets and three monthly partitions."""
    output = Location(spark, tmp_path_factory.mktemp("loaded") / "it's here")
    with settings(spark, LARGE_DATA_CONF), mock.patch.object(
        bucketed_table, "MIN_BUCKET_ROWS", 400
    ):
        prepare_history(Dataset(spark, data_dir), output)
    return output


def test_load_records_row_and_null_counts_for_regular_and_oversized_series(
    spark, loaded
):
    null_counts = {
        "id": 0,
        "date": 0,
        "store_nbr": 0,
        "family": 0,
        "sales": 36,
        "onpromotion": len(OVERSIZED_SERIES_ROWS),
    }
    assert Dataset(spark, loaded.path).recorded_counts("daily_sales") == Counts(
        len(HISTORY), null_counts
    )


def test_lags_shuffle_only_oversized_series(spark, data_dir, loaded):
    with settings(spark, LARGE_DATA_CONF):
        lagged_df = features.lag_features(spark, loaded.path)
        (operators,) = get_operators_after_scans(
            get_executed_plan(lagged_df), "/ordinary"
        )
        assert "Window" in operators and "Exchange" not in operators
        assert_matches_sql(lagged_df, features_sql.LAG_FEATURES, data_dir)


def test_job_reuses_prepared_table_without_shuffle_before_window(
    spark, data_dir, loaded
):
    with settings(spark, LARGE_DATA_CONF), mock.patch.object(
        PreparedHistory, "write", side_effect=AssertionError
    ):
        result_df = prepared_history_job(spark, data_dir, loaded.path)
        lag_branches = [
            ops
            for ops in get_operators_after_scans(
                get_executed_plan(result_df), "/ordinary"
            )
            if "Window" in ops
        ]
        assert len(lag_branches) == 2 and not any(
            "Exchange" in ops[: ops.index("Window")] for ops in lag_branches
        )
        assert_matches_sql(result_df, PREPARED_HISTORY_JOB, data_dir)


@pytest.mark.parametrize(
    ("start", "months"),
    [(august(1), [2, 1]), (august(-10), [2, 2]), (date(2018, 1, 1), [3, 0])],
)
def test_holdout_split_prunes_month_partitions(spark, loaded, start, months):
    history = PreparedHistory.load(loaded / "daily_sales")
    assert [
        count_scanned_files(split_df) for split_df in history.parts()[0].split(start)
    ] == [3 * count for count in months]
    for split_df, is_holdout in zip(history.split(start), (False, True)):
        assert_same_rows(
            split_df, [row for row in HISTORY if (row[1] >= start) == is_holdout]
        )


def test_holdout_error_breakdown_prunes_partitions(spark, data_dir, loaded):
    with settings(spark, FULL_PATHS_CONF):
        breakdown_df = evaluation.holdout_error_breakdown(spark, loaded.path)
        filters = [
            scan.partition("]")[0]
            for scan in get_executed_plan(breakdown_df).split("PartitionFilters: ")[1:]
        ]
    assert filters and all("201708" in condition for condition in filters)
    assert_matches_sql(breakdown_df, evaluation_sql.HOLDOUT_ERROR_BREAKDOWN, data_dir)


@pytest.fixture(scope="module")
def loaded_awkward_dir(spark, awkward_dir, tmp_path_factory) -> str:
    """Return a directory containing the edge-case tables, with the history in its prepared layout."""
    auxiliary_tables = {
        name: rows
        for name, rows in generate_edge_case_tables().items()
        if name != "daily_sales"
    }
    prepared_dir = write_tables(
        tmp_path_factory.mktemp("loaded_awkward"), **auxiliary_tables
    )
    prepare_history(Dataset(spark, awkward_dir), Location(spark, prepared_dir))
    return prepared_dir


def get_history_partition_filters(df) -> list[str]:
    """Return the partition filters for each scan of the bucketed history."""
    scans = [
        line
        for line in get_executed_plan(df).splitlines()
        if "FileScan" in line and "/ordinary" in line
    ]
    return [scan.partition("PartitionFilters: ")[2].partition("]")[0] for scan in scans]


@pytest.mark.parametrize(
    ("job", "sql", "first_month"),
    [
        (
            evaluation.holdout_comparison_job,
            evaluation_sql.HOLDOUT_COMPARISON_JOB,
            201708,
        ),
        (
            evaluation.rolling_origin_backtest,
            evaluation_sql.ROLLING_ORIGIN_BACKTEST,
            201705,
        ),
        (evaluation.hierarchy_ablation, evaluation_sql.HIERARCHY_ABLATION, 201708),
    ],
    ids=["comparison", "backtest", "ablation"],
)
def test_scoring_scans_only_evaluated_months(
    spark, awkward_dir, loaded_awkward_dir, job, sql, first_month
):
    with settings(spark, FULL_PATHS_CONF):
        scores_df = job(spark, loaded_awkward_dir)
        filters = get_history_partition_filters(scores_df)
    scoring_filters = [
        condition for condition in filters if "< 201708" not in condition
    ]
    assert scoring_filters and all(
        f">= {first_month}" in condition for condition in scoring_filters
    )
    assert_matches_sql(scores_df, sql, awkward_dir)


def test_forecast_intervals_match_sql_on_prepared_history(
    spark, awkward_dir, loaded_awkward_dir
):
    intervals_df = forecasts.forecast_intervals(spark, loaded_awkward_dir)
    assert_matches_sql(intervals_df, forecasts_sql.FORECAST_INTERVALS, awkward_dir)


def test_recursive_forecast_scans_recent_and_older_partitions_separately(
    spark, awkward_dir, loaded_awkward_dir
):
    with settings(spark, FULL_PATHS_CONF):
        state_df = forecasts.forecast_start_state(spark, loaded_awkward_dir)
        filters = get_history_partition_filters(state_df)
    assert filters and all(
        ">= 201707" in condition or "<= 201707" in condition for condition in filters
    )
    assert_matches_sql(state_df, forecasts_sql.FORECAST_START_STATE, awkward_dir)
    forecast_df = forecasts.recursive_forecast(spark, loaded_awkward_dir)
    assert_matches_sql(forecast_df, forecasts_sql.RECURSIVE_FORECAST, awkward_dir)


def test_bucketing_is_restored_when_table_is_missing_from_catalog(
    spark, data_dir, loaded
):
    table_name = (
        get_executed_plan(Dataset(spark, loaded.path).history)
        .split("spark_catalog.")[1]
        .partition("[")[0]
    )
    # The table is external, so dropping it removes the catalog entry but keeps the data files.
    spark.sql(f"DROP TABLE {table_name}")
    with settings(session := spark.newSession(), LARGE_DATA_CONF):
        result_df = prepared_history_job(
            session, loaded.path, holdout_start=august(-10)
        )
        assert (
            "Exchange"
            not in get_operators_after_scans(get_executed_plan(result_df), "/ordinary")[
                0
            ]
        )
        assert_matches_sql(
            result_df,
            PREPARED_HISTORY_JOB.replace("2017-08-01", str(august(-10))),
            data_dir,
        )


def test_reload_overwrites_history_unless_interrupted(spark, tmp_path, folder):
    def load_history(rows):
        return prepare_history(
            Dataset(spark, write_tables(tmp_path / "in", daily_sales=rows)), folder
        )

    load_history(make_series_rows([1.0]))
    with stopped_before_publishing(folder.path):
        load_history(make_series_rows([2.0, 3.0]))
    assert_same_rows(Dataset(spark, folder.path).history, make_series_rows([1.0]))
    assert_same_rows(
        load_history(make_series_rows([2.0, 3.0])).read(), make_series_rows([2.0, 3.0])
    )
