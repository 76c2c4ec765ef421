"""Tests for end-to-end shuffle volume with automatic broadcast joins disabled."""

import math

import pytest

from shelfcast.operators import lags
from shelfcast.operators.submissions import validate_and_score
from shelfcast.plans import refresh, refresh_sql
from shelfcast.sources import id_sieve
from shelfcast.sources.logged_files import read_logged_files
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.plans import NO_BROADCAST_CONF, shuffled_rows
from tests.tables import (
    august,
    august_at,
    create_df,
    make_series_rows,
    settings,
    write_tables,
)

HISTORY = [
    row
    for store in range(1, 21)
    for row in make_series_rows(map(float, range(300)), store, first_day=-299)
]


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write the history with updates that add one day to every series and correct the oldest row."""
    reported_rows = [
        HISTORY[0],
        *((10**6 + store, august(1), store, "A", 2.0, 0) for store in range(1, 21)),
    ]
    updates = [
        (update_id, august_at(2), *row) for update_id, row in enumerate(reported_rows)
    ]
    return write_tables(
        tmp_path_factory.mktemp("long"),
        daily_sales=HISTORY,
        sales_updates=updates,
        inbound_files=[],
    )


def test_lag_refresh_shuffles_history_only_for_initial_build(spark, data_dir):
    with shuffled_rows(spark) as row_counts:
        result_df = refresh.incremental_lag_refresh(spark, data_dir)
    assert sum(row_counts) < 1.5 * len(HISTORY)
    assert_matches_sql(result_df, refresh_sql.INCREMENTAL_LAG_REFRESH, data_dir)


def test_saturated_prefilters_do_not_change_lags(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(id_sieve, "SIEVE_WORDS", 1)
    monkeypatch.setattr(lags, "_SERIES_CELLS", 1)
    result_df = refresh.incremental_lag_refresh(spark, awkward_dir)
    assert_matches_sql(result_df, refresh_sql.INCREMENTAL_LAG_REFRESH, awkward_dir)


def test_validate_and_score_shuffles_logged_file_rows_once(spark, folder):
    lines = [f"{row_id},3" for row_id in range(500)]
    first_lines_by_case = {
        "short": [],
        "twice": ["0,3", "1,3"],
        "unknown": ["0,3", "-1,3"],
        "blank": ["0,"],
        "right": ["0,3"],
    }
    files = {name: folder / f"{name}.csv" for name in first_lines_by_case}
    for name, first_lines in first_lines_by_case.items():
        files[name].write_text("\n".join(["id,sales", *first_lines, *lines[1:]]))
    paths_df = create_df(spark, "submission_path string", zip(files))
    actuals_df = spark.range(9).selectExpr("id", "1D AS sales")
    with shuffled_rows(spark) as row_counts:
        results = validate_and_score(
            paths_df, read_logged_files(spark, files), spark.range(500), actuals_df
        ).collect()
    assert sum(row_counts) < 1.5 * len(files) * len(lines)
    rejected = [
        (name, 499 + len(first_lines), False, 0, None)
        for name, first_lines in first_lines_by_case.items()
        if name != "right"
    ]
    assert_same_rows(results, [*rejected, ("right", 500, True, 9, math.log(2))])


def test_means_refresh_does_not_shuffle_history(spark, data_dir):
    with shuffled_rows(spark) as row_counts:
        result_df = refresh.incremental_means_refresh(spark, data_dir)
    assert max(row_counts) < len(HISTORY) / 4
    assert_matches_sql(result_df, refresh_sql.INCREMENTAL_MEANS_REFRESH, data_dir)
