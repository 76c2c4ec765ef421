"""Tests for table storage and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfcast.session import run_jobs_concurrently
from shelfcast.sources import bucketed_table, stored_table
from shelfcast.sources.commits import (
    require_latest_commit,
    new_commit,
    list_superseded_folders,
)
from shelfcast.sources.corrected_table import CorrectedTable
from shelfcast.sources.counted_writes import Counts
from shelfcast.sources.location import Location
from shelfcast.sources.scratch import materialize, materialize_job, new_scratch_folder
from shelfcast.sources.stored_table import StoredTable
from tests.comparison import assert_same_rows
from tests.plans import (
    NO_BROADCAST_CONF,
    FULL_PATHS_CONF,
    get_executed_plan,
    get_operators_after_scans,
)
from tests.tables import create_df, settings, stopped_before_publishing


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "id bigint, name string", rows)


def test_read_before_first_write_raises(folder):
    assert not StoredTable(folder).exists()
    with pytest.raises(FileNotFoundError, match="nothing has been stored"):
        StoredTable(folder).read()


def test_replace_keeps_previous_snapshot_readable(folder, pairs):
    table = StoredTable(folder)
    previous_df = table.replace(pairs((1, "old")))
    table.replace(pairs((2, "new")))
    assert_same_rows(table.read(), [(2, "new")])
    assert_same_rows(previous_df, [(1, "old")])


def test_uncommitted_write_is_not_visible_and_can_be_retried(folder, pairs):
    table = StoredTable(folder)
    table.replace(pairs((1, "old")))
    with stopped_before_publishing(folder.path):
        table.replace(pairs((2, "new")))
    assert_same_rows(table.read(), [(1, "old")])
    table.replace(pairs((2, "new")))
    assert_same_rows(table.read(), [(2, "new")])


def test_append_keeps_duplicates_and_matches_columns_by_name(spark, folder, pairs):
    table = StoredTable(folder)
    table.add(pairs((1, "a")))
    table.add(pairs((1, "a")))
    table.add(create_df(spark, "extra int, id bigint", [(9, 2)]))
    assert_same_rows(table.read(), [(1, "a", None), (1, "a", None), (2, None, 9)])


def test_append_rejects_column_type_change(spark, folder, pairs):
    table = StoredTable(folder)
    table.add(pairs((1, "a")))
    with pytest.raises(ValueError, match="name:string, not name:double"):
        table.add(create_df(spark, "id bigint, name double", [(2, 0.5)]))
    assert_same_rows(table.read(), [(1, "a")])


def test_append_with_same_tag_skips_write_and_returns_original_rows(folder, pairs):
    table = StoredTable(folder)
    table.add(pairs((1, "first")), tag="batch 0")
    assert_same_rows(table.add(pairs((1, "replayed")), tag="batch 0"), [(1, "first")])
    assert_same_rows(table.read(), [(1, "first")])


def test_appends_are_compacted(folder, pairs, monkeypatch):
    monkeypatch.setattr(stored_table, "MERGE_AFTER", 2)
    table = StoredTable(folder)
    for row_id in range(7):
        assert_same_rows(table.add(pairs((row_id, "a"))), [(row_id, "a")])
    assert_same_rows(table.read(), [(row_id, "a") for row_id in range(7)])
    active = {Path(file).parent.name for file in table.read().inputFiles()}
    folders = {name for name in folder.child_names() if not name.endswith(".json")}
    assert (
        len(active) == 3
        and {stale.name for stale in list_superseded_folders(folder)}
        == folders - active
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, None), (None, "a")]])
def test_counted_write_records_row_and_null_counts(folder, pairs, rows):
    StoredTable(folder, counted=True).replace(pairs(*rows).repartition(2))
    assert require_latest_commit(folder).counts() == Counts(
        len(rows), {"id": len(rows) // 3, "name": 2 * len(rows) // 3}
    )


def with_name_column(ids_df, name: str):
    return ids_df.selectExpr("id", f"'{name}' AS name")


def test_corrections_across_buckets_do_not_rewrite_or_shuffle_originals(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(bucketed_table, "MIN_BUCKET_ROWS", 400)
    table = CorrectedTable(folder)
    table.start(with_name_column(spark.range(1600), "old"))
    original_files = set(table.both()[0].inputFiles())
    table.correct(with_name_column(spark.range(0, 1700, 50), "scattered"))
    correction_files = set(table.both()[1].inputFiles())
    correction_df = table.correct(with_name_column(spark.range(500, 501), "one"))

    assert (
        len(original_files) == 4 and set(table.both()[0].inputFiles()) == original_files
    )
    assert (
        len(correction_files) == 5
        and len(correction_files - set(table.both()[1].inputFiles())) == 1
    )
    with settings(spark, NO_BROADCAST_CONF | FULL_PATHS_CONF):
        for df in (table.read(), table.find(correction_df)):
            (operators,) = get_operators_after_scans(
                get_executed_plan(df), "/originals"
            )
            assert "SortMergeJoin" in operators and "Exchange" not in operators
    expected = (
        dict.fromkeys(range(1600), "old")
        | dict.fromkeys(range(0, 1700, 50), "scattered")
        | {500: "one"}
    )
    assert_same_rows(table.read(), expected.items())
    assert_same_rows(table.find(spark.range(499, 501)), [(499, "old"), (500, "one")])


def test_second_concurrent_commit_fails(folder):
    with pytest.raises(FileExistsError), new_commit(folder), new_commit(folder):
        pass


def test_partitioned_commits_preserve_column_order_even_when_empty(spark, folder):
    table = StoredTable(folder, partition_by=["side"])
    assert table.add(create_df(spark, "side string, id bigint", [])).columns == [
        "side",
        "id",
    ]
    table.add(create_df(spark, "side string, id bigint", [("a", 1), ("b", 2)]))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_completed_job_deletes_only_its_own_scratch_tables(spark):
    existing_df = materialize(spark.range(2))
    job_dfs = []

    def job():
        job_dfs.extend(run_jobs_concurrently(spark, lambda: materialize(existing_df)))
        return job_dfs[0].union(existing_df)

    assert_same_rows(materialize_job(spark, job), zip([0, 0, 1, 1]))
    assert existing_df.count() == 2 and not any(
        Location(spark, file).exists() for file in job_dfs[0].inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")
