"""Tests that every job with a DuckDB reference query returns the same result as that query."""

import importlib
import importlib.util

import pytest

from shelfcast.cli import batch_jobs
from shelfcast.operators.ordered import GROUP_LIMIT_SETTING
from shelfcast.session import run_concurrently
from tests.comparison import assert_matches_sql


def find_reference_sql(job) -> str | None:
    """Return the SQL constant named after ``job`` from its sibling ``_sql`` module, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


@pytest.fixture(scope="module")
def cases(spark, sample_dir, awkward_dir, no_history_dir):
    """Map case names to (session, input directory). The edge-case session forces large-table and large-group plans."""
    large_data_session = spark.newSession()
    large_data_session.conf.set(GROUP_LIMIT_SETTING, "50")
    large_data_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return {
        "sample data": (spark, sample_dir),
        "awkward data with the plans of a large run": (large_data_session, awkward_dir),
        "data without history": (spark, no_history_dir),
    }


@pytest.mark.parametrize(
    "job", [job for job in batch_jobs().values() if find_reference_sql(job)]
)
def test_result_matches_reference_sql(spark, cases, job):
    def check_case(case_name: str) -> None:
        session, data_dir = cases[case_name]
        try:
            assert_matches_sql(
                job(session, data_dir), find_reference_sql(job), data_dir
            )
        except Exception as error:
            error.add_note(f"on {case_name}")
            raise

    run_concurrently(spark, check_case, cases)
