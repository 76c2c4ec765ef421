"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from shelfcast.operators.ordered import GROUP_LIMIT_SETTING
from shelfcast.session import build_session
from shelfcast.sources.location import Location
from tests.awkward_data import generate_edge_case_tables
from tests.tables import settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            # A time zone with daylight saving and a half-hour offset exposes any dependence on local time.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest provided dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small tables covering all supported input edge cases and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def no_history_dir(tmp_path_factory) -> str:
    """Write a dataset with requests, updates and submissions, leaving the history and all other tables empty."""
    populated_tables = ("forecast_requests", "sales_updates", "submitted_forecasts")
    tables = {
        name: rows if name in populated_tables else []
        for name, rows in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("no_history"), **tables)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    """Return an output location that doesn't exist yet."""
    return Location(spark, tmp_path / "out")


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_group_size(request, spark):
    """Run a test with the default group size limit, then with one that makes nearly every group too large for a task."""
    with settings(
        spark, {GROUP_LIMIT_SETTING: "3"} if request.param == "sliced groups" else {}
    ):
        yield
