"""Session-scoped fixtures: a shared Spark session and three test data directories."""

import os
from pathlib import Path

import pytest

from earshot.session import build_session
from tests.sample_data import TABLES
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "earshot tests",
        {
            # Use all cores and retry a failed task once.
            "spark.master": "local[*,2]",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            # A half-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
            # Fail any test that runs an implicit cross join.
            "spark.sql.crossJoin.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def generated_tables() -> Path:
    """The folder that holds the generated tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("sample"), **TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
