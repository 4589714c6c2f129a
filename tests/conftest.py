"""Shared test fixtures."""

import os
from pathlib import Path

import pytest

from orderloom.operators.timeline import HOT_KEY_ROWS_SETTING
from orderloom.session import build_session, session_settings
from tests.awkward import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    """Yield a local SparkSession in a DST time zone. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # On tiny tables, compilation takes longer than execution.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a data directory of small tables with nulls, ties, duplicates and malformed values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["whole", "sliced"])
def slicing(request, spark):
    """Run a test without hot-key slicing, then with a threshold that slices all but tiny keys."""
    settings = {HOT_KEY_ROWS_SETTING: "8"} if request.param == "sliced" else {}
    with session_settings(spark, settings):
        yield
