"""Fixtures for the corpus tests."""

import random

import pytest

from orderloom.llm.frames import BROADCAST_BYTES_SETTING
from orderloom.session import session_settings


@pytest.fixture
def draw():
    """Return a seeded random number generator."""
    return random.Random(0)


@pytest.fixture
def sample_dir(data_root):
    """Return the sample data directory for scale factor 0.01."""
    return str(data_root / "sf0.01")


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to exercise the join strategies used on a large corpus."""
    settings = {
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
