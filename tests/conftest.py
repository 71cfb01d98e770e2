"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from smeltery.session import build_session
from smeltery.sources.warehouse import Warehouse
from tests.helpers import SALTED_JOINS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def many_tasks(spark):
    """Disable AQE coalescing so that shuffle partitions stay separate, as with large data."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(params=["broadcast", "salted"])
def join_strategy(request, spark):
    """Run a test with broadcast joins (small lookups) and salted joins (large, skewed lookups)."""
    with settings(spark, SALTED_JOINS if request.param == "salted" else {}):
        yield request.param
