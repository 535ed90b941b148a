from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from shelflife.operators.skew import HOT_KEY_ROWS_SETTING
from shelflife.session import build_session
from shelflife.warehouse import Warehouse
from tests.awkward_data import write_edge_case_data
from tests.support import session_settings

# Every Hypothesis example runs Spark jobs, so use a few examples that each cover many cases.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "shelflife-tests",
        local_cores=8,
        settings={
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[8,2]",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    """Return a directory of small edge-case datasets with many nulls, ties and conflicts."""
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def tiny_hot_keys(spark):
    """Lower the hot key threshold so that keys with more than a few rows trigger skew handling."""
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "8"}):
        yield
