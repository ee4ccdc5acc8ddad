"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from funnelcast.plans.storage import SMALL_TABLE_SETTING
from funnelcast.session import build_session
from tests.odd_data import write_with_edge_cases


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone with DST to expose results that depend on the session time zone.
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset large enough to evaluate model quality."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the smallest sample dataset, with edge-case rows added to each table."""
    output_dir = tmp_path_factory.mktemp("tables")
    write_with_edge_cases(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), output_dir
    )
    return str(output_dir)


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code path, with multiple partitions and Arrow batches."""
    conf = {
        SMALL_TABLE_SETTING: "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")
