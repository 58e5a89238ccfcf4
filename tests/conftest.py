"""Fixtures shared by all tests."""

from __future__ import annotations

import os
import uuid

import pytest

from spinmart.session import build_session, temporary_settings
from spinmart.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving, since results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, so per-job overhead dominates the runtime.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to exercise the salted join path."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse at a path that needs escaping in URIs and SQL."""
    return Warehouse(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "the team's 100% warehouse")
    )


@pytest.fixture(scope="session")
def small_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_folder():
    """Return the path to a dataset with enough users to evaluate model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["small", "awkward"])
def any_folder(request):
    """Parametrize over the small dataset with default settings and the edge-case dataset without broadcast joins."""
    if request.param == "awkward":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(f"{request.param}_folder")
