"""Shared fixtures for Spark sessions and input data directories."""

from __future__ import annotations

import os

import pytest

from tests.awkward import make_edge_case_tables
from tests.support import write_tables
from tremorgrid.operators import partners, range_totals, subdivision
from tremorgrid.session import build_session

# On tables this small, the optimising JIT compiler and the concurrent garbage collector cost more than they save.
SHORT_JOB_JVM_FLAGS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
)


@pytest.fixture(scope="session")
def spark():
    # Use an unusual default charset and time zone on purpose: results must not depend on either.
    settings = {
        "spark.driver.extraJavaOptions": f"-Dfile.encoding=US-ASCII {SHORT_JOB_JVM_FLAGS}",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session without partition coalescing or auto-broadcast joins, so small inputs behave like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def small_splits(spark):
    """Return a session with input splits of a few lines and even smaller Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    session.conf.set("spark.sql.files.maxPartitionNum", 8)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


@pytest.fixture
def deep_trees(monkeypatch):
    """Lower the cell and queue size thresholds so that small test inputs exercise the deeper search paths."""
    monkeypatch.setattr(subdivision, "FEW_CANDIDATES", 6)
    monkeypatch.setattr(subdivision, "FEW_POINTS", 20)
    monkeypatch.setattr(subdivision, "FEW_PAIRS", 500)
    monkeypatch.setattr(range_totals, "FEW_ITEMS", 12)
    monkeypatch.setattr(range_totals, "FEW_PAIRS", 500)
    monkeypatch.setattr(partners, "FEW_CANDIDATES", 4)
    monkeypatch.setattr(partners, "FEW_PAIRS", 500)


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
