"""Shared fixtures for the Spark session and test data folders."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from semestra.operators import sizing
from semestra.session import build_session, settings
from semestra.sources.namespace import Namespace
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

# Tests run thousands of tiny jobs, too short to benefit from the JVM's optimising compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "semestra tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={work_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            # Fail on an implicit cross join in any step of a job.
            "spark.sql.crossJoin.enabled": "false",
            # Use a time zone with DST to expose accidental timestamp conversions.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(work_dir / "checkpoints"))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def no_real_database(monkeypatch):
    for name in ("DB_URL", "DB_HOST", "DB_USER", "DB_PASSWORD"):
        monkeypatch.delenv(name, raising=False)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def namespace(spark, tmp_path):
    return Namespace(spark, str(tmp_path / "namespace"))


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written as Parquet during the test, including intermediate tables."""
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured_dfs


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins so that every operator takes its large-table code path."""
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def tasks_are_tiny(spark, monkeypatch):
    """Size tasks at 100 shuffled rows or 16 KiB of input, and disable AQE partition coalescing."""
    monkeypatch.setattr(sizing, "TASK_ROWS", 100)
    monkeypatch.setattr(sizing, "TASK_FILE_BYTES", 2**14)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
