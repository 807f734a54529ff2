import os
from pathlib import Path

import pytest

from airshed.operators import joins, large_groups
from airshed.session import build_session
from airshed.sources import us_defaults
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # On tiny inputs the optimizing JIT compiler (C2) costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        " -Xmn256m -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages",
        # Prevent executors from importing the package from the working directory, which would fail on a cluster.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def small_dir(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(spark, data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def catalog(spark):
    return us_defaults.catalog(spark)


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force every lookup join onto the non-broadcast code path used for large tables."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Treat all but the smallest groups as too large for one task."""
    monkeypatch.setattr(large_groups, "ROWS_PER_TASK", 2)
