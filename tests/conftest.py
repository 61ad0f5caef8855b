from __future__ import annotations

import os

import pytest

from starboard.session import build_session, configured
from starboard.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins, so that joins are planned as they are for large tables on a cluster."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing, so that partition skew can be measured on small shuffles."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Run a test on the sample tables with broadcast joins, then on the edge-case tables with shuffle joins."""
    if request.param == "awkward":
        request.getfixturevalue("without_broadcast")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse whose path contains glob and URL special characters."""
    return Warehouse.create(spark, str(tmp_path / "star [100%]"))
