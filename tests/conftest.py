import os

import pytest

from tests.odd_tables import write_edge_case_tables
from tillbook.session import build_session, configured

# The tests run many query plans on small data, where JIT optimisation costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


def sample_data_dir(scale_factor):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving; results must not depend on the time zone."""
    session = build_session(
        "tillbook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/London",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), seed=1, scale=0)


@pytest.fixture(params=["medium_tables", "odd_tables"])
def each_tables(request):
    """Run a test against both the realistic and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable partition coalescing and auto-broadcast joins so groups span partitions even on small data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield
