from concurrent.futures import ThreadPoolExecutor

import pytest

from holdshort.operators.joins import BROADCAST_LIMIT_SETTING
from holdshort.session import build_session
from holdshort.sources.tables import read_table
from tests.helpers import get_data_dir, session_setting
from tests.odd_rows import copy_with_edge_cases

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.default.parallelism": "3",
    "spark.driver.memory": "4g",
    # Tests run many short jobs, so the JVM's C1 JIT compiler is sufficient.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Return a copy of the smallest test dataset with edge-case rows and hot keys added."""
    return copy_with_edge_cases(
        get_data_dir("sf0.001"), tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def flights(spark, data_dir):
    return read_table(spark, data_dir, "flights")


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    """Submit the module's QUERIES to a thread pool and yield a getter for their Arrow results."""
    pool = ThreadPoolExecutor(4)
    futures = {
        query: pool.submit(lambda query=query: query(spark, data_dir).toArrow())
        for query in request.module.QUERIES
    }
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones do."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@pytest.fixture
def no_broadcasts(spark):
    """Disable size-based broadcast joins."""
    with (
        session_setting(spark, BROADCAST_LIMIT_SETTING, "0"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield
