"""Spark session and dataset fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from cotaste.scaling.budgets import (
    BROADCAST_BYTES_KEY,
    PARTITION_BYTES_KEY,
    TASK_ROWS_KEY,
    TASKS_PER_CORE_KEY,
)
from cotaste.session import get_local_session
from tests.odd_tables import write_edge_case_tables
from tests.support import Dataset


@pytest.fixture(scope="session")
def spark():
    session = get_local_session(cores=4, memory="4g")
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """A session with non-default SQL settings and thresholds low enough to treat small tables as large and skewed."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, "900")
    session.conf.set(TASK_ROWS_KEY, "60")
    session.conf.set(TASKS_PER_CORE_KEY, "1")
    session.conf.set(PARTITION_BYTES_KEY, "8000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), keep_rows=False)


@pytest.fixture(scope="session")
def datasets(spark, cramped, sample_dir, medium_dir, odd_dir, empty_dir):
    """Datasets by name. Regular and empty tables use the default plans; edge-case tables use the large-data plans."""
    return {
        "sample": Dataset(spark, sample_dir),
        "medium": Dataset(spark, medium_dir),
        "odd": Dataset(cramped, odd_dir),
        "empty": Dataset(spark, empty_dir),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def dataset(request, datasets):
    return datasets[request.param]


@pytest.fixture(scope="module")
def started(request, datasets, tmp_path_factory):
    """Futures for the queries of a module's selected tests, run concurrently because small Spark jobs are mostly idle."""
    pool, futures = ThreadPoolExecutor(5), {}
    for item in request.session.items:
        if item.module is request.module and "outcome" in item.fixturenames:
            dataset = datasets[item.callspec.params["dataset"]]
            query = item.callspec.params["query"]
            futures[item.name] = pool.submit(
                dataset.outcome, query, tmp_path_factory.mktemp("out")
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, started, query, dataset):
    """The result of running the test's ``query`` on its ``dataset``."""
    return started[request.node.name].result()
