"""Shared fixtures for the Spark session, test datasets and query results.

Most tests spend their time waiting on small Spark jobs, so independent tests run concurrently.
"""

import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import is_hypothesis_test
from pyspark.sql import SparkSession

from gridloom import settings
from gridloom.session import build_session
from tests import odd_tables
from tests.frames import sorted_rows

DATASET_NAMES = ("sample", "odd", "empty")

# These options force the query plans for large, skewed data even on tiny inputs.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    settings.LOOKUP_CHUNK_ROWS.key: 3,
    settings.PAIR_CHUNK_ROWS.key: 2,
    settings.HUB_DEGREE.key: 2,
    settings.DENSE_VERTICES.key: 3,
    settings.STORE_FILE_BYTES.key: 1,
}
# Fixtures that only set session configuration.
PLAN_FIXTURES = {"large_data_plans": LARGE_DATA_CONF}


@dataclass(frozen=True)
class QueryResult:
    """The result of running one query on one dataset."""

    is_sample: bool
    data_dir: str
    output_dir: str
    table: pa.Table

    @property
    def rows(self) -> list[tuple]:
        return sorted_rows(zip(*self.table.to_pydict().values()))

    def written(self, name: str) -> list[tuple]:
        """Return the sorted rows of an output table written by the query."""
        return sorted_rows(
            zip(*pq.read_table(f"{self.output_dir}/{name}").to_pydict().values())
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    options = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # The tests run thousands of tiny jobs, so these options trade throughput for latency.
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.buffer.pageSize": "2m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("gridloom tests", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large_data_plans(spark) -> Iterator[None]:
    with settings.overriding(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small_plans", "large_plans"])
def either_plan(request) -> None:
    """Run a test with both the small-data and the large-data query plans."""
    if request.param == "large_plans":
        request.getfixturevalue("large_data_plans")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_data_folder(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=DATASET_NAMES)
def run(request, query_runs) -> QueryResult:
    """Return the result of the query in the test's ``result`` marker, parametrized by dataset."""
    return query_runs[request.node.nodeid].result()


@pytest.fixture(scope="session", autouse=True)
def query_runs(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Start the queries of all selected tests in the background, as they mostly wait on small jobs.

    Each dataset has its own thread and session. The edge-case dataset (``odd``) uses the large-data
    plans.
    """
    sessions = {dataset: spark.newSession() for dataset in DATASET_NAMES}
    thread_pools = {
        dataset: ThreadPoolExecutor(max_workers=1) for dataset in DATASET_NAMES
    }
    for key, value in LARGE_DATA_CONF.items():
        sessions["odd"].conf.set(key, value)

    def run_query(
        query: Callable, dataset: str, data_dir: str, output_dir: str
    ) -> QueryResult:
        writes_files = "output_dir" in inspect.signature(query).parameters
        df = query(sessions[dataset], data_dir, *([output_dir] if writes_files else []))
        return QueryResult(dataset == "sample", data_dir, output_dir, df.toArrow())

    futures = {}
    for test in request.session.items:
        if marker := test.get_closest_marker("result"):
            dataset = test.callspec.params["run"]
            paths = request.getfixturevalue(f"{dataset}_dir"), str(
                tmp_path_factory.mktemp("output")
            )
            futures[test.nodeid] = thread_pools[dataset].submit(
                run_query, marker.kwargs["of"], dataset, *paths
            )
    yield futures
    for thread_pool in thread_pools.values():
        thread_pool.shutdown(cancel_futures=True)


def is_independent(test: pytest.Function) -> bool:
    """Return whether a test needs only a session and directories, and so can run concurrently."""
    direct_params = get_test_params(test).keys() - {"either_plan", "run"}
    required_fixtures = (
        inspect.signature(test.function).parameters.keys() - direct_params
    )
    safe_fixtures = {
        "spark",
        "tmp_path",
        *PLAN_FIXTURES,
        *(f"{dataset}_dir" for dataset in DATASET_NAMES),
    }
    return (
        "spark" in required_fixtures
        and required_fixtures <= safe_fixtures
        and not is_hypothesis_test(test.function)
    )


def get_test_params(test: pytest.Function) -> dict:
    return test.callspec.params if hasattr(test, "callspec") else {}


@pytest.fixture(scope="session", autouse=True)
def independent_runs(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Submit the independent tests to a thread pool, each with its own Spark session."""
    thread_pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for test in filter(is_independent, request.session.items):
        kwargs = {"spark": spark.newSession(), **get_test_params(test)}
        for name in inspect.signature(test.function).parameters.keys() - kwargs.keys():
            if name in PLAN_FIXTURES:
                kwargs[name] = None
                for option in PLAN_FIXTURES[name].items():
                    kwargs["spark"].conf.set(*option)
            elif name == "tmp_path":
                kwargs[name] = tmp_path_factory.mktemp("test")
            else:
                kwargs[name] = request.getfixturevalue(name)
        futures[test.nodeid] = thread_pool.submit(test.function, **kwargs)
    yield futures
    thread_pool.shutdown(cancel_futures=True)


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    """Run independent tests first, then those that may patch the library, then query results."""

    def sort_key(test: pytest.Function) -> tuple[bool, bool]:
        runs_last = (
            "run" in test.fixturenames or test.path.name == "test_worker_loss.py"
        )
        return not is_independent(test), runs_last

    items.sort(key=sort_key)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if not is_independent(pyfuncitem):
        return None
    pyfuncitem.funcargs["independent_runs"][pyfuncitem.nodeid].result()
    return True
