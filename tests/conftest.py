"""Shared Spark session and pytest hooks that run tests concurrently against it.

On small inputs, Spark's runtime is dominated by single-threaded query planning. Tests not marked
``alone`` are therefore submitted to a thread pool up front, and pytest then reports each result as
usual. These tests may only use session-scoped fixtures.
"""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import get_sample_data_dir, create_archive
from tillstream.session import build_session

_POOL = ThreadPoolExecutor(min(8, os.cpu_count()))
_OUTCOMES = {}

_SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    "spark.log.level": "ERROR",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.crossJoin.enabled": "false",
    # Use an unusual offset to verify that results do not depend on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    # Code generation and JIT optimisation are not worth the overhead on such small inputs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("tillstream tests", _SPARK_CONF)
    yield session
    _POOL.shutdown(cancel_futures=True)
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark):
    return create_archive(spark, **generate_edge_case_tables())


@pytest.fixture(scope="session")
def archives(sample_dir, awkward_dir):
    return {"sample": sample_dir, "awkward": awkward_dir}


@pytest.fixture(autouse=True)
def start_side_by_side(request):
    if _OUTCOMES or request.node.get_closest_marker("alone"):
        return
    for item in request.session.items:
        if request.fixturename in item.fixturenames and not item.get_closest_marker(
            "alone"
        ):
            params = item.callspec.params if hasattr(item, "callspec") else {}
            fixture_names = (
                inspect.signature(item.obj).parameters.keys() - params.keys()
            )
            fixtures = {name: request.getfixturevalue(name) for name in fixture_names}
            _OUTCOMES[item] = _POOL.submit(item.obj, **params, **fixtures)


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: item.get_closest_marker("alone") is not None)


def pytest_pyfunc_call(pyfuncitem):
    if pyfuncitem not in _OUTCOMES:
        return None
    _OUTCOMES[pyfuncitem].result()
    return True
