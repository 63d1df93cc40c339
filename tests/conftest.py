import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from touchline.session import build_session

pytest.register_assert_rewrite("tests.support")

_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="module")
def side_by_side(request, tmp_path_factory):
    """Run a module's selected tests concurrently, since small queries leave cores idle.

    These tests may use `tmp_path` and module- or session-scoped fixtures, and must not change the
    Spark session configuration.
    """

    def resolve_argument(item, name):
        if hasattr(item, "callspec") and name in item.callspec.params:
            return item.callspec.params[name]
        if name == "tmp_path":
            return tmp_path_factory.mktemp("case")
        return request.getfixturevalue(name)

    pool = ThreadPoolExecutor(6)
    for item in request.session.items:
        if item.module is request.module:
            args = [
                resolve_argument(item, name)
                for name in inspect.signature(item.obj).parameters
            ]
            item.stash[_FUTURE_KEY] = pool.submit(item.obj, *args)
    yield
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Wait for the result of a test submitted by `side_by_side` instead of running it again."""
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])
