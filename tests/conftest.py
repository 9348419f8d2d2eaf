import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import inheritable_thread_target

from beatledger.queries import discover_queries
from beatledger.session import build_session
from beatledger.sources.lake import Lake
from tests.comparison import Result
from tests.samples import EdgeCaseRecordGenerator, write_extract


class _LazyExtracts(dict):
    """Resolves the ``sample`` extract lazily, so that tests on generated data can run without it."""

    def __missing__(self, name: str) -> Path:
        if name != "sample":
            raise KeyError(name)
        if "TEST_DATA_DIR" not in os.environ:
            raise LookupError("set TEST_DATA_DIR to the folder that holds sf0.01")
        return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Tests run many short jobs whose runtime is dominated by JIT compilation and class loading.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # A zone far from UTC with daylight saving time exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings, and restore the original values after the test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def extracts(tmp_path_factory) -> dict[str, Path]:
    """Return the directories of the realistic (``sample``), edge-case (``odd``) and ``empty`` extracts."""
    return _LazyExtracts(
        odd=write_extract(
            tmp_path_factory.mktemp("odd"), **EdgeCaseRecordGenerator(seed=1).tables()
        ),
        empty=write_extract(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(scope="module")
def running_queries(request, spark, extracts):
    """Run the queries for a module's selected tests concurrently, since a single query leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (test.callspec.params["name"], test.callspec.params["extract"])
        for test in tests
    )
    queries = discover_queries()

    def run_query(name: str, extract: str) -> Result:
        return Result.of(queries[name](spark, str(extracts[extract])))

    pool = ThreadPoolExecutor(os.cpu_count())
    yield {
        case: pool.submit(inheritable_thread_target(spark)(run_query), *case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, name, extract) -> Result:
    """Return the result of query ``name`` on ``extract``. The test must be parametrised with both."""
    return running_queries[name, extract].result()
