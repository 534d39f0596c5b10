"""Shared fixtures for Spark sessions, test datasets and query results."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gigledger.queries.catalog import QUERIES
from gigledger.schemas import TABLES
from gigledger.session import build_session
from gigledger.sources import files
from tests.odd_tables import generate_edge_case_rows
from tests.support import QueryRun, Stopped, data_dir, append_rows

MAX_CONCURRENT_JOBS = 4
SESSION_FIXTURES = {"spark", "shuffling_spark"}
TEST_FUTURE_KEY = pytest.StashKey[Future]()

# On tiny tables, task startup and code compilation dominate the runtime.
TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
    "spark.buffer.pageSize": "1m",
    "spark.scheduler.mode": "FAIR",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.leafNodeDefaultParallelism": "3",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.ui.explainMode": "simple",
}


def parameters(item: pytest.Item) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}


def get_fixture_names(item: pytest.Item) -> set[str]:
    return set(inspect.signature(item.function).parameters) - (
        set(parameters(item)) - {"run"}
    )


def can_start_early(item: pytest.Item) -> bool:
    """Return whether the test needs a Spark session and shares no mutable fixtures."""
    is_in_suite = item.path.is_relative_to(Path(__file__).parent)
    return (
        is_in_suite
        and set()
        < get_fixture_names(item) - {"folders", "tmp_path"}
        <= SESSION_FIXTURES
    )


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Order tests that wait on background jobs last, so the others run in the meantime."""
    items.sort(key=lambda item: "run" in item.fixturenames or can_start_early(item))


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Wait for a test already submitted to the thread pool instead of calling it again."""
    if TEST_FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[TEST_FUTURE_KEY].result()
    return True


def create_shuffling_session(spark: SparkSession) -> SparkSession:
    """Create a session that mimics large inputs: salted joins and no partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session that rejects cross joins, in a non-UTC zone to expose time zone bugs."""
    conf = {
        **TEST_SPARK_CONF,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    return create_shuffling_session(spark)


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map each test dataset's name to its directory."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        rows = generate_edge_case_rows(table)
        append_rows(edge_case_dir, table, rows[::2])
        append_rows(edge_case_dir, table, rows[1::2])
        append_rows(empty_dir, table, [])
    return {
        "sample": data_dir("sf0.01"),
        "large": data_dir("sf0.1"),
        "odd": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="session", autouse=True)
def started_runs(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries and isolated tests concurrently, as one alone underuses Spark."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    get_fixture = request.getfixturevalue
    factories = {
        "spark": lambda: get_fixture("spark").newSession(),
        "shuffling_spark": lambda: create_shuffling_session(get_fixture("spark")),
        "folders": lambda: get_fixture("folders"),
        "tmp_path": lambda: get_fixture("tmp_path_factory").mktemp("test"),
    }

    def submit_query(name: str, dataset: str) -> Future:
        session = factories["shuffling_spark" if dataset == "odd" else "spark"]()
        input_dir = get_fixture("folders")[dataset]
        return pool.submit(
            lambda: QueryRun(
                name, input_dir, QUERIES[name](session, input_dir).toArrow()
            )
        )

    for item in filter(can_start_early, request.session.items):
        fixtures = {name: factories[name]() for name in get_fixture_names(item)}
        item.stash[TEST_FUTURE_KEY] = pool.submit(
            item.function, **fixtures, **parameters(item)
        )
    cases = dict.fromkeys(parameters(item).get("run") for item in request.session.items)
    yield {case: submit_query(*case) for case in cases if case}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(
    request: pytest.FixtureRequest, started_runs: dict[tuple[str, str], Future]
) -> QueryRun:
    return started_runs[request.param].result()


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch, tmp_path: Path) -> Callable[..., None]:
    """Inject a one-time failure just before or ``after`` the job writes a given marker file."""
    original_mark = files.mark

    def inject_failure(marker: str, *, after: bool = False) -> None:
        def mark_or_stop(spark: SparkSession, path: str) -> None:
            should_stop = path.startswith(
                str(tmp_path)
            ) and marker in path.removeprefix(str(tmp_path))
            if after or not should_stop:
                original_mark(spark, path)
            if should_stop:
                monkeypatch.setattr(files, "mark", original_mark)
                raise Stopped(path)

        monkeypatch.setattr(files, "mark", mark_or_stop)

    return inject_failure
