from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from starmatch.session import build_session
from tests import made_up_tables
from tests.support import FORCE_SKEW_CONFIG, configured, get_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": tmp_path_factory.mktemp("checkpoints").as_uri(),
        "spark.local.dir": str(tmp_path_factory.mktemp("shuffles")),
        # Use a non-UTC time zone to expose jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        # The suite runs thousands of tiny stages, which are faster with small memory pages and the C2 JIT disabled.
        "spark.buffer.pageSize": "2m",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up_tables.write(
        tmp_path_factory.mktemp("odd"), made_up_tables.generate_edge_case_rows()
    )


@pytest.fixture
def as_if_skewed(spark: SparkSession) -> Iterator[None]:
    with configured(spark, FORCE_SKEW_CONFIG):
        yield


@pytest.fixture(scope="session")
def outcomes() -> dict:
    return {}


@pytest.fixture
def side_by_side(request: pytest.FixtureRequest, outcomes: dict) -> Callable:
    """Run the check of a test parametrized by ``query`` concurrently for all selected queries.

    Small Spark jobs are mostly idle, so this is several times faster. Each test still reports its own query's outcome.
    """

    def run_check(check: Callable, query: Callable) -> None:
        test_func = request.function
        if test_func not in outcomes:
            selected_queries = [
                item.callspec.params["query"]
                for item in request.session.items
                if item.function is test_func
            ]
            with ThreadPoolExecutor(5) as pool:
                outcomes[test_func] = {
                    case: pool.submit(check, case) for case in selected_queries
                }
        outcomes[test_func][query].result()

    return run_check


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--slow", action="store_true", help="also run every query on further tables"
    )


def pytest_collection_modifyitems(
    config: pytest.Config, items: list[pytest.Item]
) -> None:
    if not config.getoption("--slow"):
        config.hook.pytest_deselected(
            items=[item for item in items if "slow" in item.keywords]
        )
        items[:] = [item for item in items if "slow" not in item.keywords]
