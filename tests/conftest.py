import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from siteloom.session import changed_settings
from tests.support.odd_tables import generate_edge_case_rows
from tests.support.spark import LOW_THRESHOLD_CONF, get_shared_session
from tests.support.tables import Tables, write_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR with the sample tables",
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return get_shared_session()


@pytest.fixture(scope="session")
def sample(request: pytest.FixtureRequest) -> Tables:
    """Return the sample tables for the selected ``--scale``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables, such as sf0.01",
            pytrace=False,
        )
    return Tables(
        f"{os.environ['TEST_DATA_DIR']}/{request.config.getoption('--scale')}"
    )


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Tables:
    """Create small synthetic tables of edge cases: ties, nulls, duplicates, boundary values and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Tables:
    """Create empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def tables(request: pytest.FixtureRequest) -> Tables:
    """Parametrize a test over the sample, edge-case and empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the thresholds so that the edge-case tables exercise the hot-key code paths."""
    with changed_settings(spark, LOW_THRESHOLD_CONF):
        yield
