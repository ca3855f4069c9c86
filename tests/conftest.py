import os
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from pulsefold.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.rows import write_tables

pytest.register_assert_rewrite("tests.support.results")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a non-UTC time zone with DST to catch results that depend on the zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def study() -> str:
    """Return the path to a small wear study dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Write edge-case tables covering ties, boundary values, missing values and unusual names."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=7)
    )


@pytest.fixture
def tables(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes rows to a new data directory. Unspecified tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), rows_by_table
    )
