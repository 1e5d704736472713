from __future__ import annotations

import os

import pytest

from inkgrade.operators import reduce
from inkgrade.operators.lookup import BROADCAST_LIMIT_KEY
from inkgrade.session import build_session
from tests import odd_rows


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory) -> str:
    """Return a directory of the tiny tables with edge-case rows added to each."""
    output_dir = tmp_path_factory.mktemp("odd")
    odd_rows.write_tables(tiny_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def nothing_fits_broadcast(spark):
    """Set the broadcast limit to zero so that every lookup uses the large-table code path."""
    spark.conf.set(BROADCAST_LIMIT_KEY, "0")
    yield
    spark.conf.unset(BROADCAST_LIMIT_KEY)


@pytest.fixture
def small_blocks(spark, monkeypatch):
    """Shrink Arrow batches and blocks so that each task merges many, as on a large table."""
    monkeypatch.setattr(reduce, "BLOCK_ROWS", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
