import os
from pathlib import Path

import pytest

from feedmill.session import start_session
from feedmill.sources.tables import FeedTables


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir(data_root) -> str:
    """A dataset large enough to measure held-out accuracy and sketch error meaningfully."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def dictionary(spark, data_dir):
    return FeedTables(spark, data_dir).dictionary
