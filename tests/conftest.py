import os
import sys
from pathlib import Path

import pytest

from stockyard.session import build_session
from stockyard.sources.store import Store
from tests.support import database


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="the folder inside TEST_DATA_DIR on which whole queries are checked",
    )


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Small datasets run fastest when the JVM reuses a small young generation instead of touching new pages.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m"
        + (" -XX:+UseTransparentHugePages" if sys.platform == "linux" else ""),
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time and an unusual offset to catch time-zone-dependent results.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    database.cache_clear()
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    """Return the dataset path: `--tables` if given, else `odd` (with nulls and duplicates) if present, else `sf0.01`."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return str(
        root
        / (
            request.config.getoption("tables", None)
            or ("odd" if (root / "odd").is_dir() else "sf0.01")
        )
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
