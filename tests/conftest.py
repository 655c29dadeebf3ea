import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from scorekit.operators.ordering import TASK_ROWS_SETTING
from tests import extracts
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    return extracts.write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    return extracts.write_empty_tables(tiny_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["whole groups", "ranges"])
def either_ordering(request, spark):
    """Run a test twice: on the small-data code path, and with the range partitioning used for large data."""
    with session_settings(
        spark, {TASK_ROWS_SETTING: "3"} if request.param == "ranges" else {}
    ):
        yield
