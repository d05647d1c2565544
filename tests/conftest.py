import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from roadpanel.runtime import session_builder
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("roadpanel-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small edge-case tables with malformed values, nulls, duplicates, ties and a skewed key."""
    return awkward_tables.write_input_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """All input tables with their schemas but no rows."""
    return awkward_tables.write_input_tables(
        tmp_path_factory.mktemp("empty"), empty=True
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def pool():
    """Thread pool to submit a module's jobs up front, since one small job leaves cores idle."""
    executor = ThreadPoolExecutor(max_workers=4)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def selected_cases(request) -> list[dict]:
    """Parameters of the requesting module's tests that are selected to run."""
    return [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
