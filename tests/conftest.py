"""One local Spark session, and the folder of the sample tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.local_spark import local_settings
from tests.samples import generate_edge_case_tables, write_input_tables
from tunemart.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tunemart-tests",
        {
            **local_settings(memory="6g"),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            # Use a half-hour UTC offset with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def finished_sweeps():
    return {}


@pytest.fixture
def sweep(request, finished_sweeps):
    """Provide a function that runs a check for each selected ``name`` of the test and returns futures by name.

    A single small query leaves most cores idle, so the first test case runs all the checks in a thread pool.
    """

    def run_checks(check):
        if request.function not in finished_sweeps:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(min(os.cpu_count(), 6)) as pool:
                names = (case.callspec.params["name"] for case in cases)
                finished_sweeps[request.function] = {
                    name: pool.submit(check, name) for name in names
                }
        return finished_sweeps[request.function]

    return run_checks
