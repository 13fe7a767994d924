"""Fixtures shared by all tests. TEST_DATA_DIR points to the directory containing the sample datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from fleetmuster.plans.warehouse import Warehouse
from fleetmuster.queries import QUERIES
from fleetmuster.session import build_session
from tests import awkward
from tests.support import build_landing_rows, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample datasets sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request, tmp_path_factory):
    """Return a dataset directory: realistic samples, edge cases, or no data except one empty landed file."""
    if request.param == "sample":
        return str(request.getfixturevalue("samples") / "sf0.01")
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return write_dataset(
        tmp_path_factory.mktemp("empty"),
        raw_files=build_landing_rows({"Empty.csv": b""}),
    )


@pytest.fixture(scope="session")
def result_of(spark, data_dir, awkward_dir, request):
    """Return a function that runs a predefined query on `data_dir` and caches the result.

    Small queries leave most cores idle, so long test runs precompute all results concurrently. Failures are not
    cached, so a failing query raises again in its own test. Automatic broadcast joins are disabled for the edge-case
    dataset to also cover the plans that would run on a cluster.
    """
    session = spark.newSession()
    if data_dir == awkward_dir:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    @cache
    def run_query(query):
        return query(session, data_dir).toArrow()

    if len(request.session.items) > len(QUERIES):
        with ThreadPoolExecutor(6) as pool:
            for query in reversed(QUERIES.values()):
                pool.submit(run_query, query)
    return run_query
