from __future__ import annotations

import os
from pathlib import Path

import pytest

from notesieve.session import build_session
from tests.awkward_study import write_edge_case_study
from tests.brute_force import ReferenceStudy


def pytest_addoption(parser):
    parser.addoption(
        "--study",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR to run the queries on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time, which must not affect timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/Denver",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def given(request) -> ReferenceStudy:
    """The generated study dataset, large enough to train on."""
    return ReferenceStudy(
        str(
            Path(os.environ["TEST_DATA_DIR"])
            / request.config.getoption("--study", "sf0.01")
        )
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> ReferenceStudy:
    """A small study dataset of edge cases."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_study(folder)
    return ReferenceStudy(str(folder))


@pytest.fixture(scope="session", params=["given", "awkward"])
def study(request) -> ReferenceStudy:
    return request.getfixturevalue(request.param)


@pytest.fixture
def plain_shuffles(spark):
    """Disable auto-broadcast and AQE so joins run as on large inputs, with no partition coalescing."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
