"""Shared fixtures: a single Spark session for all tests and the sample tables in ``TEST_DATA_DIR``."""

import os
from pathlib import Path

import pytest

from dockscout import settings
from dockscout.session import build_session
from tests import odd_city
from tests.helpers import connect


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder of tables, within TEST_DATA_DIR, to test on",
    )
    parser.addoption(
        "--city-seed",
        type=int,
        default=0,
        help="the seed from which the odd city is built",
    )
    parser.addoption(
        "--as-if-large",
        action="store_true",
        help="take the plans for data that exceeds every size limit",
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    session = build_session(
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time, which must not affect wall-clock timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if request.config.getoption("--as-if-large"):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        session.conf.set(settings.BROADCAST_LIMIT, -1)
        session.conf.set(settings.ROWS_PER_TASK, 100)
    return session


@pytest.fixture(scope="session")
def data_dir(request, spark, tmp_path_factory):
    """Return the path to the sample tables or, for tests marked ``also_on_odd_city``, to a small synthetic city."""
    if getattr(request, "param", "sample") == "sample":
        return str(
            Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables")
        )
    folder = tmp_path_factory.mktemp("odd-city")
    odd_city.write_tables(folder, request.config.getoption("--city-seed"))
    return str(folder)


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect(data_dir)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, configure):
    """Run a test with lookup tables below and above the broadcast limit."""
    if request.param == "shuffle":
        configure(settings.BROADCAST_LIMIT, -1)
    return request.param
