"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pytest

from deskmill.queries.catalog import all_queries
from deskmill.session import build_session
from tests.brute.desk import BruteForceDesk
from tests.made_up import write_synthetic_tables
from tests.support import ModelSpy

SYNTHETIC = "made-up"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="check the queries on this folder of TEST_DATA_DIR instead",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables", None) or [
            SYNTHETIC,
            "sf0.01",
        ]
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    # Deliberately far from UTC: results must not depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def made_up_tables(tmp_path_factory):
    return write_synthetic_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def tables(request):
    """Return the directory of the synthetic edge-case tables or of a dataset under TEST_DATA_DIR."""
    if request.param == SYNTHETIC:
        return request.getfixturevalue("made_up_tables")
    return str(request.getfixturevalue("data_dir") / request.param)


@pytest.fixture(scope="session")
def brute(tables):
    return BruteForceDesk(tables)


@pytest.fixture(scope="session")
def result(spark, tables):
    """Return a function that runs a named query on the tables and caches the collected rows."""
    return cache(lambda name: all_queries()[name](spark, tables).toArrow().to_pylist())


@pytest.fixture
def witness(tmp_path):
    return ModelSpy(tmp_path)


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
