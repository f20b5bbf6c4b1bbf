"""Shared fixtures: the Spark session and the feed directories used by most tests."""

import os
from pathlib import Path

import pytest

from grantmill.cleaning.views import clean_tables
from grantmill.session import start_session
from grantmill.sources.scratch import Scratch
from grantmill.sources.warehouse import Warehouse
from tests.feeds import generate_edge_case_feeds, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Keep parallelism low: the tests run many tiny queries dominated by setup overhead.
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Sample feeds of about 5,000 patents with typical data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small feeds with frequent nulls, duplicates, ties and edge-case strings."""
    return write_feeds(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_feeds(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Feeds with no records."""
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables_of(spark, tmp_path_factory):
    """Return a factory that builds clean tables from hand-written feed records."""

    def build_tables(**feeds):
        return clean_tables(
            spark, write_feeds(tmp_path_factory.mktemp("feeds"), **feeds)
        )

    return build_tables


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_storage:
        yield scratch_storage


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
