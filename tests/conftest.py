"""Spark session and input data fixtures shared by all tests."""

import os

import pytest

from tallybridge.operators.scaling import (
    BROADCAST_LIMIT_SETTING,
    SKEW_THRESHOLD_SETTING,
)
from tallybridge.session import build_session
from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """A session that forces small data through the large-scale code paths, in a time zone with a half-hour offset."""
    session = spark.newSession()
    session.conf.set(SKEW_THRESHOLD_SETTING, "40")
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(params=["spark", "strained"])
def any_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def worked_example(tmp_path_factory):
    return tables.write(tmp_path_factory.mktemp("worked"), tables.make_worked_example())


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return tables.write(
        tmp_path_factory.mktemp("odd"), tables.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def no_data(tmp_path_factory):
    return tables.write(tmp_path_factory.mktemp("empty"), {})
