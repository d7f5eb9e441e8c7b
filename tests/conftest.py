"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from crashcast.session import build_session
from tests import awkward_tables
from tests.support import LARGE_SCALE_CONF, Tables, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of test tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_folder):
    return Tables(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_folder):
    """Return tables large enough to train the models on."""
    return Tables(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward(small, tmp_path_factory):
    """Return tables with edge-case rows and skewed keys, each split across several files."""
    return awkward_tables.build(small, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def at_scale(spark):
    """Force every operator to use its large-scale code path."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["medium", "awkward"])
def tables(request):
    """Provide regular tables on the small-scale code paths, then edge-case tables on the large-scale ones."""
    if request.param == "awkward":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)
