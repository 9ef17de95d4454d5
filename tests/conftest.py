import os
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import Source, session_settings
from topcut.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
    }
    session = build_session("topcut tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def spread_out(spark):
    """Session with auto-broadcast joins and partition coalescing disabled to mimic large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield spark


@pytest.fixture(scope="session")
def sample():
    """Realistic synthetic tables, large enough to measure model accuracy."""
    return Source(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Small tables in which nearly every row is an edge case."""
    return Source(tmp_path_factory.mktemp("awkward")).add(**generate_edge_case_tables())


@pytest.fixture
def source(tmp_path):
    """A source directory of empty tables for a test to populate."""
    return Source(tmp_path / "source").add()


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
