"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from starcast.operators.joins import BROADCAST_LIMIT_SETTING
from starcast.runtime import start_session
from tests import samples


@pytest.fixture(scope="session")
def spark():
    """A Spark session in a time zone with daylight saving, to expose time zone dependencies."""
    configs = {
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
    }
    return start_session("starcast tests", configs)


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins to simulate tables that are too large to broadcast."""
    threshold_configs = (
        BROADCAST_LIMIT_SETTING,
        "spark.sql.autoBroadcastJoinThreshold",
    )
    for name in threshold_configs:
        spark.conf.set(name, "-1")
    yield
    for name in threshold_configs:
        spark.conf.unset(name)


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """A dataset large enough for meaningful holdout accuracy."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A dataset with pretrained models and empty data tables."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"))
