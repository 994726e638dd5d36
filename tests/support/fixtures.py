"""Pytest fixtures for the Spark session, test data directories and threshold overrides."""

import os
from itertools import count

import pytest

from entiloom.operators import sizing, skew
from entiloom.session import build_session
from tests.support.awkward import build_edge_case_tables, write_tables


def get_sample_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 to sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the time zone, so use one with a half-hour offset and daylight saving.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        build_edge_case_tables(),
        get_sample_dir("sf0.001"),
    )


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def folder(request, tmp_path_factory) -> str:
    """Return the directory of sample, synthetic edge-case or empty tables."""
    if request.param == "sample":
        return get_sample_dir("sf0.01")
    if request.param == "awkward":
        return request.getfixturevalue("awkward_folder")
    empty_tables = dict.fromkeys(build_edge_case_tables(), [])
    return write_tables(
        tmp_path_factory.mktemp("empty"), empty_tables, get_sample_dir("sf0.001")
    )


@pytest.fixture
def eager_splitting(monkeypatch) -> None:
    """Force the large-table code paths: no table counts as small, and any key with five or more rows is hot."""
    monkeypatch.setattr(skew, "HOT_ROWS", 4)
    monkeypatch.setattr(sizing, "SMALL_BYTES", -1)
