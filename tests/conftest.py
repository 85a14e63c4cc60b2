"""Shared fixtures for the Spark session and input datasets."""

from __future__ import annotations

import pytest

from edgeloom.session import get_session
from tests.awkward import generate_edge_case_rows, write_tables
from tests.support import CLUSTER_LIKE_SETTINGS, data_folder, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Some tests lose shuffle output far more often than any cluster would.
            "spark.stage.maxConsecutiveAttempts": "50",
            # Use a zone with daylight saving time to expose time zone-dependent results.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a folder of small tables with nulls, duplicates, hub vertices and boundary values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a folder of empty input tables."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(generate_edge_case_rows(), [])
    )


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the smallest sample dataset."""
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> str:
    """Return the path to a sample dataset large enough to evaluate estimates and trained models."""
    return data_folder("sf0.01")


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_on_a_cluster(spark):
    """Apply settings that give small inputs the query plans used at cluster scale."""
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield
