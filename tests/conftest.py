"""Shared pytest fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest

from loadbay.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import SiteFixture, StagingAreaBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Test queries are too short-lived to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.log.level": "OFF",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def set_option(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(name: str, value: str) -> None:
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(spark, tmp_path) -> StagingAreaBuilder:
    return StagingAreaBuilder(tmp_path / "tables")


@pytest.fixture
def site(tmp_path) -> SiteFixture:
    return SiteFixture(tmp_path)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
