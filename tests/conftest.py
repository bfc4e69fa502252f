"""Shared fixtures. The session time zone is deliberately not UTC; results must not depend on it."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from oddslens.operators.overlaps import MAX_GROUP_ROWS_SETTING
from oddslens.operators.slicing import MIN_SLICE_ROWS_SETTING
from oddslens.session import build_session
from tests import awkward_tables
from tests.building import setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        # The tests run many short queries, for which the JVM's optimizing JIT never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def small(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def medium(test_data) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Lower the minimum slice size so that keys with only a few rows are treated as skewed."""
    with setting(spark, MIN_SLICE_ROWS_SETTING, "4"):
        yield


@pytest.fixture
def tiny_groups(spark) -> Iterator[None]:
    """Treat groups with more than four rows as oversized."""
    with setting(spark, MAX_GROUP_ROWS_SETTING, "4"):
        yield
