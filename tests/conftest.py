"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quietmerge.operators.skew import MIN_CHUNK_ROWS_SETTING
from quietmerge.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local SparkSession. Its time zone observes DST, which must not affect any result."""
    settings = {
        # Retry a failed task once, to mimic a cluster.
        "spark.master": "local[8, 2]",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("quietmerge-tests", local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the retail tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def split_hot_keys(spark: SparkSession) -> Iterator[None]:
    """Treat keys with a large share of the rows as hot keys, even in tiny tables."""
    spark.conf.set(MIN_CHUNK_ROWS_SETTING, "1")
    yield
    spark.conf.unset(MIN_CHUNK_ROWS_SETTING)


@pytest.fixture
def folder(tmp_path: Path) -> str:
    """Return the path of an empty temporary directory."""
    return str(tmp_path)
