"""Fixtures shared by the corpus operator tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from quietmerge.llm.piece_model import PieceModel
from quietmerge.llm.queries import PIECE_MODEL
from quietmerge.llm.workers import resolve_tokenizer_path


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Use three shuffle partitions, so tables are still split but iterative operators stay fast."""
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "3")
    yield
    spark.conf.set(conf_key, original_value)


@pytest.fixture(scope="session")
def tables(data_dir) -> str:
    """Return the directory of the real tables at the smallest scale factor."""
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    """Load the public BPE model."""
    return PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
