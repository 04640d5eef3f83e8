"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from quietmerge.errors import LimitError, QuietMergeError
from quietmerge.session import default_setting, release_freed_memory
from quietmerge.sources.files import StagingFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(
    spark: SparkSession, purpose: str, *, lasting: bool = False
) -> str:
    """Create a scratch folder under ``spark.checkpoint.dir`` and return its path.

    The folder is deleted when the enclosing ``scratch_scope`` exits. If there is no active scope or
    ``lasting`` is true, it is deleted when the application exits.
    """
    folder = StagingFolder(spark, _get_shared_folder(spark), f"quietmerge-{purpose}")
    scope = _scope.get()
    if scope is None or lasting:
        folder.discard_at_exit()
    else:
        scope.callback(folder.discard)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Required for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    session: SparkSession | None = None,
) -> DataFrame:
    """Compute ``rows`` once by writing them to a scratch Parquet table and reading it back.

    This truncates the lineage and freezes non-deterministic results. It also gives Spark accurate
    size statistics, so later joins broadcast the result only if it is actually small.

    Args:
        rows: The DataFrame to materialize.
        partition_by: Partition columns, for partition pruning. They move to the end of the schema.
        session: The session used to read the result. Defaults to the session of ``rows``.
    """
    return materialize_in(
        create_scratch_folder(rows.sparkSession, "step"), rows, partition_by, session
    )


def materialize_in(
    folder: str,
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    session: SparkSession | None = None,
) -> DataFrame:
    """Materialize ``rows`` in a given scratch folder, e.g. one that outlives the current scope."""
    # The shuffle files are no longer needed once the table is written.
    with default_setting(rows.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(f"{folder}/rows", partitionBy=list(partition_by) or None)
    return (
        (session or rows.sparkSession)
        .read.schema(rows.schema)
        .parquet(f"{folder}/rows")
    )


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then free its intermediate tables and memory."""
    folder = create_scratch_folder(spark, "step")
    with scratch_scope():
        rows = materialize_in(folder, build_df())
    release_freed_memory(spark)
    return rows


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect up to ``max_rows`` rows, raising ``LimitError`` rather than truncating the result."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise LimitError(f"there are more than {max_rows:,} {description}")
    return collected


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of numeric, string and datetime values from a literal expression.

    Avoids ``createDataFrame``, which would start Python workers and, inside a streaming query, make
    that query's session the active session for the whole process.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    records_json = json.dumps(records, default=lambda value: value.isoformat())
    literal = F.from_json(F.lit(records_json), ArrayType(schema))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(literal))
        .where(F.lit(bool(records)))
    )


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file://{tempfile.gettempdir()}"
    raise QuietMergeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )
