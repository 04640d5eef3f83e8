"""Sync table replicas and restore tables to an earlier state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietmerge.functions.compare import ChangeDetector
from quietmerge.functions.names import column
from quietmerge.operators.change_feed import (
    apply_changes,
    compact_changes,
    invert_changes,
    mirror,
)
from quietmerge.plans.statements import run_statement
from quietmerge.sources.manifest import Progress
from quietmerge.sources.scratch import materialize
from quietmerge.sources.table import WriteResult, StoredTable

_FEED_POSITION = "feed_position"


def sync_replica(
    replica_path: str, feed: DataFrame, position: str
) -> tuple[WriteResult, DataFrame]:
    """Sync a stored replica using only a change feed, with at most one write per key.

    Args:
        replica_path: The path of the replica, which checkpoints its position in the feed.
        feed: The primary's changes, as ``op``, ``old`` and ``new``.
        position: The column that orders the feed, such as ``version`` or ``delivered_at``.

    Returns:
        The write result and the newly consumed changes, compacted by ``compact_changes``.
    """
    replica = StoredTable.open(feed.sparkSession, replica_path)
    position_col = column(position)
    if (checkpoint := replica.progress.get(_FEED_POSITION)) is not None:
        feed = feed.where(
            position_col > F.lit(checkpoint).cast(feed.schema[position].dataType)
        )
    max_position = feed.agg(F.max(position_col).cast("string")).first()[0]
    compacted_df = _compact_feed(replica, feed, position)
    return (
        _write_changes(
            replica,
            compacted_df,
            {_FEED_POSITION: max_position} if max_position else None,
        ),
        compacted_df,
    )


def restore_table(
    table_path: str,
    snapshot_df: DataFrame,
    compare_columns: Sequence[str] | None = None,
) -> WriteResult:
    """Restore a stored table to match ``snapshot_df`` on ``compare_columns`` (default: all).

    Rows that already match are not written, even if they changed in the meantime.
    """
    return run_statement(
        snapshot_df.sparkSession,
        table_path,
        lambda target: mirror(target, snapshot_df, compare_columns),
    )


def roll_back(spark: SparkSession, table_path: str, version: int) -> WriteResult:
    """Revert all writes after ``version`` in one new commit, which replicas can consume.

    Uses the change feed, so the cost scales with the number of changes rather than the table size.
    """
    table = StoredTable.open(spark, table_path)
    return _write_changes(
        table, invert_changes(_compact_feed(table, table.changes(version), "version"))
    )


def _compact_feed(table: StoredTable, feed: DataFrame, position: str) -> DataFrame:
    keys = table.spec.keys
    row_type = feed.schema["new"].dataType
    detector = ChangeDetector([field for field in row_type if field.name not in keys])
    return materialize(compact_changes(feed, keys, detector, [position]))


def _write_changes(
    table: StoredTable, changes: DataFrame, progress: Progress | None = None
) -> WriteResult:
    return table.write(apply_changes(table.target_for(changes), changes), progress)
