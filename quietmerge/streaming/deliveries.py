"""Process a stream of full snapshots.

A batch may contain any number of snapshots, but each must be complete, so these streams must not
limit the files per batch. A snapshot that arrives after a newer one is recorded as ``superseded``
and quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from quietmerge.functions.compare import ChangeDetector
from quietmerge.operators.change_feed import mirror
from quietmerge.operators.snapshots import SnapshotBatch
from quietmerge.plans.backlog import (
    APPLIED,
    SUPERSEDED,
    build_delivery_progress,
    is_late,
    get_delivery_statuses,
    quarantine_late_deliveries,
    sync_backlog,
)
from quietmerge.plans.csv_sync import sync_csv_lines
from quietmerge.sources.inbox import read_csv_lines
from quietmerge.sources.outputs import OutputFolder
from quietmerge.sources.table import StoredTable
from quietmerge.streaming.batches import MicroBatch, start_foreach_batch


def watch_csv_folder(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    state_path: str,
    *,
    interval: str | None = None,
    **options,
) -> StreamingQuery:
    """Merge each CSV snapshot into a stored table as it arrives; see ``sync_csv_folder``."""
    StoredTable.open(spark, table_path)

    def process_batch(batch: MicroBatch) -> None:
        sync_csv_lines(StoredTable.open(batch.spark, table_path), batch.rows, **options)

    return start_foreach_batch(
        read_csv_lines(spark, input_path, streaming=True),
        state_path,
        process_batch,
        interval,
    )


def sync_snapshots(
    snapshots: SnapshotBatch,
    table_path: str,
    state_path: str,
    *,
    interval: str | None = None,
    **options,
) -> StreamingQuery:
    """Merge each snapshot in a stream of typed rows into a stored table; see ``sync_backlog``."""
    StoredTable.open(snapshots.rows.sparkSession, table_path)

    def process_batch(batch: MicroBatch) -> None:
        sync_backlog(table_path, replace(snapshots, rows=batch.rows), **options)

    return start_foreach_batch(snapshots.rows, state_path, process_batch, interval)


def publish_changes(
    snapshots: SnapshotBatch,
    value_cols: Sequence[str],
    baseline_path: str,
    feed_path: str,
    state_path: str,
    *,
    quarantine: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Convert a stream of full snapshots into a change feed; see ``SnapshotBatch.changes``.

    Args:
        snapshots: The snapshots, backed by a streaming DataFrame.
        value_cols: The columns tracked for changes.
        baseline_path: The stored table that the first snapshot is compared with. The job keeps it
            in sync with the latest snapshot.
        feed_path: The folder to which each change is appended exactly once.
        state_path: The job's state folder.
        quarantine: The folder for late snapshots. Defaults to ``late`` under ``state_path``.
        interval: The trigger interval. If set, the job keeps running.
    """
    spark = snapshots.rows.sparkSession
    detector = ChangeDetector.over(
        StoredTable.open(spark, baseline_path).schema, value_cols
    )
    feed_folder = OutputFolder(spark, feed_path)

    def process_batch(batch: MicroBatch) -> None:
        baseline = StoredTable.open(batch.spark, baseline_path)
        incoming = replace(snapshots, rows=batch.rows).without(
            get_delivery_statuses(baseline)
        )
        incoming = incoming.keyed_as(baseline.key_schema)
        late_times = [time for time in incoming.calendar if is_late(baseline, time)]
        quarantine_late_deliveries(
            incoming, late_times, quarantine or f"{state_path}/late"
        )

        pending = incoming.without(late_times)
        feed_folder.append(pending.changes(detector, baseline.keyed.rows), batch.label)
        statuses = dict.fromkeys(late_times, SUPERSEDED) | dict.fromkeys(
            pending.times, APPLIED
        )
        progress = build_delivery_progress(baseline, statuses)
        if pending.times:
            baseline.write(
                mirror(baseline.keyed, pending.at(max(pending.times)), value_cols),
                progress,
            )
        elif late_times:
            baseline.record(progress)

    return start_foreach_batch(snapshots.rows, state_path, process_batch, interval)
