"""Jobs that build stored tables and version histories from a log of single-row writes."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietmerge.functions.names import column
from quietmerge.operators.history import as_of, history_spec, repair_history, versions
from quietmerge.operators.keyed import DELETE
from quietmerge.operators.merge import merge
from quietmerge.operators.write_log import (
    APPLIED,
    find_rejected_writes,
    replay,
    summarize_replay,
)
from quietmerge.sources.layout import Layout
from quietmerge.sources.manifest import Progress
from quietmerge.sources.outputs import OutputFolder
from quietmerge.sources.scratch import materialize
from quietmerge.sources.table import WriteResult, StoredTable
from quietmerge.spec import LogSpec

# Open versions share one partition; closed versions are partitioned by end date. In-order writes
# then only add files to the latest partitions, and point-in-time reads prune all earlier days.
HISTORY_LAYOUT = Layout.by_period("day", "valid_to")


def merge_writes(
    table: StoredTable,
    latest_writes: DataFrame,
    spec: LogSpec,
    progress: Progress | None = None,
    **options,
) -> WriteResult:
    """Merge one write per key into a stored table, applying deletes and upserting the rest.

    ``latest_writes`` is read more than once. ``options`` are passed to ``merge``.
    """
    target = table.target_for(latest_writes)
    is_delete = column(spec.op) == DELETE
    options = {
        "columns": spec.values,
        "delete_when": is_delete,
        "validate": False,
        **options,
    }
    return table.write(merge(target, latest_writes, **options), progress)


def replay_log(
    table_path: str, writes: DataFrame, spec: LogSpec, quarantine: str, **options
) -> tuple[WriteResult, DataFrame]:
    """Replay a log of statements against a stored table and write each key's final row once.

    Rejected statements go to ``quarantine``. Returns the write result and the output of
    ``summarize_replay``.
    """
    table = StoredTable.open(writes.sparkSession, table_path)
    OutputFolder(table.spark, quarantine).append(
        find_rejected_writes(writes, spec, table.keyed.rows)
    )
    summary = materialize(
        summarize_replay(replay(writes, spec, table.keyed.rows), spec)
    )
    return (
        merge_writes(table, summary.where(F.col(APPLIED) > 0), spec, **options),
        summary,
    )


def store_history(
    path: str,
    writes: DataFrame,
    spec: LogSpec,
    *,
    numbered: bool = False,
    progress: Progress | None = None,
) -> StoredTable:
    """Build the version history of a log as a new stored table; see ``history.versions``."""
    history_df = versions(writes, spec, numbered=numbered)
    return StoredTable.create(
        path,
        history_df,
        history_spec(spec),
        HISTORY_LAYOUT,
        progress=progress,
        validate=False,
    )


def extend_history(
    history: StoredTable,
    writes: DataFrame | Callable[[date], DataFrame],
    new_writes: DataFrame,
    spec: LogSpec,
    *,
    progress: Progress | None = None,
) -> WriteResult:
    """Merge new writes into a stored, unnumbered history; see ``history.repair_history``.

    Versions that closed before the day of the earliest new write are not read. Older writes are
    also skipped if ``writes`` is a function that reads the log starting from a given day.
    """
    write_date = column(spec.time).cast("date")
    start_date = new_writes.agg(F.min(write_date)).first()[0] or date.max
    recent_writes = (
        writes(start_date)
        if callable(writes)
        else writes.where(write_date >= start_date.isoformat())
    )
    target = history.keyed_part(history.rows_from("valid_to", start_date))
    return history.write(
        repair_history(target, recent_writes, new_writes, spec), progress
    )


def read_as_of(history: StoredTable, time: datetime) -> DataFrame:
    """Return the table as of ``time``, pruning versions that closed before that day."""
    return as_of(history.rows_from("valid_to", time.date()), time)
