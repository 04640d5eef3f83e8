"""Apply recurring deliveries in order, tolerating restarts, concurrent runs and truncated files.

The table keeps a ledger of delivery statuses, committed atomically with the data. The ledger is
used to resume after a failure, skip duplicate deliveries, detect late-arriving ones, and prevent
a slow sync from overwriting a newer one.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietmerge.errors import ConcurrentWriteError
from quietmerge.operators.conform import conform_to_schema
from quietmerge.operators.explain import COUNT_COLUMNS
from quietmerge.operators.feeds import with_problem
from quietmerge.operators.keyed import DELETE, SKIP, UPDATE, KeyedTable
from quietmerge.operators.merge import merge
from quietmerge.operators.snapshots import SnapshotBatch
from quietmerge.plans.statements import MAX_RETRIES
from quietmerge.sources.inbox import format_delivery_time
from quietmerge.sources.manifest import Progress
from quietmerge.sources.outputs import OutputFolder
from quietmerge.sources.scratch import scratch_scope, create_literal_df
from quietmerge.sources.table import StoredTable

log = logging.getLogger(__name__)

APPLIED = "applied"
SUPERSEDED = "superseded"
REFUSED = "refused"
EMPTY = "empty"

# The ``problem`` value for quarantined rows of a superseded delivery.
LATE_DELIVERY = "late_delivery"

LEDGER = "deliveries"
_LAST_DELIVERY = "last_delivery"


@dataclass(frozen=True)
class DeleteGuard:
    """Rejects deliveries that exceed a delete threshold, as a truncated file would.

    Attributes:
        set_aside: The quarantine folder for rejected deliveries.
        max_percent: The maximum percentage of stored rows that a delivery may delete.
    """

    set_aside: str
    max_percent: float = 20

    def accepts(self, delete_count: int, stored_row_count: int) -> bool:
        """Return whether the delete count is within the threshold."""
        return 100 * delete_count <= self.max_percent * stored_row_count

    def hold_back(self, deliveries: SnapshotBatch, time: datetime) -> None:
        """Quarantine the raw rows of a rejected delivery for manual review."""
        log.warning("the delivery of %s is held back in %s", time, self.set_aside)
        folder = OutputFolder(deliveries.rows.sparkSession, self.set_aside)
        folder.append(deliveries.raw_at(time), format_delivery_time(time))


@dataclass(frozen=True)
class SyncReport:
    """The result of syncing one delivery.

    Attributes:
        time: The delivery timestamp.
        status: ``applied``; ``superseded`` if the table already has this delivery or a newer one;
            ``refused`` by the guard; or, without a guard, ``empty`` if no row has a key.
        attempts: The number of times the merge was staged.
        counts: Row counts per operation in the last attempt.
        table: The table after the sync.
    """

    time: datetime
    status: str
    attempts: int
    counts: Mapping[str, int]
    table: StoredTable


class DeliverySync:
    """Syncs one delivery. The constructor stages the changes, and ``finish`` commits them.

    Uses optimistic concurrency: other writers may commit in between, and no lock can go stale.
    """

    def __init__(
        self,
        table_path: str,
        deliveries: SnapshotBatch,
        time: datetime,
        guard: DeleteGuard | None = None,
        quarantine: str | None = None,
        **merge_options,
    ):
        self._table = StoredTable.open(deliveries.rows.sparkSession, table_path)
        self._deliveries = deliveries.keyed_as(self._table.key_schema)
        self._time = time
        self._guard = guard
        self._quarantine = quarantine
        self._merge_options = merge_options
        self._attempts = 0
        self._plan()

    def finish(self) -> SyncReport:
        """Commit the delivery's result, replanning and retrying on a write conflict."""
        for _ in range(MAX_RETRIES):
            try:
                return self._publish()
            except ConcurrentWriteError as conflict:
                log.warning(
                    "%s; planning the delivery of %s again", conflict, self._time
                )
                self._table = StoredTable.open(self._table.spark, self._table.path)
                self._plan()
        return self._publish()

    def _plan(self) -> None:
        self._staged = None
        if is_late(self._table, self._time) or self._time in get_delivery_statuses(
            self._table
        ):
            self._status = SUPERSEDED
        elif not self._deliveries.calendar.get(self._time):
            self._status = REFUSED if self._guard else EMPTY
        else:
            source = self._deliveries.at(self._time)
            options = {
                "batch_time": self._time,
                "validate": False,
                **self._merge_options,
            }
            self._staged = self._table.stage(
                merge(self._table.keyed, source, **options)
            )
            self._attempts += 1
            row_counts = self._staged.counts[DELETE], self._table.manifest.row_count
            self._status = (
                APPLIED
                if not self._guard or self._guard.accepts(*row_counts)
                else REFUSED
            )

    def _publish(self) -> SyncReport:
        table = self._table
        time = self._time
        status = self._status
        if time not in get_delivery_statuses(table):
            table.require_latest()
            self._set_aside()
            progress = build_delivery_progress(table, {time: status})
            if status == APPLIED:
                table = self._staged.commit(progress).table
            else:
                if self._staged:
                    self._staged.discard()
                table = table.record(progress)
        counts = self._staged.counts if self._staged else {}
        return SyncReport(time, status, self._attempts, counts, table)

    def _set_aside(self) -> None:
        """Quarantine rows that will not be applied. Runs before the commit so none are lost."""
        deliveries, time = self._deliveries, self._time
        if self._status == SUPERSEDED:
            folder = self._quarantine or (self._guard and self._guard.set_aside)
            quarantine_late_deliveries(deliveries, [time], folder)
            return
        if self._quarantine:
            folder = OutputFolder(self._table.spark, self._quarantine)
            folder.append(deliveries.rejected_at(time), format_delivery_time(time))
        if self._status == REFUSED:
            self._guard.hold_back(deliveries, time)


def sync_backlog(
    table_path: str,
    deliveries: SnapshotBatch,
    *,
    quarantine: str | None = None,
    guard: DeleteGuard | None = None,
    **merge_options,
) -> list[SyncReport]:
    """Merge unprocessed deliveries into a stored table, oldest first, one version per delivery.

    The sync is idempotent and safe to restart at any point; a run with no new deliveries writes
    nothing. A delivery that arrives after a newer one is quarantined instead of applied, and is
    reported once as ``superseded``. An ``empty`` delivery is recorded but not reported.

    Args:
        table_path: The path of the stored table.
        deliveries: Processed and unprocessed deliveries. Each timestamp is used as the batch time.
        quarantine: A folder for rejected rows, written once per delivery.
        guard: Rejects deliveries that exceed its delete threshold.
        merge_options: Passed to ``merge``, for example ``delete_missing=True``.
    """
    table = StoredTable.open(deliveries.rows.sparkSession, table_path)
    reports = []
    with scratch_scope():
        pending = (
            deliveries.without(get_delivery_statuses(table))
            .keyed_as(table.key_schema)
            .separated()
        )
        for time in pending.calendar:
            with scratch_scope():
                sync = DeliverySync(
                    table_path, pending, time, guard, quarantine, **merge_options
                )
                reports.append(sync.finish())
    return [report for report in reports if report.status != EMPTY]


@scratch_scope()
def screen_deliveries(
    target: KeyedTable, deliveries: SnapshotBatch, guard: DeleteGuard
) -> DataFrame:
    """Report a dry run of a full sync for each delivery, and quarantine the rejected ones.

    Each delivery is compared with the last accepted one, or initially with the target table, which
    is not modified. An empty delivery is always rejected.
    """
    deliveries = deliveries.keyed_as(target.key_schema).separated()
    baseline = target
    report_rows = []
    for time, is_usable in deliveries.calendar.items():
        delivery = conform_to_schema(deliveries.at(time), target.schema)
        report = merge(baseline, delivery, delete_missing=True, validate=False).report
        counts = Counter(dict(report.collect()))
        baseline_rows = counts[UPDATE] + counts[DELETE] + counts[SKIP]
        accepted = is_usable and guard.accepts(counts[DELETE], baseline_rows)
        report_rows.append(
            (time, accepted, baseline_rows, *(counts[op] for op in COUNT_COLUMNS))
        )
        if accepted:
            baseline = target.with_rows(delivery)
        else:
            guard.hold_back(deliveries, time)
    count_fields = ", ".join(
        f"{name} long" for name in ("baseline_rows", *COUNT_COLUMNS.values())
    )
    schema = f"delivered_at timestamp_ntz, accepted boolean, {count_fields}"
    return create_literal_df(target.rows.sparkSession, report_rows, schema)


def last_delivery(table: StoredTable) -> datetime | None:
    """Return the timestamp of the latest delivery applied to the table, if any."""
    recorded = table.progress.get(_LAST_DELIVERY)
    return datetime.fromisoformat(recorded) if recorded else None


def is_late(table: StoredTable, time: datetime) -> bool:
    """Return whether ``time`` is at or before the table's latest applied delivery."""
    latest_time = last_delivery(table)
    return latest_time is not None and time <= latest_time


def get_delivery_statuses(table: StoredTable) -> dict[datetime, str]:
    """Return the status of every delivery in the table's ledger, keyed by timestamp."""
    recorded = table.progress.get(LEDGER, {})
    return {datetime.fromisoformat(time): status for time, status in recorded.items()}


def build_delivery_progress(
    table: StoredTable, statuses: Mapping[datetime, str]
) -> Progress:
    """Build the progress metadata to commit after processing these deliveries."""
    entries = {time.isoformat(): status for time, status in statuses.items()}
    progress = {LEDGER: table.progress.get(LEDGER, {}) | entries}
    if applied_times := [
        time for time, status in statuses.items() if status == APPLIED
    ]:
        progress[_LAST_DELIVERY] = max(applied_times).isoformat()
    return progress


def quarantine_late_deliveries(
    deliveries: SnapshotBatch, times: Iterable[datetime], folder: str | None
) -> None:
    """Log a warning for each late delivery and write all its rows to ``folder``, if given."""
    for time in times:
        log.warning(
            "the delivery of %s came after a newer one and is not applied", time
        )
        if folder:
            late_df = with_problem(deliveries.raw_at(time), F.lit(LATE_DELIVERY))
            OutputFolder(late_df.sparkSession, folder).append(
                late_df, f"{format_delivery_time(time)}-late"
            )
