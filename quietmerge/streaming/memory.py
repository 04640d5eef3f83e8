"""Per-key streaming state, persisted in a table between batches.

Spark's arbitrary stateful operators pass all of a key's rows to one Python function, unsorted,
which does not scale to hot keys. With the state in a table, a batch is an ordinary, skew-tolerant
Spark job. It reads only the partitions that may contain its keys, and appends only its own rows.

The job is the table's only reader, so it deletes the files it wrote once they are superseded.
Cleanup of files from earlier runs is left to ``retention.find_expired_folders``.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietmerge.functions.names import column, columns
from quietmerge.operators.feeds import latest_per_key
from quietmerge.sources.files import StagingFolder
from quietmerge.sources.layout import Layout
from quietmerge.sources.manifest import MAX_PARTITIONS
from quietmerge.sources.scratch import materialize
from quietmerge.sources.table import StoredTable
from quietmerge.spec import TableSpec
from quietmerge.streaming.batches import MicroBatch

# A partition is compacted, dropping its outdated rows, once this many batches have appended to it.
COMPACT_EVERY = 8

# When buckets average more rows than this, the bucket count is multiplied by ``BUCKET_GROWTH``.
BUCKET_ROWS = 1_000_000
BUCKET_GROWTH = 4

_AGE = "_qm_remembered_in"


class KeyStateStore:
    """The latest row for each key, kept in a stored table that is created from ``initial_df``.

    The table is hash-partitioned by key, and the bucket count grows with its size. Given a ``day``
    column, it is partitioned by day instead, so expired days can be dropped without reading them.
    """

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        initial_df: DataFrame,
        day: str | None = None,
    ):
        self._keys = list(keys)
        spark = initial_df.sparkSession
        self._own_folders: dict[str, StagingFolder] = {}
        if StoredTable.exists(spark, path):
            self._table = StoredTable.open(spark, path)
            return
        layout = (
            Layout.by_period("day", day) if day else Layout.by_hash(*keys, buckets=1)
        )
        rows = initial_df.withColumn(_AGE, F.lit(0).cast("long"))
        spec = TableSpec([*keys, _AGE])
        self._table = StoredTable.create(path, rows, spec, layout, validate=False)

    def holds(self, batch: MicroBatch) -> bool:
        """Return whether the batch's state has been committed, the last step in processing it."""
        return batch.is_in(self._table)

    def recall(self, rows: DataFrame, *, stored_keys: bool = False) -> DataFrame:
        """Return the latest state for the keys in ``rows``.

        The keys are materialized so Spark knows their actual size; the state is only shuffled if
        there are many. Set ``stored_keys`` if ``rows`` is already just the distinct keys, read from
        a stored table.
        """
        table = self._table
        if not table.manifest.row_count:
            return table.rows().drop(_AGE)
        keys_df = (
            rows
            if stored_keys
            else materialize(rows.select(*columns(self._keys)).distinct())
        )
        state_df = table.rows(table.partitions_for(keys_df)).join(
            keys_df, self._keys, "left_semi"
        )
        return materialize(self._latest(state_df).drop(_AGE))

    def remember(
        self, batch: MicroBatch, rows: DataFrame, expire_before: date = date.min
    ) -> None:
        """Store one new state row per key and evict the days before ``expire_before``."""
        table = self._table
        manifest = self._table.manifest
        existing = manifest.partitions
        layout = self._fitting_layout()
        expired = {
            name
            for name in existing
            if manifest.layout.ends_before(name, expire_before)
        }
        to_compact = {
            name
            for name in existing.keys() - expired
            if len(existing[name]) >= COMPACT_EVERY or layout != manifest.layout
        }
        rows = rows.withColumn(_AGE, F.lit(table.version + 1).cast("long"))
        if expire_before > date.min:
            rows = rows.where(column(*layout.columns) >= expire_before.isoformat())
        if to_compact:
            rows = self._latest(table.rows(to_compact).unionByName(rows))
        replaced = expired | to_compact
        self._table, staging = table.replace_partitions(
            replaced, rows, batch.progress, layout
        )
        self._release(manifest.row_folders(replaced), staging)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self._keys, [_AGE])

    def _fitting_layout(self) -> Layout:
        layout = self._table.manifest.layout
        row_count = self._table.manifest.row_count
        buckets = layout.buckets
        while (
            row_count > buckets * BUCKET_ROWS
            and buckets * BUCKET_GROWTH <= MAX_PARTITIONS
        ):
            buckets *= BUCKET_GROWTH
        return (
            Layout.by_hash(*self._keys, buckets=buckets)
            if layout.kind == "hash"
            else layout
        )

    def _release(self, superseded: Collection[str], last_write: StagingFolder) -> None:
        """Track the folders of ``last_write`` and delete superseded folders written by this run."""
        folders = self._table.manifest.row_folders()
        self._own_folders |= {
            folder: last_write for folder in folders if last_write.name in folder
        }
        if last_write not in self._own_folders.values():
            last_write.discard()
        for folder in superseded:
            if staging := self._own_folders.pop(folder, None):
                is_in_use = staging in self._own_folders.values()
                staging.discard(
                    folder.partition(f"{staging.name}/")[2] if is_in_use else "."
                )
