"""Keyed Parquet tables in which a write touches only the partitions that contain changes.

Spark's own partition overwrite cannot remove an emptied partition, and exposes a partially written
table if it fails. Instead, each write puts its partitions and its change feed into a new folder,
then publishes a manifest that points to those and to the unchanged partitions of earlier writes::

    table/_versions/0000000002/manifest.json
    table/data/write-5f0c.../rows/_qm_part=2024-03-01/*.parquet
    table/data/write-5f0c.../changes/*.parquet

Published files are never modified or removed. Readers therefore get snapshot isolation, and a write
that fails or conflicts with a concurrent write leaves the table unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quietmerge.errors import (
    ConcurrentWriteError,
    MissingKeyError,
    MissingTableError,
    QuietMergeError,
    SpecError,
)
from quietmerge.functions.names import column, columns, is_true, unpack_struct
from quietmerge.operators.conform import conform_to_schema
from quietmerge.operators.constraints import require_primary_key
from quietmerge.operators.inserts import last_assigned_identity
from quietmerge.operators.keyed import (
    DELETE,
    INSERT,
    SKIP,
    UNTOUCHED,
    KeyedTable,
    Mutation,
)
from quietmerge.operators.skew import join_on_keys, lookup
from quietmerge.sources.files import StagingFolder, Folder
from quietmerge.sources.layout import Layout
from quietmerge.sources.manifest import (
    MAX_PARTITIONS,
    Manifest,
    Progress,
    ManifestLog,
    check_partition_limit,
)
from quietmerge.sources.scratch import collect_bounded
from quietmerge.sources.table_files import (
    ChangeSummary,
    WriteStats,
    change_feed_schema,
    read_folders,
    write_changes,
    write_rows,
)
from quietmerge.spec import TableSpec

log = logging.getLogger(__name__)

# Inserts only append files to a partition. It is compacted once it has files from this many writes.
MAX_WRITES_PER_PARTITION = 16

# Pre-filtering the table by a batch's keys saves nothing above this fraction of the table's rows.
SMALL_BATCH_SHARE = 0.1

# Unchanged rows in a rewritten partition are copied without a shuffle if the outdated keys can be
# broadcast and the files are large enough. Smaller files are shuffled, which compacts them.
MAX_BROADCAST_KEY_BYTES = 64 * 2**20
HEALTHY_FILE_BYTES = 8 * 2**20
FOLDERS_MEASURED = 8


@dataclass(frozen=True)
class StoredTable:
    """One version of a stored table. Writing returns the next version and leaves this one valid."""

    spark: SparkSession
    path: str
    manifest: Manifest

    @classmethod
    def create(
        cls,
        path: str,
        rows: DataFrame,
        spec: TableSpec,
        layout: Layout | None = None,
        *,
        progress: Progress | None = None,
        validate: bool = True,
    ) -> StoredTable:
        """Store ``rows`` as version 0 of a new table.

        If ``validate`` is set, check the primary key and the partition limit before writing.
        """
        spark, path = rows.sparkSession, str(path)
        keyed = KeyedTable(rows, spec, path)
        ManifestLog(spark, path).require_free(0)
        empty_manifest = Manifest(-1, keyed.schema, spec, layout or Layout())
        if validate:
            require_primary_key(rows, spec.keys, path, spec.nullable_keys)
        if validate and empty_manifest.layout.columns:
            partitions = rows.select(
                empty_manifest.layout.partition(keyed.schema)
            ).distinct()
            check_partition_limit(partitions.count(), path)
        return cls(spark, path, empty_manifest).append(rows, progress)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        *,
        version: int | None = None,
        spec: TableSpec | None = None,
    ) -> StoredTable:
        """Open the latest or an earlier ``version``. ``spec`` overrides the stored column roles.

        Raises:
            MissingTableError: The table or version does not exist.
            MissingKeyError: The folder contains files, but no primary key is declared for them.
        """
        path = str(path)
        manifest_log = ManifestLog(spark, path)
        latest = manifest_log.latest()
        if latest is None and set(Folder(spark, path).names()) - {"data"}:
            raise MissingKeyError(
                f"{path} declares no primary key; store it as a keyed table"
            )
        if latest is None:
            raise MissingTableError(f"the table {path} does not exist")
        if version is not None and not 0 <= version <= latest:
            raise MissingTableError(f"the table {path} has no version {version}")
        manifest = manifest_log.read(latest if version is None else version)
        if spec is not None:
            spec.check(manifest.schema.names, path)
            if spec.keys != manifest.spec.keys:
                raise SpecError(
                    f"the key of {path} is {manifest.spec.keys}, not {spec.keys}"
                )
            manifest = manifest.with_spec(spec)
        return cls(spark, path, manifest)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a table has been published at ``path``."""
        return ManifestLog(spark, str(path)).has(0)

    @property
    def version(self) -> int:
        """The version number."""
        return self.manifest.version

    @property
    def schema(self) -> StructType:
        """The table schema."""
        return self.manifest.schema

    @property
    def spec(self) -> TableSpec:
        """The primary key and column roles."""
        return self.manifest.spec

    @property
    def key_schema(self) -> StructType:
        """The schema of the primary key columns."""
        return StructType([self.schema[name] for name in self.spec.keys])

    @property
    def progress(self) -> Progress:
        """The progress metadata that jobs have committed with their writes to this table."""
        return self.manifest.progress

    @cached_property
    def keyed(self) -> KeyedTable:
        """The full table as a statement target."""
        return self.keyed_part(self.rows())

    @cached_property
    def last_identity(self) -> int | None:
        """The identity high-water mark. Only a newly declared identity column requires a scan."""
        identity = self.spec.identity
        recorded = self.manifest.last_identity
        if identity and recorded is None and self.manifest.row_count:
            return self.rows().agg(last_assigned_identity(identity)).first()[0]
        return recorded

    def keyed_part(self, rows: DataFrame) -> KeyedTable:
        """Wrap a subset of the table's rows as the target of a statement that affects only them."""
        return KeyedTable(
            conform_to_schema(rows, self.schema),
            self.spec,
            self._name,
            self.last_identity,
        )

    def rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        folders = self.manifest.row_folders(partitions)
        return read_folders(self.spark, self.path, folders, self.schema)

    def rows_from(self, time_col: str, day: date) -> DataFrame:
        """Read the rows where ``time_col`` is null or falls on or after ``day``.

        Spark cannot skip Parquet files on a ``timestamp_ntz`` filter, so this prunes partitions
        explicitly if the table is partitioned by periods of that column.
        """
        layout, partitions = self.manifest.layout, None
        if layout.columns == (time_col,):
            partitions = {
                p for p in self.manifest.partitions if not layout.ends_before(p, day)
            }
        return self.rows(partitions).where(
            ~is_true(column(time_col).cast("date") < day.isoformat())
        )

    def matching(self, values: DataFrame) -> KeyedTable:
        """Semi-join the table with ``values`` on all columns of ``values``.

        Partitions that cannot contain a match are pruned, and if Spark estimates that ``values``
        is small enough to broadcast, the table is not shuffled.
        """
        join_keys = values.columns
        filter_df = conform_to_schema(
            values, StructType([self.schema[name] for name in join_keys])
        )
        join = join_on_keys if set(self.spec.keys) <= set(join_keys) else lookup
        null_safe = not set(join_keys) <= set(self.spec.required)
        candidates = self.rows(self.partitions_for(filter_df))
        rows = join(
            candidates,
            filter_df.distinct(),
            join_keys,
            "left_semi",
            null_safe=null_safe,
        )
        return self.keyed_part(rows)

    def partitions_for(self, values: DataFrame) -> Collection[str]:
        """Return the partitions that may contain ``values``, which must use the table's types."""
        layout = self.manifest.layout
        existing = self.manifest.partitions.keys()
        if len(existing) < 2 or not set(layout.columns) <= set(values.columns):
            return existing
        names_df = values.select(layout.partition(self.schema)).distinct()
        return existing & {
            row[0] for row in collect_bounded(names_df, MAX_PARTITIONS, "partitions")
        }

    def target_for(self, batch: DataFrame) -> KeyedTable:
        """Return the rows matching the keys of a relatively small batch, or else the full table."""
        if batch.count() > SMALL_BATCH_SHARE * self.manifest.row_count:
            return self.keyed
        return self.matching(batch.select(*columns(self.spec.keys)))

    def changes(self, since: int = 0) -> DataFrame:
        """Read the change feed (``version``, ``op``, ``old``, ``new``) after version ``since``."""
        manifests = self.history(since + 1)
        if bulk_loads := [
            manifest.version for manifest in manifests if manifest.bulk_load
        ]:
            raise QuietMergeError(
                f"the bulk loads {bulk_loads} of {self.path} have no change feed"
            )
        return self._read_changes(manifests)

    def history(self, first: int = 0) -> list[Manifest]:
        """Return the manifests from version ``first`` through this version."""
        manifest_log = ManifestLog(self.spark, self.path)
        return [
            manifest_log.read(version) for version in range(first, self.version + 1)
        ]

    def write(
        self, mutation: Mutation, progress: Progress | None = None
    ) -> WriteResult:
        """Stage and commit the effective changes of a statement built against this version.

        If nothing changed, no data is written, and a version is only added to record ``progress``.

        Raises:
            ConcurrentWriteError: This is no longer the latest version.
            NullViolationError: A written row has a null in a required column.
            SpecError: The statement targets another table or version.
        """
        return self.stage(mutation).commit(progress)

    def stage(self, mutation: Mutation) -> StagedWrite:
        """Stage and count the changes without publishing them; the first phase of ``write``.

        This is the only pass over the whole statement; the commit phase reads only its result.
        """
        if mutation.target.name != self._name:
            raise SpecError(
                f"a statement on {mutation.target.name} does not fit {self._name}"
            )
        with self._new_write().discarded_on_error() as staging:
            return StagedWrite(
                self, staging, write_changes(mutation, self.manifest, staging.path)
            )

    def append(self, rows: DataFrame, progress: Progress | None = None) -> StoredTable:
        """Bulk-load rows whose keys are known to be new. They are not added to the change feed."""
        return self.replace_partitions((), rows, progress)[0]

    def replace_partitions(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        progress: Progress | None = None,
        layout: Layout | None = None,
    ) -> tuple[StoredTable, StagingFolder]:
        """Drop ``partitions`` and bulk-load ``rows``; return the new table and the folder written.

        Changing the ``layout`` requires replacing all partitions.
        """
        base = replace(self.manifest, layout=layout or self.manifest.layout)
        delete_counts = {DELETE: self.rows(partitions).count()} if partitions else {}
        with self._new_write().discarded_on_error() as staging:
            stats = write_rows(conform_to_schema(rows, self.schema), base, staging.path)
        manifest = base.next_version({INSERT: stats.count, **delete_counts}, progress)
        manifest = replace(manifest, bulk_load=True)
        return self._publish_rows(manifest, staging, stats, partitions), staging

    def overwrite(
        self,
        rows: DataFrame,
        progress: Progress | None = None,
        *,
        spec: TableSpec | None = None,
        layout: Layout | None = None,
    ) -> StoredTable:
        """Bulk-load ``rows``, overwriting both the table's data and its schema."""
        keyed = KeyedTable(rows, spec or self.spec, self.path)
        empty_manifest = replace(
            self.manifest.with_spec(keyed.spec),
            schema=keyed.schema,
            layout=layout or self.manifest.layout,
            partitions={},
            row_count=0,
        )
        return StoredTable(self.spark, self.path, empty_manifest).append(rows, progress)

    def record(
        self, progress: Progress, counts: Mapping[str, int] | None = None
    ) -> StoredTable:
        """Publish a metadata-only version that records ``progress``."""
        return self._publish(self.manifest.next_version(counts or {}, progress))

    def require_latest(self) -> None:
        """Raise ``ConcurrentWriteError`` if another writer has published a later version."""
        ManifestLog(self.spark, self.path).require_free(self.version + 1)

    @property
    def _name(self) -> str:
        return f"{self.path} (version {self.version})"

    def _new_write(self) -> StagingFolder:
        return StagingFolder(self.spark, f"{self.path}/data", "write")

    def _read_changes(self, manifests: Iterable[Manifest]) -> DataFrame:
        folders = [
            folder for manifest in manifests for folder in manifest.change_folders()
        ]
        return read_folders(
            self.spark, self.path, folders, change_feed_schema(self.schema)
        )

    def _publish_rows(
        self,
        manifest: Manifest,
        staging: StagingFolder,
        stats: WriteStats,
        replaced: Collection[str],
    ) -> StoredTable:
        if identity := self.spec.identity:
            high_water_mark = identity.furthest(self.last_identity, stats.last_identity)
            manifest = replace(manifest, last_identity=high_water_mark)
        return self._publish(
            manifest.with_files(staging.name, stats.partitions, replaced), staging
        )

    def _publish(
        self, manifest: Manifest, staging: StagingFolder | None = None
    ) -> StoredTable:
        try:
            ManifestLog(self.spark, self.path).publish(manifest)
        except ConcurrentWriteError:
            # After any other error the version may have been published, so its files must be kept.
            if staging is not None:
                staging.discard()
            raise
        return StoredTable(self.spark, self.path, manifest)


@dataclass(frozen=True)
class StagedWrite:
    """A statement's changes, staged and counted but not yet committed.

    Attributes:
        base: The table version that the changes were computed against.
        draft: The staging folder that contains the changes.
        summary: The row counts and affected partitions.
    """

    base: StoredTable
    draft: StagingFolder
    summary: ChangeSummary

    @property
    def counts(self) -> Mapping[str, int]:
        """The number of rows inserted, updated, deleted and skipped."""
        return self.summary.counts

    def with_skips(self, skips: int) -> StagedWrite:
        """Override the skip count, for a statement that was staged on a subset of its rows."""
        return replace(
            self, summary=replace(self.summary, counts={**self.counts, SKIP: skips})
        )

    def discard(self) -> None:
        """Delete the staged changes."""
        self.draft.discard()

    def commit(self, progress: Progress | None = None) -> WriteResult:
        """Write the affected partitions and publish them together with ``progress``."""
        base = self.base
        with_removals = self.summary.losing
        with_additions = self.summary.gaining
        if not (with_removals or with_additions):
            self.discard()
            log.info("%s: nothing to write, %s", base.path, self.counts)
            table = base.record(progress, self.counts) if progress else base
            return WriteResult.of(table, self.counts)

        existing = base.manifest.partitions
        to_compact = {
            p
            for p in with_additions
            if len(existing.get(p, ())) >= MAX_WRITES_PER_PARTITION
        }
        replaced = with_removals | to_compact
        manifest = base.manifest.next_version(self.counts, progress)
        manifest = replace(manifest, change_feed=self.draft.name)
        changes = base._read_changes([manifest])
        with self.draft.discarded_on_error():
            base.require_latest()
            check_partition_limit(
                len(existing.keys() - with_removals | with_additions), base.path
            )
            stats = self._write_partitions(replaced, changes)
        table = base._publish_rows(manifest, self.draft, stats, replaced)
        log.info(
            "%s: %s, %d partitions replaced", base.path, self.counts, len(replaced)
        )
        return WriteResult(table, self.counts, changes)

    def _write_partitions(
        self, replaced: Collection[str], changes: DataFrame
    ) -> WriteStats:
        """Write the upserted rows and the unchanged rows of the ``replaced`` partitions."""
        manifest = self.base.manifest
        spec = self.base.spec
        folder = self.draft.path
        upserts = changes.where(F.col("op") != DELETE).select("new.*")
        outdated_keys = changes.where(F.col("op") != INSERT).select(
            *unpack_struct("old", spec.keys)
        )

        def read_excluding(keys: DataFrame) -> DataFrame:
            existing_df = self.base.rows(replaced)
            return join_on_keys(
                existing_df, keys, spec.keys, "left_anti", spec.nullable_keys
            )

        if self._can_copy_in_place(replaced):
            return write_rows(
                upserts, manifest, folder, read_excluding(F.broadcast(outdated_keys))
            )
        return write_rows(
            upserts.unionByName(read_excluding(outdated_keys)), manifest, folder
        )

    def _can_copy_in_place(self, replaced: Collection[str]) -> bool:
        if self.summary.outdated_key_bytes > MAX_BROADCAST_KEY_BYTES:
            return False
        sampled_folders = self.base.manifest.row_folders(replaced)[:FOLDERS_MEASURED]
        root = Folder(self.base.spark, self.base.path)
        return root.mean_file_size(sampled_folders) >= HEALTHY_FILE_BYTES


@dataclass(frozen=True)
class WriteResult:
    """The result of a write.

    Attributes:
        table: The table after the write.
        counts: The number of rows inserted, updated, deleted and skipped.
        changes: The change feed records produced by the write.
    """

    table: StoredTable
    counts: Mapping[str, int]
    changes: DataFrame

    @classmethod
    def of(
        cls, table: StoredTable, counts: Mapping[str, int] | None = None
    ) -> WriteResult:
        """Build a result with an empty change feed. ``counts`` defaults to the table's counts."""
        counts = table.manifest.counts if counts is None else counts
        return cls(table, counts, table.changes(since=table.version))

    def outcomes(self, proposed: DataFrame | None = None) -> DataFrame:
        """Return the table after the write, with an ``outcome`` column.

        ``proposed`` has one row per key targeted by the statement, to distinguish skipped rows from
        untouched ones; its other columns are joined in. Without it, all unchanged rows are marked
        as skipped.
        """
        spec = self.table.spec
        upserts = self.changes.where(F.col("op") != DELETE)
        upserts = upserts.select(
            *unpack_struct("new", spec.keys), F.col("op").alias("outcome")
        )
        rows = join_on_keys(
            self.table.rows(), upserts, spec.keys, "left", spec.nullable_keys
        )
        if proposed is None:
            return rows.withColumn("outcome", F.coalesce("outcome", F.lit(SKIP)))
        skips = proposed.withColumn("_qm_skip", F.lit(SKIP))
        rows = join_on_keys(rows, skips, spec.keys, "left", spec.nullable_keys)
        outcome = F.coalesce("outcome", "_qm_skip", F.lit(UNTOUCHED))
        return rows.withColumn("outcome", outcome).drop("_qm_skip")

    def deleted(self) -> DataFrame:
        """Return the rows that the write deleted, with the same columns as ``outcomes``."""
        deletes = self.changes.where(F.col("op") == DELETE)
        return deletes.select("old.*", F.col("op").alias("outcome"))
