"""Run single statements against a stored table."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quietmerge.errors import ConcurrentWriteError, KeyViolationError
from quietmerge.functions.names import columns
from quietmerge.operators.conform import conform_to_schema
from quietmerge.operators.constraints import require_primary_key, require_no_violations
from quietmerge.operators.inserts import (
    ACCEPTED,
    insert_rows,
    classify_inserts,
    recompute_columns,
)
from quietmerge.operators.keyed import UPDATE, KeyedTable, Mutation
from quietmerge.operators.statements import Assignments, apply_images, update_where
from quietmerge.sources.layout import Layout
from quietmerge.sources.manifest import MAX_PARTITIONS
from quietmerge.sources.outputs import OutputFolder
from quietmerge.sources.scratch import collect_bounded, materialize
from quietmerge.sources.table import WriteResult, StoredTable
from quietmerge.spec import TableSpec

log = logging.getLogger(__name__)

# Maximum number of times a statement is replanned after a concurrent write conflict.
MAX_RETRIES = 10


def run_statement(
    spark: SparkSession,
    table_path: str,
    statement: Callable[[KeyedTable], Mutation],
    *,
    spec: TableSpec | None = None,
    quarantine: str | None = None,
) -> WriteResult:
    """Apply a statement to the latest version of a table and commit its effective changes.

    If another writer commits first, the statement is retried against the new version.

    Args:
        spark: The Spark session.
        table_path: The path of the stored table.
        statement: Any operator that takes a keyed table and returns a mutation.
        spec: Column roles that replace the stored ones for this and later writes.
        quarantine: A folder for the rows that the statement rejects. They are written before the
            table commit, so a failure can duplicate them but cannot lose them.
    """
    batch_id = uuid.uuid4().hex

    def attempt_write(table: StoredTable) -> WriteResult:
        mutation = statement(table.keyed)
        if quarantine and mutation.rejected is not None:
            OutputFolder(spark, quarantine).append(mutation.rejected, batch_id)
        return table.write(mutation)

    return _retry_on_conflict(spark, table_path, attempt_write, spec)


def update_table(
    spark: SparkSession,
    table_path: str,
    assignments: Assignments,
    where: str | Column = "true",
) -> WriteResult:
    """Run a bulk ``update_where`` on a stored table, pruning unchanged partitions.

    A first pass reads only the columns that the statement references to find the partitions with
    effective changes. Full rows are then read from those partitions only.
    """

    def attempt_write(table: StoredTable) -> WriteResult:
        def plan_update(rows: DataFrame) -> Mutation:
            return update_where(
                table.keyed_part(rows.where(where)), assignments, validate=False
            )

        partition = table.manifest.layout.partition(table.schema, F.col("old"))
        changed_partition = F.when(F.col("op") == UPDATE, partition)
        counts_df = (
            plan_update(table.keyed.rows).classified.groupBy(changed_partition).count()
        )
        partition_counts = dict(
            collect_bounded(counts_df, MAX_PARTITIONS + 1, "partitions")
        )
        skip_count = partition_counts.pop(None, 0)
        return (
            table.stage(plan_update(table.rows(partition_counts)))
            .with_skips(skip_count)
            .commit()
        )

    return _retry_on_conflict(spark, table_path, attempt_write)


def apply_statement(
    table_path: str,
    inserted: DataFrame,
    deleted: DataFrame,
    *,
    order_by: Sequence[str] = (),
    spec: TableSpec | None = None,
    quarantine: str | None = None,
) -> WriteResult:
    """Apply a statement's new and old row images to any stored table; see ``apply_images``.

    An insert missing a required value goes to ``quarantine``, or raises an error if none is set.
    """

    def statement(target: KeyedTable) -> Mutation:
        has_quarantine = quarantine is not None
        return apply_images(
            target, inserted, deleted, order_by=order_by, reject_nulls=has_quarantine
        )

    spark = inserted.sparkSession
    return run_statement(spark, table_path, statement, spec=spec, quarantine=quarantine)


def insert_checked(
    table_path: str, rows: DataFrame, quarantine: str | None = None
) -> tuple[WriteResult, DataFrame]:
    """Insert ``rows``, enforcing the primary key; return the write result and classified rows.

    Rows that violate the key go to ``quarantine`` and the others are appended. Without a
    quarantine, any violation fails the whole insert before anything is written.
    """
    table = StoredTable.open(rows.sparkSession, table_path)
    classified_df = materialize(classify_inserts(table.keyed, rows))
    is_accepted = F.col("verdict") == ACCEPTED
    if quarantine is None:
        violations = classified_df.where(~is_accepted).select(
            *columns(table.spec.keys), "verdict"
        )
        require_no_violations(
            violations,
            KeyViolationError,
            f"the insert violates the key of {table.path}",
        )
    else:
        OutputFolder(table.spark, quarantine).append(classified_df.where(~is_accepted))
    result = table.write(
        insert_rows(table.keyed, classified_df.where(is_accepted), validate=False)
    )
    return result, classified_df


def change_schema(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    mapping: Mapping[str, str | Column] | None = None,
    *,
    spec: TableSpec | None = None,
    layout: Layout | None = None,
) -> StoredTable:
    """Rewrite a table with a new schema, and optionally new column roles or a new layout.

    See ``conform_to_schema``. Later statements automatically compare and assign the new columns.
    """
    table = StoredTable.open(spark, table_path)
    migrated = KeyedTable(
        conform_to_schema(table.rows(), schema, mapping), spec or table.spec, table.path
    )
    if migrated.key_schema != table.keyed.key_schema or set(mapping or ()) & set(
        migrated.keys
    ):
        require_primary_key(
            migrated.rows, migrated.keys, table.path, migrated.spec.nullable_keys
        )
    return table.overwrite(
        recompute_columns(migrated, migrated.rows), spec=migrated.spec, layout=layout
    )


def process_table_changes(
    table: StoredTable,
    transform: Callable[[DataFrame], DataFrame],
    output_path: str,
    ops: Sequence[str] = (UPDATE,),
    since: int = 0,
) -> DataFrame:
    """Apply a transformation, such as an audit, to a table's effective changes.

    For each version after ``since`` that has changes, the result is appended to ``output_path``
    exactly once, so a rerun after a failure catches up. Returns all rows in that folder.
    """
    folder = OutputFolder(table.spark, output_path)
    op_filter = F.col("op").isin(*ops)
    for manifest in table.history(since + 1):
        batch_id = f"{manifest.version:010d}"
        if manifest.change_feed and not folder.holds(batch_id):
            changes = StoredTable(table.spark, table.path, manifest).changes(
                manifest.version - 1
            )
            folder.append(transform(changes.where(op_filter)), batch_id)
    return folder.read(transform(table.changes(table.version)).schema)


def _retry_on_conflict(
    spark: SparkSession,
    table_path: str,
    attempt_write: Callable[[StoredTable], WriteResult],
    spec: TableSpec | None = None,
) -> WriteResult:
    for _ in range(MAX_RETRIES):
        try:
            return attempt_write(StoredTable.open(spark, table_path, spec=spec))
        except ConcurrentWriteError as conflict:
            log.warning("%s; planning the statement again", conflict)
    return attempt_write(StoredTable.open(spark, table_path, spec=spec))
