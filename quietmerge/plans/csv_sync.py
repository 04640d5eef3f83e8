"""Load CSV files into stored tables and export tables as CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quietmerge.operators.change_feed import require_equal
from quietmerge.operators.keyed import KeyedTable
from quietmerge.operators.snapshots import SnapshotBatch
from quietmerge.plans.backlog import SyncReport, get_delivery_statuses, sync_backlog
from quietmerge.sources.csv_records import join_lines, parse_records, strip_line_ending
from quietmerge.sources.csv_snapshot import read_snapshot, write_snapshot
from quietmerge.sources.inbox import read_csv_lines
from quietmerge.sources.scratch import scratch_scope
from quietmerge.sources.table import StoredTable


def sync_csv_folder(
    spark: SparkSession, inbox: str, table_path: str, **options
) -> list[SyncReport]:
    """Merge the unprocessed CSV deliveries in ``inbox`` into a stored table, oldest first.

    See ``sources.inbox`` for delivery naming and ``sources.csv_records`` for the CSV dialect.
    Fields map to the table's columns by position, excluding columns the table populates itself.
    ``options`` are passed to ``sync_backlog``; quarantined records include their file and raw text.
    """
    table = StoredTable.open(spark, table_path)
    return sync_csv_lines(table, read_csv_lines(spark, inbox), **options)


def sync_csv_lines(table: StoredTable, lines: DataFrame, **options) -> list[SyncReport]:
    """Like ``sync_csv_folder``, for the lines of complete deliveries, such as a micro-batch."""
    spec = table.spec
    source_columns = {*spec.keys, *spec.inserted(table.schema.names)}
    schema = StructType(
        [field for field in table.schema if field.name in source_columns]
    )
    pending_lines = (
        SnapshotBatch(lines, spec.keys).without(get_delivery_statuses(table)).rows
    )
    with scratch_scope():
        records = join_lines(pending_lines, len(schema)).drop(
            "line_count", "well_formed"
        )
        records = records.withColumn("csv_text", strip_line_ending(F.col("csv_text")))
        parsed_df = parse_records(
            records, schema, [name for name in spec.required if name in source_columns]
        )
        return sync_backlog(table.path, SnapshotBatch(parsed_df, spec.keys), **options)


def split_csv_files(
    spark: SparkSession, inbox: str, field_count: int, path: str
) -> DataFrame:
    """Split the files in ``inbox`` into records with ``join_lines`` and write them to ``path``.

    Well-formed records go to ``<path>/status=staged`` and malformed lines to
    ``<path>/status=quarantined``. Returns the rows of both partitions.
    """
    records = join_lines(read_csv_lines(spark, inbox), field_count)
    return _stage_or_quarantine(records, F.col("well_formed"), path)


def load_records(
    records: DataFrame, schema: StructType, required: Sequence[str], path: str
) -> DataFrame:
    """Parse raw CSV records in one pass, write them partitioned by status, and return all rows.

    Valid rows go to ``<path>/status=staged``. Invalid rows go to ``<path>/status=quarantined`` with
    their ``problem`` and raw ``csv_text``.
    """
    is_valid = F.col("problem").isNull()
    parsed_df = parse_records(records, schema, required)
    output_df = parsed_df.withColumn("csv_text", F.when(~is_valid, F.col("csv_text")))
    return _stage_or_quarantine(output_df, is_valid, path)


def publish_snapshot(table: KeyedTable, path: str) -> DataFrame:
    """Export a table as CSV and verify that syncing from the files would be a no-op.

    Returns the rows as read back. Raises ``MismatchError`` if any row differs from the table.
    """
    write_snapshot(table.rows, path)
    snapshot_df = read_snapshot(table.rows.sparkSession, path, table.schema)
    require_equal(table, snapshot_df, f"the snapshot {path}")
    return snapshot_df


def _stage_or_quarantine(rows: DataFrame, is_valid: Column, path: str) -> DataFrame:
    classified_df = rows.withColumn(
        "status", F.when(is_valid, "staged").otherwise("quarantined")
    )
    classified_df.write.partitionBy("status").parquet(path)
    return rows.sparkSession.read.schema(classified_df.schema).parquet(path)
