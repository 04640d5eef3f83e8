"""Apply a stream of single-row writes to a stored table or its version history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quietmerge.functions.names import column, columns
from quietmerge.operators.feeds import latest_per_key
from quietmerge.plans.write_log import extend_history, merge_writes, store_history
from quietmerge.sources.files import Folder
from quietmerge.sources.scratch import materialize
from quietmerge.sources.table import StoredTable
from quietmerge.sources.table_files import read_folders
from quietmerge.spec import LogSpec
from quietmerge.streaming.batches import MicroBatch, start_foreach_batch

_DAY_COLUMN = "qm_day"


def apply_writes(
    writes: DataFrame,
    spec: LogSpec,
    table_path: str,
    state_path: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge a stream of writes into a stored table. Late writes never overwrite newer ones.

    A streaming aggregation keeps each key's latest write in Spark's state store, including deletes.
    The table itself stores no ordering columns, so a no-op does not rewrite any partition.
    """
    # A stateful query's session has AQE disabled, so run the merges in the caller's session.
    spark = writes.sparkSession
    StoredTable.open(spark, table_path)
    latest_writes = latest_per_key(
        _select_log_columns(writes, spec), spec.keys, spec.order
    )

    def process_batch(batch: MicroBatch) -> None:
        # Compute the batch even on replay, because the state store does not advance otherwise.
        batch_df = materialize(batch.rows, session=spark)
        table = StoredTable.open(spark, table_path)
        if not batch.is_in(table):
            merge_writes(table, batch_df, spec, batch.progress)

    return start_foreach_batch(
        latest_writes, state_path, process_batch, interval, output_mode="update"
    )


def maintain_history(
    writes: DataFrame,
    spec: LogSpec,
    history_path: str,
    state_path: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a version history table, inserting late writes in event-time order.

    The job logs all writes under ``state_path``, since a late write can turn any later no-op into a
    change. The log is partitioned by day, and a batch skips the partitions before the day of its
    earliest write. The history table is created on first use.
    """
    log_dir = Folder(writes.sparkSession, f"{state_path}/log")
    event_date = column(spec.time).cast("date")

    def read_writes_since(start_date: date) -> DataFrame:
        partitions = [
            name
            for name in log_dir.names()
            if name >= f"{_DAY_COLUMN}={start_date.isoformat()}"
        ]
        return read_folders(
            log_dir.spark,
            log_dir.path,
            partitions,
            _select_log_columns(writes, spec).schema,
        )

    def process_batch(batch: MicroBatch) -> None:
        exists = StoredTable.exists(batch.spark, history_path)
        history = StoredTable.open(batch.spark, history_path) if exists else None
        if history and batch.is_in(history):
            return
        # A retried batch logs its writes twice, which is safe because duplicates count only once.
        batch.rows.withColumn(_DAY_COLUMN, event_date).write.parquet(
            log_dir.path, mode="append", partitionBy=_DAY_COLUMN
        )
        if history:
            extend_history(
                history, read_writes_since, batch.rows, spec, progress=batch.progress
            )
        else:
            store_history(history_path, batch.rows, spec, progress=batch.progress)

    return start_foreach_batch(
        _select_log_columns(writes, spec), state_path, process_batch, interval
    )


def _select_log_columns(writes: DataFrame, spec: LogSpec) -> DataFrame:
    return writes.select(*columns([*spec.keys, *spec.order, spec.op, *spec.values]))
