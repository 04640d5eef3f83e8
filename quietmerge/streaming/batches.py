"""Run a handler on each micro-batch, with progress tracking for exactly-once writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quietmerge.sources.manifest import Progress
from quietmerge.sources.scratch import scratch_scope
from quietmerge.sources.table import StoredTable


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch. After a failure Spark replays the same rows with the same batch ID.

    Batch IDs (``number``) restart with a new checkpoint, so they are unique only per query ID.
    """

    rows: DataFrame
    query_id: str
    number: int

    @property
    def spark(self) -> SparkSession:
        """The session of the running query."""
        return self.rows.sparkSession

    @property
    def label(self) -> str:
        """The label that identifies the batch in an ``OutputFolder``."""
        return f"{self.query_id}-{self.number:010d}"

    @property
    def progress(self) -> Progress:
        """The progress metadata that marks this batch as committed to a stored table."""
        return {self._progress_key: self.number}

    def is_in(self, table: StoredTable) -> bool:
        """Return whether this batch has already been committed to ``table``."""
        return table.progress.get(self._progress_key, -1) >= self.number

    @property
    def _progress_key(self) -> str:
        return f"stream {self.query_id}"


def start_foreach_batch(
    stream: DataFrame,
    state_path: str,
    process_batch: Callable[[MicroBatch], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` per batch and checkpoints under ``state_path``."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            process_batch(MicroBatch(batch_df, query_id, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{state_path}/checkpoint")
        .trigger(**trigger)
        .start()
    )
