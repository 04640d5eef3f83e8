"""Rebuild a streaming job's results by replaying its archived input."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quietmerge.functions.names import column
from quietmerge.functions.times import timestamp_ntz_literal
from quietmerge.sources.inbox import read_stream

DEFAULT_RUNS = 2


def backfill(
    archive: DataFrame,
    arrival_col: str,
    input_path: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_runs: int = DEFAULT_RUNS,
) -> None:
    """Replay archived rows through a streaming job in ``arrival_col`` order.

    Each time range is written to ``input_path`` and processed by one run of the job, which then
    stops, as it would under a scheduler. The job can then continue with live data.
    """
    for rows in split_by_arrival(archive, arrival_col, num_runs):
        rows.write.mode("append").parquet(input_path)
        start_job(
            read_stream(archive.sparkSession, input_path, archive.schema)
        ).awaitTermination()


def split_by_arrival(
    archive: DataFrame, arrival_col: str, num_splits: int = DEFAULT_RUNS
) -> Iterator[DataFrame]:
    """Split rows into ``num_splits`` equal time ranges of ``arrival_col``, oldest first."""
    arrival_time = column(arrival_col)
    min_time, max_time = archive.agg(F.min(arrival_time), F.max(arrival_time)).first()
    remaining = archive
    for index in range(1, num_splits if min_time != max_time else 1):
        end = timestamp_ntz_literal(
            min_time + (max_time - min_time) / num_splits * index
        )
        yield remaining.where(arrival_time < end)
        remaining = archive.where(arrival_time >= end)
    yield remaining
