"""Assign consecutive row numbers without shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quietmerge.functions.names import columns
from quietmerge.sources.scratch import materialize

_RUN = "_qm_run"
_LOCAL_INDEX = "_qm_serial"
_OFFSET = "_qm_shift"


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers starting at 1, ordered by ``order_by``.

    The numbers do not depend on the partitioning, as long as ``order_by`` has no ties.
    """
    sort_cols = columns(order_by)
    sorted_df = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return add_presorted_row_numbers(sorted_df, [F.spark_partition_id()], output_col)


def add_presorted_row_numbers(
    rows: DataFrame, run_keys: Sequence[Column], output_col: str
) -> DataFrame:
    """Add row numbers to presorted rows without sorting them again.

    A run is a contiguous block of rows read by one task, such as a sorted range partition or a
    file split. ``run_keys`` identify the runs and define their order. Each task indexes its own
    rows, and the indexes are materialized before use, so task retries cannot change the numbering.
    The offsets (one hash and offset per run) are joined back without collecting to the driver.
    """
    local_index = F.monotonically_increasing_id()
    row_count = F.count("*")
    indexed_df = materialize(
        rows.withColumns({_RUN: F.struct(*run_keys), _LOCAL_INDEX: local_index})
    )
    # This unpartitioned window has only one row per task or input split.
    cumulative_count = F.sum(row_count).over(Window.orderBy(_RUN))
    offsets = indexed_df.groupBy(_RUN).agg(
        (cumulative_count - F.max(_LOCAL_INDEX)).alias(_OFFSET)
    )
    hashed_run_key = {_RUN: F.xxhash64(_RUN)}
    return (
        indexed_df.withColumns(hashed_run_key)
        .join(materialize(offsets.withColumns(hashed_run_key)), _RUN)
        .withColumn(output_col, F.col(_LOCAL_INDEX) + F.col(_OFFSET))
        .drop(_RUN, _LOCAL_INDEX, _OFFSET)
    )
