"""Filter no-op writes out of a stream and monitor no-op counts per writer.

Both jobs process writes in arrival order; see ``operators.arrivals``.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quietmerge.functions.names import column, columns
from quietmerge.functions.times import window_start
from quietmerge.operators.arrivals import (
    CHANGED,
    COPY,
    EXPIRED,
    FIRST,
    LATE,
    PASSING_VERDICTS,
    build_initial_state,
    classify_arrivals,
    compute_state_updates,
)
from quietmerge.operators.keyed import DELETE
from quietmerge.operators.rollup import IncrementalRollup
from quietmerge.operators.skew import count_keys
from quietmerge.session import fixed_settings
from quietmerge.sources.layout import Layout
from quietmerge.sources.outputs import OutputFolder
from quietmerge.sources.scratch import materialize, create_literal_df
from quietmerge.spec import LogSpec
from quietmerge.streaming.batches import MicroBatch, start_foreach_batch
from quietmerge.streaming.memory import KeyStateStore
from quietmerge.streaming.totals import apply_batch_delta

_COUNTS_LAYOUT = Layout.by_period("month", "window_start")
_LAST_SEEN_DATE = "_qm_last_day"
_IS_FIRST = "_qm_is_first"
_IS_LAST = "_qm_is_last"

# A task can write all four partitions of a classified batch without sorting, provided the limit
# is five open writers. Four 32 MB row groups buffer no more than one default 128 MB row group.
_UNSORTED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "5",
    "parquet.block.size": str(32 * 2**20),
}


def drop_no_ops(
    writes: DataFrame,
    spec: LogSpec,
    output_path: str,
    state_path: str,
    *,
    idle_limit: timedelta | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to ``output_path`` only the writes that differ from their key's previous value.

    Late writes are dropped. Each emitted write has a ``reason``: ``first`` for a new key,
    ``changed`` for a new value, or ``expired`` if the key's state had expired.

    Args:
        writes: Streaming DataFrame of writes.
        spec: Column specification of the write log.
        output_path: Directory for the emitted writes.
        state_path: State directory dedicated to this job.
        idle_limit: State TTL. A key expires after going longer than this without a write. Values
            are evicted one day at a time, and only the key itself is retained. The trade-off is
            that each key's first write after expiry is always emitted.
        interval: Trigger interval, if the job should run continuously.
    """
    empty_df = create_literal_df(writes.sparkSession, [], writes.schema)
    empty_state = build_initial_state(empty_df, writes.schema, spec)
    keys = columns(spec.keys)
    sink = OutputFolder(writes.sparkSession, output_path)
    should_emit = F.col("verdict").isin(*PASSING_VERDICTS)
    if idle_limit is None:
        state_store = KeyStateStore(f"{state_path}/memory", spec.keys, empty_state)
    else:
        state_store = KeyStateStore(
            f"{state_path}/memory",
            spec.keys,
            _add_last_seen_date(empty_state, spec),
            _LAST_SEEN_DATE,
        )
        seen_key_store = KeyStateStore(
            f"{state_path}/seen", spec.keys, empty_df.select(*keys)
        )

    def process_batch(batch: MicroBatch) -> None:
        if state_store.holds(batch):
            return
        key_counts = count_keys(batch.rows, spec.keys)
        state_df = state_store.recall(key_counts.keys, stored_keys=True)
        classified_df = classify_arrivals(
            batch.rows, state_df, spec, idle_limit, key_counts
        )
        classified_df, max_arrival = _materialize_classified_batch(
            classified_df.where(should_emit | F.col("memory").isNotNull()), spec
        )
        state_updates = compute_state_updates(classified_df.where(F.col(_IS_LAST)))
        output_df = classified_df.where(should_emit).drop("memory", _IS_LAST)
        output_df = output_df.withColumnRenamed("verdict", "reason")
        if idle_limit is None:
            sink.append(output_df.drop(_IS_FIRST), batch.label)
            state_store.remember(batch, state_updates)
            return
        if not seen_key_store.holds(batch):
            missing_keys = output_df.where(F.col(_IS_FIRST)).select(*keys)
            expired_keys = seen_key_store.recall(missing_keys)
            sink.append(_mark_expired_keys(output_df, expired_keys, spec), batch.label)
            seen_key_store.remember(
                batch, missing_keys.join(expired_keys, list(spec.keys), "left_anti")
            )
        cutoff_date = (max_arrival - idle_limit).date() if max_arrival else date.min
        state_store.remember(
            batch, _add_last_seen_date(state_updates, spec), cutoff_date
        )

    return start_foreach_batch(writes, state_path, process_batch, interval)


def monitor_no_ops(
    writes: DataFrame,
    spec: LogSpec,
    initial_df: DataFrame,
    counts_path: str,
    state_path: str,
    *,
    writer: str,
    window_hours: int = 4,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table counting ``changes``, ``no_ops`` and ``late`` writes per window and writer.

    Counts are published after every batch, so partial counts for the current window are visible.

    Args:
        writes: Streaming DataFrame of writes.
        spec: Column specification of the write log.
        initial_df: Snapshot of the table before the first write.
        counts_path: Path of the counts table, created on first use.
        state_path: State directory dedicated to this job.
        writer: Column that identifies the source application.
        window_hours: Length of each arrival-time window, in hours.
        interval: Trigger interval, if the job should run continuously.
    """
    state_store = KeyStateStore(
        f"{state_path}/memory",
        spec.keys,
        build_initial_state(initial_df, writes.schema, spec),
    )
    verdict = F.col("verdict")
    # A key with no state is not in the table, so deleting it is a no-op.
    is_change = (verdict == CHANGED) | (
        (verdict == FIRST) & (column(spec.op) != DELETE)
    )
    is_late = verdict == LATE
    conditions = {
        "changes": is_change,
        "no_ops": ~is_change & ~is_late,
        "late": is_late,
    }
    sums = {name: condition.cast("long") for name, condition in conditions.items()}
    rollup = IncrementalRollup(
        ["window_start", writer], "writes", sums, null_groups=True
    )
    window = window_start(column(spec.arrival), window_hours).alias("window_start")

    def process_batch(batch: MicroBatch) -> None:
        if state_store.holds(batch):
            return
        classified_df = classify_arrivals(
            batch.rows, state_store.recall(batch.rows), spec
        )
        classified_df = materialize(
            classified_df.select(window, *columns([writer, spec.op]), verdict, "memory")
        )
        counts_df = rollup.of(classified_df.where(verdict != COPY))
        apply_batch_delta(batch, counts_path, rollup, counts_df, _COUNTS_LAYOUT)
        state_store.remember(batch, compute_state_updates(classified_df))

    return start_foreach_batch(writes, state_path, process_batch, interval)


def _materialize_classified_batch(
    df: DataFrame, spec: LogSpec
) -> tuple[DataFrame, datetime | None]:
    """Materialize a classified batch and return it with its latest arrival time.

    The ``first`` writes and each key's last row go into separate partitions, so that steps which
    need only those rows do not rescan the whole batch.
    """
    partition_flags = {
        _IS_FIRST: F.col("verdict") == FIRST,
        _IS_LAST: F.col("memory").isNotNull(),
    }
    observation = Observation()
    df = df.observe(observation, F.max(column(spec.arrival)).alias("now"))
    with fixed_settings(df.sparkSession, _UNSORTED_WRITE_SETTINGS):
        materialized_df = materialize(
            df.withColumns(partition_flags), partition_by=list(partition_flags)
        )
    return materialized_df, observation.get["now"]


def _add_last_seen_date(state_df: DataFrame, spec: LogSpec) -> DataFrame:
    return state_df.withColumn(
        _LAST_SEEN_DATE, F.col("last_seen")[spec.arrival].cast("date")
    )


def _mark_expired_keys(
    output_df: DataFrame, expired_keys: DataFrame, spec: LogSpec
) -> DataFrame:
    """Relabel a key's ``first`` write as ``expired`` if the key was seen before and then evicted."""
    is_first = F.col(_IS_FIRST)
    expired_df = expired_keys.withColumn("_qm_reason", F.lit(EXPIRED))
    first_writes = output_df.where(is_first).join(expired_df, list(spec.keys), "left")
    relabelled_df = first_writes.withColumn(
        "reason", F.coalesce("_qm_reason", "reason")
    )
    return (
        output_df.where(~is_first)
        .unionByName(relabelled_df.drop("_qm_reason"))
        .drop(_IS_FIRST)
    )
