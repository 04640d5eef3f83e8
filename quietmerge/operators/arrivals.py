"""Classify writes in arrival order, one micro-batch at a time.

The state between batches is one row per key: its latest write by time and id, and when the key was
``last_seen``, which may come from a late write. Classification uses a ``Timeline`` over the batch,
so it stays in the JVM and spreads hot keys across many tasks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quietmerge.functions.names import (
    column,
    columns,
    is_true,
    pack_struct,
    named_struct,
    unpack_struct,
)
from quietmerge.operators.conform import conform_to_schema
from quietmerge.operators.skew import KeyCounts
from quietmerge.operators.timeline import (
    Timeline,
    lead_value,
    max_before,
    lag_value,
    sum_before,
)
from quietmerge.operators.write_log import build_state_gate, written_state
from quietmerge.spec import LogSpec

FIRST = "first"
COPY = "copy"
EXPIRED = "expired"
LATE = "late"
CHANGED = "changed"
NO_OP = "no_op"

# Writes with these verdicts must be emitted downstream.
PASSING_VERDICTS = (FIRST, EXPIRED, CHANGED)


def build_initial_state(
    rows: DataFrame, log_schema: StructType, spec: LogSpec
) -> DataFrame:
    """Build the initial state from a table's ``rows``, which count as older than any write."""
    as_writes = conform_to_schema(
        rows.select(*columns([*spec.keys, *spec.values])), log_schema
    )
    return as_writes.select(
        *columns([*spec.keys, *_write_columns(spec)]), _last_seen_struct(spec)
    )


def classify_arrivals(
    batch: DataFrame,
    state: DataFrame,
    spec: LogSpec,
    state_ttl: timedelta | None = None,
    key_counts: KeyCounts | None = None,
) -> DataFrame:
    """Return the rows of ``batch`` with their classification in a ``verdict`` column.

    A write is ``first`` if its key has no state, or ``copy`` if it duplicates the previous write.
    It is ``expired`` if the key was idle for longer than ``state_ttl``, which resets the key's
    state. Otherwise it is ``late`` if a newer write has already arrived, and ``changed`` or
    ``no_op`` if not.

    In the last row for each key, the ``memory`` struct holds the updated state.

    Passing the batch's ``key_counts``, if known, saves two passes over it.
    """
    arrival = column(spec.arrival)
    previous = F.col("_qm_previous")
    latest = F.col("_qm_newest")
    current = pack_struct(_write_columns(spec))
    # State rows have a null arrival time, so they sort before their key's new writes.
    rows = batch.unionByName(state, allowMissingColumns=True)
    timeline = Timeline.of(
        rows, spec.keys, [spec.arrival, spec.id], has_copies=True, counts=key_counts
    )
    lag_lead_columns = {
        "_qm_previous": lag_value(F.coalesce("last_seen", _last_seen_struct(spec))),
        "_qm_next_id": lead_value(column(spec.id)),
    }

    if state_ttl is None:
        has_expired = F.lit(False)
        timeline = timeline.look(**lag_lead_columns, _qm_newest=max_before(current))
    else:
        # Each expiry starts a new epoch for the key, whose writes supersede all earlier epochs.
        has_expired = is_true(arrival - previous[spec.arrival] > F.lit(state_ttl))
        epoch = F.col("_qm_expiries") + has_expired.cast("int")
        timeline = (
            timeline.look(**lag_lead_columns)
            .look(_qm_expiries=sum_before(has_expired.cast("int")))
            .look(
                _qm_newest=max_before(named_struct({"life": epoch, "write": current}))
            )
            .with_columns(_qm_newest=F.when(~has_expired, latest["write"]))
        )

    is_late = pack_struct(unpack_struct(latest, spec.order)) > pack_struct(spec.order)
    row_images = {
        "_qm_before": written_state(spec, latest),
        "_qm_after": written_state(spec),
    }
    verdict = (
        F.when(previous.isNull(), FIRST)
        .when(previous[spec.id] == column(spec.id), COPY)
        .when(has_expired, EXPIRED)
        .when(is_late, LATE)
        .when(build_state_gate(batch, spec).state_differs(*row_images), CHANGED)
        .otherwise(NO_OP)
    )
    new_latest = unpack_struct(
        F.when(is_late, latest).otherwise(current), _write_columns(spec)
    )
    is_last = F.col("_qm_next_id").isNull()
    new_state = F.when(
        is_last, pack_struct([*spec.keys, *new_latest, _last_seen_struct(spec)])
    )
    return (
        timeline.rows.where(arrival.isNotNull())
        .withColumns(row_images)
        .select(
            *columns(batch.columns), verdict.alias("verdict"), new_state.alias("memory")
        )
    )


def compute_state_updates(classified: DataFrame) -> DataFrame:
    """Return the updated state row for each key in a classified batch."""
    return classified.where(F.col("memory").isNotNull()).select("memory.*")


def _write_columns(spec: LogSpec) -> list[str]:
    """Return the non-key columns of a write, with the ordering columns first."""
    return [*spec.order, spec.op, *spec.values]


def _last_seen_struct(spec: LogSpec) -> Column:
    return pack_struct([spec.arrival, spec.id]).alias("last_seen")
