"""Reconstruct each key's state history from a log of single-row writes.

A state is a struct of the log's value columns, or null while the key does not exist. The
``initial`` argument holds the table's rows before the first write; all other keys start absent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietmerge.functions.compare import ChangeDetector
from quietmerge.functions.names import (
    any_null,
    column,
    columns,
    order_keys_for_sort,
    is_true,
    pack_struct,
    unpack_struct,
)
from quietmerge.functions.times import timestamp_ntz_literal
from quietmerge.operators.keyed import DELETE, INSERT, UPDATE, classify_change
from quietmerge.operators.timeline import (
    WindowFeature,
    Timeline,
    last_before,
    lag_value,
)
from quietmerge.spec import LogSpec

APPLIED = "applied"
SKIPPED = "skipped"
MISSED = "missed"
REJECTED = "rejected"
VERDICTS = (APPLIED, SKIPPED, MISSED, REJECTED)


def written_state(spec: LogSpec, write: Column | None = None) -> Column:
    """Return the state a write would produce, read from the ``write`` struct or the current row."""
    names = [spec.op, *spec.values]
    op, *values = columns(names) if write is None else unpack_struct(write, names)
    return F.when(~op.eqNullSafe(DELETE), F.struct(*values))


def build_state_gate(writes: DataFrame, spec: LogSpec) -> ChangeDetector:
    """Build a change detector that compares two states on the log's value columns."""
    return ChangeDetector.over(writes.schema, spec.values, spec.collations)


def trace_states(
    writes: DataFrame,
    spec: LogSpec,
    initial: DataFrame | None = None,
    extra_cols: Sequence[str] = (),
) -> Timeline:
    """Return the deduplicated writes with their ``before`` and ``after`` states and ``is_change``.

    Each row also includes the key, the write's time and ID, and ``extra_cols``.
    """
    events = _build_state_events(writes, spec, initial, extra_cols)
    is_change = build_state_gate(writes, spec).state_differs("before", "after")
    return (
        _deduplicate_writes(events, spec, before=lag_value(F.col("after")))
        .where(column(spec.id).isNotNull())
        .with_columns(is_change=is_change)
    )


def net_changes(
    writes: DataFrame,
    spec: LogSpec,
    start: datetime,
    end: datetime,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Return the net change feed from the table as of ``start`` to the table as of ``end``.

    Rows that changed and then reverted are excluded. A single aggregation computes both states.
    """
    time = column(spec.time)
    old = F.col("old")
    new = F.col("new")
    relevant_writes = writes.where(time <= timestamp_ntz_literal(max(start, end)))

    def get_state_as_of(cutoff: datetime) -> Column:
        is_in_range = time.isNull() | (time <= timestamp_ntz_literal(cutoff))
        return F.max_by("after", F.when(is_in_range, pack_struct(spec.order)))

    def build_row_image(state: Column) -> Column:
        return F.when(
            state.isNotNull(),
            pack_struct([*spec.keys, *unpack_struct(state, spec.values)]),
        )

    op = classify_change(old, new)
    return (
        _build_state_events(relevant_writes, spec, initial)
        .groupBy(*columns(order_keys_for_sort(spec.keys)))
        .agg(get_state_as_of(start).alias("old"), get_state_as_of(end).alias("new"))
        .where(build_state_gate(writes, spec).state_differs())
        .select(
            op.alias("op"),
            build_row_image(old).alias("old"),
            build_row_image(new).alias("new"),
        )
    )


def join_as_of(
    facts: DataFrame,
    fact_time: str,
    fact_id: str,
    writes: DataFrame,
    spec: LogSpec,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Enrich each fact with its key's ``state`` after all writes at or before the fact's time.

    Facts and writes are unioned and sorted instead of joined, so the cost grows with the sum of
    their sizes, not the product. ``fact_id`` must be unique. A null key or time gives a null state.
    """
    payload_cols = [
        name for name in facts.columns if name not in (*spec.keys, fact_time, fact_id)
    ]
    fact_events = facts.select(
        *columns(spec.keys),
        column(fact_time).alias(spec.time),
        column(fact_id).alias("_qm_fact_id"),
        pack_struct([F.lit(True).alias("_qm_present"), *payload_cols]).alias(
            "_qm_fact"
        ),
    )
    events = _build_state_events(writes, spec, initial).unionByName(
        fact_events, allowMissingColumns=True
    )
    is_fact = F.col("_qm_fact").isNotNull()
    # Writes have a null fact ID, so they sort before facts with the same timestamp.
    order_by = [spec.time, "_qm_fact_id", spec.id]
    enriched = (
        Timeline.of(events, spec.keys, order_by, has_copies=True)
        .look(_qm_latest=last_before(F.when(~is_fact, F.struct("after"))))
        .rows.where(is_fact)
    )
    state = F.when(~any_null([*spec.keys, spec.time]), F.col("_qm_latest.after"))
    return enriched.select(
        *columns(spec.keys),
        column(spec.time).alias(fact_time),
        F.col("_qm_fact_id").alias(fact_id),
        *unpack_struct("_qm_fact", payload_cols),
        state.alias("state"),
    ).select(*columns(facts.columns), "state")


def replay(
    writes: DataFrame, spec: LogSpec, initial: DataFrame | None = None
) -> DataFrame:
    """Replay the log as single-row statements on a table with a primary key and change detection.

    Each write appears once, with its ``verdict``. Inserts of an existing key and unknown ops are
    ``rejected``, updates and deletes of a missing key are ``missed``, no-op updates are
    ``skipped``, and all other writes are ``applied``.

    No per-key loop is needed. Regardless of the verdict, a key exists after an insert and is absent
    after a delete, so one window pass determines existence and a second finds the stored values.
    """
    op = column(spec.op)
    after = F.col("_qm_after")
    key_exists = is_true(F.col("_qm_present"))
    is_initial = column(spec.id).isNull()
    events = _prepend_initial_rows(writes, spec, initial)
    exists_after = F.when(is_initial | (op == INSERT), True).when(op == DELETE, False)
    failure_verdict = (
        F.when(op == INSERT, F.when(key_exists, REJECTED))
        .when(op.isin(UPDATE, DELETE), F.when(~key_exists, MISSED))
        .when(~is_initial, REJECTED)
    )
    is_no_op = (op == UPDATE) & ~build_state_gate(writes, spec).differs(
        "_qm_stored", "_qm_after"
    )
    verdict = F.coalesce(
        F.col("_qm_refusal"), F.when(is_no_op, SKIPPED), F.lit(APPLIED)
    )
    return (
        _deduplicate_writes(events, spec, _qm_present=last_before(exists_after))
        .with_columns(_qm_refusal=failure_verdict, _qm_after=written_state(spec))
        .look(_qm_stored=last_before(F.when(F.col("_qm_refusal").isNull(), after)))
        .rows.where(~is_initial)
        .select(*columns(writes.columns), verdict.alias("verdict"))
    )


def find_rejected_writes(
    writes: DataFrame, spec: LogSpec, initial: DataFrame | None = None
) -> DataFrame:
    """Return the writes that ``replay`` rejects.

    Updates make up most of a log and never affect rejections, so they are filtered out first.
    """
    replayed = replay(writes.where(~column(spec.op).eqNullSafe(UPDATE)), spec, initial)
    return replayed.where(F.col("verdict") == REJECTED)


def summarize_replay(replayed: DataFrame, spec: LogSpec) -> DataFrame:
    """Aggregate ``replay`` output into verdict counts and the last applied write per key.

    The op and value columns come from that write, and are null if no write was applied.
    """
    applied_at = F.when(F.col("verdict") == APPLIED, pack_struct(spec.order))
    return (
        replayed.groupBy(*columns(order_keys_for_sort(spec.keys)))
        .agg(
            F.max_by(pack_struct([spec.op, *spec.values]), applied_at).alias(
                "_qm_last"
            ),
            *(
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in VERDICTS
            ),
        )
        .select(*columns(spec.keys), "_qm_last.*", *VERDICTS)
    )


def _build_state_events(
    writes: DataFrame,
    spec: LogSpec,
    initial: DataFrame | None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one event per write and initial row, with the resulting state in ``after``."""
    return _prepend_initial_rows(writes, spec, initial).select(
        *columns([*spec.keys, *spec.order, *extra_cols]),
        written_state(spec).alias("after"),
    )


def _prepend_initial_rows(
    writes: DataFrame, spec: LogSpec, initial: DataFrame | None
) -> DataFrame:
    """Add the initial rows to the log as writes with a null time, ID and op, so they sort first."""
    if initial is None:
        return writes
    initial_rows = initial.select(*columns([*spec.keys, *spec.values]))
    return writes.unionByName(initial_rows, allowMissingColumns=True)


def _deduplicate_writes(
    events: DataFrame, spec: LogSpec, **features: WindowFeature
) -> Timeline:
    """Sort and deduplicate the events, computing backward-looking ``features`` in the same pass."""
    return (
        Timeline.of(events, spec.keys, spec.order, has_copies=True)
        .look(_qm_previous_id=lag_value(column(spec.id)), **features)
        .where(~is_true(F.col("_qm_previous_id") == column(spec.id)))
    )
