"""Type 2 slowly changing dimensions (SCD2) that create a version only when the data changes.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). ``valid_to`` is null
for the current version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietmerge.functions.names import column, columns, is_true, unpack_struct
from quietmerge.functions.times import timestamp_ntz_literal
from quietmerge.operators.keyed import UPDATE, KeyedTable, Mutation
from quietmerge.operators.merge import merge
from quietmerge.operators.skew import lookup
from quietmerge.operators.timeline import lead_value, sum_before
from quietmerge.operators.write_log import trace_states
from quietmerge.sources.scratch import materialize
from quietmerge.spec import LogSpec, TableSpec


def history_spec(spec: LogSpec) -> TableSpec:
    """Return the spec of a history table, keyed by the ID of the write that opened each version."""
    return TableSpec(keys=[spec.id], protected=())


def versions(writes: DataFrame, spec: LogSpec, *, numbered: bool = False) -> DataFrame:
    """Build SCD2 versions from a write log, assuming that no key exists initially.

    Each change closes the key's current version and, unless it is a delete, opens a new one. This
    includes an initial all-null row and a re-insert identical to the deleted row. Zero-duration
    versions are retained.

    ``numbered`` adds a ``version`` column starting at 1 for each key. Avoid it for histories that
    will be repaired, because one late-arriving write would renumber all subsequent versions.
    """
    opens_version = F.col("after").isNotNull()
    window_exprs = {"valid_to": lead_value(column(spec.time))}
    if numbered:
        window_exprs["_qm_earlier_versions"] = sum_before(opens_version.cast("int"))
    changes = trace_states(writes, spec).where(F.col("is_change")).look(**window_exprs)
    version_cols = (
        [(F.col("_qm_earlier_versions") + 1).alias("version")] if numbered else []
    )
    return changes.rows.where(opens_version).select(
        *columns(spec.keys),
        *version_cols,
        column(spec.id),
        *unpack_struct("after", spec.values),
        column(spec.time).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the versions valid at ``timestamp``."""
    as_of_ts = timestamp_ntz_literal(timestamp)
    valid_to = F.col("valid_to")
    return history.where(
        (F.col("valid_from") <= as_of_ts) & (valid_to.isNull() | (valid_to > as_of_ts))
    )


def repair_history(
    history: KeyedTable, writes: DataFrame, new_writes: DataFrame, spec: LogSpec
) -> Mutation:
    """Compute the changes to a history table caused by new writes, including late-arriving ones.

    A late write can turn a former no-op into a change, so the write log is required as well as the
    history. Only the keys in ``new_writes`` are rebuilt, each from its earliest new write onward.
    The target of the returned mutation contains only the versions that could be affected.

    Args:
        history: The unnumbered versions built from all writes except the new ones.
        writes: The full write log, including the new writes.
        new_writes: The writes not yet applied to the history.
        spec: The column spec of the write log.
    """
    write_time = column(spec.time)
    replay_from = F.col("_qm_since")
    earliest_writes = new_writes.groupBy(*columns(spec.keys)).agg(
        F.min(write_time).alias("_qm_since")
    )
    affected_keys = materialize(earliest_writes)

    affected_versions = lookup(history.rows, affected_keys, spec.keys, "inner")
    affected_versions = materialize(
        affected_versions.where(~is_true(F.col("valid_to") < replay_from))
    )
    # Seed with the version valid just before the earliest new write to avoid replaying older writes.
    seed_writes = affected_versions.where(
        F.col("valid_from") < replay_from
    ).withColumns({spec.time: F.col("valid_from"), spec.op: F.lit(UPDATE)})
    recent_writes = lookup(writes, affected_keys, spec.keys, "inner").where(
        write_time >= replay_from
    )
    log_cols = columns([*spec.keys, *spec.order, spec.op, *spec.values])
    replay_log = materialize(
        recent_writes.select(*log_cols).union(seed_writes.select(*log_cols))
    )

    target = history.with_rows(affected_versions.select(*columns(history.rows.columns)))
    return merge(
        target, versions(replay_log, spec), delete_missing=True, validate=False
    )
