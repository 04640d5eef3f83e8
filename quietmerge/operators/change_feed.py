"""Consume change feeds: rows with an ``op`` and full ``old`` and ``new`` row images as structs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietmerge.errors import MismatchError
from quietmerge.functions.compare import ChangeDetector
from quietmerge.functions.names import pack_struct, unpack_struct
from quietmerge.operators.constraints import require_no_violations
from quietmerge.operators.keyed import (
    DELETE,
    CHANGE_OPS,
    INSERT,
    KeyedTable,
    Mutation,
    classify_change,
    new_or_old_row,
)
from quietmerge.operators.merge import merge
from quietmerge.spec import TableSpec

NO_CHANGE = "none"


def compact_changes(
    feed: DataFrame,
    keys: Sequence[str],
    detector: ChangeDetector,
    order_by: Sequence[str],
) -> DataFrame:
    """Compact each key's changes into one net change, from its first ``old`` to its last ``new``.

    ``op`` is ``none`` if the changes cancel out, and ``entries`` counts the compacted changes.
    """
    old = F.col("old")
    new = F.col("new")
    sort_key = pack_struct(order_by)
    op = F.when(detector.state_differs(), classify_change(old, new)).otherwise(
        NO_CHANGE
    )
    return (
        feed.groupBy(*unpack_struct(new_or_old_row(), keys))
        .agg(
            F.count("*").alias("entries"),
            F.min_by(old, sort_key).alias("old"),
            F.max_by(new, sort_key).alias("new"),
        )
        .withColumn("op", op)
    )


def apply_changes(target: KeyedTable, changes: DataFrame) -> Mutation:
    """Apply a change feed with at most one change per key to a replica table.

    Rows are stored exactly as they appear in the feed, including identity and protected columns.
    Columns missing from the feed keep their values. The operation is idempotent.
    """
    source = changes.where(F.col("op").isin(*CHANGE_OPS)).select(
        new_or_old_row().alias("row"), (F.col("op") == DELETE).alias("_qm_delete")
    )
    return merge(
        _without_column_roles(target),
        source.select("row.*", "_qm_delete"),
        columns=source.schema["row"].dataType.names,
        delete_when="_qm_delete",
        validate=False,
    )


def invert_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that undo ``changes``."""
    op = F.col("op")
    inverse_op = F.when(op == INSERT, DELETE).when(op == DELETE, INSERT).otherwise(op)
    return changes.withColumns(
        {"op": inverse_op, "old": F.col("new"), "new": F.col("old")}
    )


def mirror(
    target: KeyedTable, source: DataFrame, compare_cols: Sequence[str] | None = None
) -> Mutation:
    """Return the minimal writes that sync ``target`` with ``source``, which has one row per key.

    Only differences in ``compare_cols`` (all columns by default) count as changes. A written row
    takes every column in ``source``, regardless of the column's role in the table.
    """
    if compare_cols is None:
        return merge(
            _without_column_roles(target), source, delete_missing=True, validate=False
        )
    merge_cols = [
        name for name in target.rows.columns if name in (*compare_cols, *source.columns)
    ]
    merge_target = _without_column_roles(
        target, ignore=[name for name in merge_cols if name not in compare_cols]
    )
    return merge(
        merge_target, source, columns=merge_cols, delete_missing=True, validate=False
    )


def require_equal(
    target: KeyedTable,
    other: DataFrame,
    label: str,
    compare_cols: Sequence[str] | None = None,
) -> None:
    """Raise ``MismatchError`` unless ``other`` matches the table's rows on ``compare_cols``."""
    differences = mirror(target, other, compare_cols).changes
    mismatched_keys = differences.select(
        *unpack_struct(new_or_old_row(), target.keys), "op"
    )
    require_no_violations(
        mismatched_keys, MismatchError, f"{label} differs from {target.name}"
    )


def _without_column_roles(target: KeyedTable, ignore: Sequence[str] = ()) -> KeyedTable:
    """Return the table without special column roles, so that every column is stored as given."""
    nullable_keys = target.spec.nullable_keys
    plain_spec = TableSpec(
        target.keys, protected=(), ignore=ignore, nullable_keys=nullable_keys
    )
    return replace(target, spec=plain_spec)
