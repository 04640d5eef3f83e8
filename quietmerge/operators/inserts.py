"""Insert operations and generation of identity, default and computed column values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietmerge.errors import KeyViolationError
from quietmerge.functions.names import any_null, column, columns
from quietmerge.functions.times import timestamp_ntz_literal, utc_now
from quietmerge.operators.conform import conform_to_schema
from quietmerge.operators.constraints import (
    NULL_KEY,
    REPEATED,
    require_primary_key,
    require_no_violations,
    require_not_null,
)
from quietmerge.operators.keyed import (
    INSERT,
    UNTOUCHED,
    KeyedTable,
    Mutation,
    label_rows,
)
from quietmerge.operators.numbering import add_row_numbers, add_presorted_row_numbers
from quietmerge.operators.skew import join_on_keys, lookup
from quietmerge.spec import BATCH_TIME, Identity, TableSpec

ACCEPTED = "accepted"
EXISTS = "exists"


def insert_rows(
    target: KeyedTable,
    rows: DataFrame,
    *,
    order_by: Sequence[str | Column] = (),
    keep_identity: bool = False,
    batch_time: datetime | None = None,
    validate: bool = True,
) -> Mutation:
    """Insert ``rows`` into the table. An existing key is an error and is never updated.

    Args:
        target: The target table.
        rows: The rows to insert. Omitted columns get their default or null; extra ones are ignored.
        order_by: The order in which identity values are assigned.
        keep_identity: Keep the supplied identity values, such as those from ``assign_identity``.
        batch_time: The timestamp for defaults and stamped columns. Defaults to the current time.
        validate: Eagerly check key and not-null constraints, which triggers Spark jobs.

    Raises:
        KeyViolationError: A key is null, duplicated or already in the table.
        NullViolationError: A required column is null.
    """
    spec = target.spec
    generate_identity = spec.identity is not None and not keep_identity
    if generate_identity:
        rows = assign_identity(target, rows, order_by)
    omitted_cols = [name for name in target.rows.columns if name not in rows.columns]
    defaults = insert_default_values(spec, omitted_cols, batch_time or utc_now())
    new_rows = recompute_columns(
        target, conform_to_schema(rows, target.schema, defaults)
    )
    mutation = Mutation(
        target, label_rows(target.rows, UNTOUCHED).union(label_rows(new_rows, INSERT))
    )
    if validate and not (generate_identity and spec.keys == (spec.identity.column,)):
        require_primary_key(
            new_rows, spec.keys, f"the insert into {target.name}", spec.nullable_keys
        )
        existing_keys = target.rows.select(*columns(spec.keys))
        conflicts = join_on_keys(
            existing_keys, new_rows, spec.keys, "left_semi", spec.nullable_keys
        )
        require_no_violations(
            conflicts,
            KeyViolationError,
            f"{target.name} already holds keys of the insert",
        )
    if validate and spec.not_null:
        require_not_null(mutation)
    return mutation


def classify_inserts(target: KeyedTable, rows: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the result of the primary key check for inserting each row.

    The verdict is the first match among ``null_key``, ``exists``, ``repeated`` and ``accepted``.
    All rows with a duplicate key are rejected, even if they are identical.
    """
    keys = columns(target.keys)
    key_counts = (
        rows.where(~any_null(keys)).groupBy(*keys).agg(F.count("*").alias("_qm_offers"))
    )
    existing_keys = target.rows.select(*keys, F.lit(True).alias("_qm_stored"))
    violation_type = F.when(F.col("_qm_stored"), EXISTS).when(
        F.col("_qm_offers") > 1, REPEATED
    )
    violations = (
        key_counts.join(existing_keys, list(target.keys), "left")
        .select(*keys, violation_type.alias("verdict"))
        .where(F.col("verdict").isNotNull())
    )
    verdict = F.coalesce(
        F.when(any_null(keys), NULL_KEY), F.col("verdict"), F.lit(ACCEPTED)
    )
    return lookup(rows, violations, target.keys).withColumn("verdict", verdict)


def assign_identity(
    target: KeyedTable,
    rows: DataFrame,
    order_by: Sequence[str | Column] = (),
    start: int | None = None,
) -> DataFrame:
    """Assign new, consecutive identity values to ``rows``.

    Args:
        target: A table whose spec declares an identity column.
        rows: The new rows. Any supplied identity values are overwritten.
        order_by: The order in which values are assigned. It should have no ties. If omitted, rows
            are numbered in their existing order.
        start: The first value. Defaults to the next value after the table's ``last_identity``, so
            a persisted table never reuses the identity of a deleted row.
    """
    identity = target.spec.identity
    if start is None:
        if (last_identity := target.last_identity) is None:
            last_identity = target.rows.agg(last_assigned_identity(identity)).first()[0]
        start = (
            identity.seed if last_identity is None else last_identity + identity.step
        )
    if order_by:
        numbered_df = add_row_numbers(rows, order_by, "_qm_number")
    else:
        numbered_df = add_presorted_row_numbers(
            rows, [F.spark_partition_id()], "_qm_number"
        )
    value = (F.col("_qm_number") - 1) * identity.step + start
    value = value.cast(target.schema[identity.column].dataType)
    return numbered_df.withColumn(identity.column, value).drop("_qm_number")


def last_assigned_identity(identity: Identity) -> Column:
    """Return an aggregate expression for the last assigned identity value."""
    return (F.max if identity.step > 0 else F.min)(column(identity.column)).cast("long")


def insert_default_values(
    spec: TableSpec, omitted_cols: Sequence[str], batch_time: datetime
) -> dict[str, Column]:
    """Return the expressions that populate ``omitted_cols`` and stamped columns on insert.

    Defaults apply only to omitted columns; explicit nulls are preserved.
    """
    defaults = {name: spec.defaults.get(name, "NULL") for name in omitted_cols}
    defaults.update(dict.fromkeys(spec.stamped, BATCH_TIME))
    return {
        name: (
            timestamp_ntz_literal(batch_time)
            if default == BATCH_TIME
            else F.expr(default)
        )
        for name, default in defaults.items()
    }


def recompute_columns(
    target: KeyedTable, rows: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Evaluate the table's computed columns for ``rows``, limited by ``condition`` if given.

    Columns are evaluated in declaration order, so later ones can reference earlier ones.
    """
    for name, expression in target.spec.computed.items():
        value = F.expr(expression).cast(target.schema[name].dataType)
        if condition is not None:
            value = F.when(condition, value).otherwise(column(name))
        rows = rows.withColumn(name, value)
    return rows
