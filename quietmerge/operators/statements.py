"""Conditional updates and deletes, key updates, and statements given as old and new row images."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietmerge.errors import SpecError
from quietmerge.functions.compare import ChangeDetector
from quietmerge.functions.names import (
    any_null,
    columns,
    to_column,
    is_true,
    pack_struct,
    unpack_struct,
)
from quietmerge.functions.times import utc_now
from quietmerge.operators.conform import conform_to_schema, conformed_columns
from quietmerge.operators.constraints import require_primary_key, require_not_null
from quietmerge.operators.inserts import insert_rows, recompute_columns
from quietmerge.operators.keyed import (
    DELETE,
    SKIP,
    UNTOUCHED,
    UPDATE,
    KeyedTable,
    Mutation,
    label_rows,
    new_or_old_row,
)
from quietmerge.operators.merge import MergeRules, update_if_changed
from quietmerge.operators.skew import join_on_keys, lookup

Assignments = Mapping[str, str | Column]


def update_where(
    target: KeyedTable,
    assignments: Assignments,
    where: str | Column | None = None,
    *,
    batch_time: datetime | None = None,
    validate: bool = True,
) -> Mutation:
    """Apply ``SET column = expression`` without a shuffle, counting only rows that change.

    Expressions are evaluated against the original row, so two columns can be swapped. Rows for
    which ``where`` is false or null are untouched. Use ``rekey`` to change a key.
    """
    spec = target.spec
    column_names = target.rows.columns
    updatable_cols = set(spec.inserted(column_names)).difference(spec.keys)
    if invalid_cols := sorted(set(assignments) - updatable_cols):
        raise SpecError(
            f"an update cannot set the columns {invalid_cols} of {target.name}"
        )
    rules = MergeRules(target, list(assignments), batch_time=batch_time or utc_now())
    mutation = Mutation(
        target,
        rules.classify(_build_row_images(target, assignments, where), F.lit(False)),
    )
    if validate and set(spec.not_null).intersection([*assignments, *spec.computed]):
        require_not_null(mutation)
    return mutation


def refresh_computed(target: KeyedTable) -> Mutation:
    """Recalculate the computed columns of all rows, updating only rows with a stale value.

    Values become stale when their formula changes or when another process writes to the table.
    """
    is_stale = ChangeDetector.over(target.schema, list(target.spec.computed)).differs()
    recomputed = recompute_columns(
        target, target.rows.withColumn("_qm_old", F.struct("*"))
    )
    pairs = recomputed.select("_qm_old", pack_struct(target.rows.columns)).toDF(
        "old", "new"
    )
    op = F.when(is_stale, UPDATE).otherwise(SKIP)
    return Mutation(target, pairs.select(op.alias("op"), "old", "new"))


def delete_where(target: KeyedTable, condition: str | Column) -> Mutation:
    """Delete the rows for which ``condition`` is true. Rows for which it is null are retained."""
    condition = to_column(condition)
    return _build_delete_mutation(
        target, target.rows.where(condition), target.rows.where(~is_true(condition))
    )


def delete_rows(target: KeyedTable, keys: DataFrame) -> Mutation:
    """Delete the rows whose key is in ``keys``. Duplicate and unmatched keys are allowed."""
    delete_keys = conform_to_schema(keys, target.key_schema).distinct()
    deleted, retained = (
        join_on_keys(
            target.rows, delete_keys, target.keys, how, target.spec.nullable_keys
        )
        for how in ("left_semi", "left_anti")
    )
    return _build_delete_mutation(
        target,
        conform_to_schema(deleted, target.schema),
        conform_to_schema(retained, target.schema),
    )


def find_inserted_rows(
    target: KeyedTable, inserted: DataFrame, deleted: DataFrame
) -> DataFrame:
    """Return a statement's inserts: the new images whose key has no old image."""
    return _join_old_image_keys(target, inserted, deleted, "left_anti")


def find_deleted_rows(
    target: KeyedTable, inserted: DataFrame, deleted: DataFrame
) -> DataFrame:
    """Return a statement's deletes: the target rows with an old image but no new image."""
    old_keys = conform_to_schema(deleted, target.key_schema).distinct()
    new_keys = conform_to_schema(inserted, target.key_schema).distinct()
    delete_keys = join_on_keys(
        old_keys, new_keys, target.keys, "left_anti", target.spec.nullable_keys
    )
    return delete_rows(target, delete_keys).changes.select("old.*")


def apply_images(
    target: KeyedTable,
    inserted: DataFrame,
    deleted: DataFrame,
    *,
    order_by: Sequence[str] = (),
    reject_nulls: bool = False,
    batch_time: datetime | None = None,
    validate: bool = True,
) -> Mutation:
    """Apply a statement given as new and old row images, matched by key value.

    A key with both images is updated if the new image differs from the current target row. A key
    with only an old image is deleted. Both are no-ops if the key is not in the target. A new image
    without an old one is an insert, and never overwrites an existing row, regardless of the
    placeholder in its identity column.

    Args:
        target: The table to modify.
        inserted: The new images.
        deleted: The old images. Only their keys are read.
        order_by: Columns that order the new images. The last image per key is applied, and
            identity values are assigned in this order. If omitted, a key may have only one image.
        reject_nulls: Exclude inserts with a null in a required column and report them in the
            result's ``rejected``, instead of failing the statement.
        batch_time: The time used for defaults and audit timestamps. Defaults to the current time.
        validate: Eagerly validate keys and required columns, which triggers Spark jobs.
    """
    spec = target.spec
    options = {"batch_time": batch_time or utc_now(), "validate": validate}
    source_cols = [
        name for name in spec.inserted(target.rows.columns) if name in inserted.columns
    ]
    if validate and not order_by:
        matched = _join_old_image_keys(target, inserted, deleted, "left_semi")
        require_primary_key(
            matched, spec.keys, f"the update of {target.name}", spec.nullable_keys
        )

    new_rows = find_inserted_rows(target, inserted, deleted)
    rejected = None
    if reject_nulls:
        violates_not_null = any_null(
            name for name in spec.required if name in source_cols
        )
        new_rows, rejected = new_rows.where(~violates_not_null), new_rows.where(
            violates_not_null
        )
    identity_order = order_by or (() if spec.has_identity_key else spec.keys)
    inserts = insert_rows(target, new_rows, order_by=identity_order, **options)

    value_cols = [name for name in source_cols if name not in spec.keys]
    resolved = _resolve_updates_and_deletes(
        target, inserted, deleted, value_cols, order_by
    )
    updates_and_deletes = update_if_changed(
        target,
        resolved,
        value_cols,
        delete_when="_qm_delete",
        **{**options, "validate": False},
    )
    if validate and set(spec.not_null).intersection(
        [*spec.assigned(value_cols), *spec.computed]
    ):
        require_not_null(updates_and_deletes)
    return Mutation(
        target, updates_and_deletes.classified.union(inserts.changes), rejected
    )


def rekey(
    target: KeyedTable,
    assignments: Assignments,
    where: str | Column | None = None,
    *,
    batch_time: datetime | None = None,
) -> Mutation:
    """Update key values in a single statement.

    Old and new rows are matched by key value only: a key no longer in use is deleted, a new key is
    inserted, and a key reassigned to another row is updated if the values differ. Protected and
    identity columns therefore stay with the key rather than the original row.

    Raises:
        KeyViolationError: The update would produce a duplicate or null key.
        SpecError: The table's key is an identity column.
    """
    images = _build_rekey_images(target, assignments, where)
    final_rows = images.select(new_or_old_row().alias("row")).select("row.*")
    require_primary_key(
        final_rows,
        target.keys,
        f"{target.name}, once rekeyed,",
        target.spec.nullable_keys,
    )
    rekeyed = images.where(F.col("new").isNotNull())
    return apply_images(
        target,
        rekeyed.select("new.*"),
        rekeyed.select("old.*"),
        batch_time=batch_time,
        validate=False,
    )


def find_rekey_collisions(
    target: KeyedTable, assignments: Assignments, where: str | Column | None = None
) -> DataFrame:
    """Return the duplicate keys that would cause ``rekey`` to fail.

    The result has one row per colliding ``key``, with its ``row_count``. ``resident`` is the row
    that retains the key, if any, and ``moved`` is the rekeyed row with the lowest old key.
    """
    old = F.col("old")
    is_rekeyed = F.col("new").isNotNull()
    old_key = F.struct(*unpack_struct(old, target.keys))
    new_key = F.struct(*unpack_struct(new_or_old_row(), target.keys))
    return (
        _build_rekey_images(target, assignments, where)
        .groupBy(new_key.alias("key"))
        .agg(
            F.count("*").alias("row_count"),
            F.min_by(old, F.when(~is_rekeyed, old_key)).alias("resident"),
            F.min_by(old, F.when(is_rekeyed, old_key)).alias("moved"),
        )
        .where(F.col("row_count") > 1)
    )


def _build_row_images(
    target: KeyedTable, assignments: Assignments, where: str | Column | None
) -> DataFrame:
    """Pair each ``old`` row with its updated ``new`` image, null unless it matches ``where``."""
    values = {name: to_column(value) for name, value in assignments.items()}
    new = pack_struct(conformed_columns(target.schema, target.schema, values))
    if where is not None:
        new = F.when(to_column(where), new)
    return target.rows.select(F.struct("*").alias("old"), new.alias("new"))


def _build_rekey_images(
    target: KeyedTable, assignments: Assignments, where: str | Column | None
) -> DataFrame:
    if target.spec.has_identity_key:
        raise SpecError(
            f"the key of {target.name} is an identity and cannot be changed"
        )
    if non_key_cols := sorted(set(assignments).difference(target.keys)):
        raise SpecError(
            f"the columns {non_key_cols} are not part of the key of {target.name}"
        )
    return _build_row_images(target, assignments, where)


def _build_delete_mutation(
    target: KeyedTable, deleted: DataFrame, retained: DataFrame
) -> Mutation:
    # Each view of the result prunes one union branch, leaving a plain filter or join to push down.
    return Mutation(
        target, label_rows(retained, UNTOUCHED).union(label_rows(deleted, DELETE))
    )


def _join_old_image_keys(
    target: KeyedTable, inserted: DataFrame, deleted: DataFrame, how: str
) -> DataFrame:
    # Use a skew-aware lookup because most inserts may share the same placeholder key.
    old_keys = conform_to_schema(deleted, target.key_schema).distinct()
    return lookup(
        inserted, old_keys, target.keys, how, null_safe=target.spec.nullable_keys
    )


def _resolve_updates_and_deletes(
    target: KeyedTable,
    inserted: DataFrame,
    deleted: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the latest new image per key with an old image, setting ``_qm_delete`` if missing."""
    marker = F.lit(True).alias("_qm_present")
    image = pack_struct([marker, *value_cols]).alias("_qm_image")
    position = pack_struct([marker, *order_by]).alias("_qm_position")
    all_images = conform_to_schema(
        inserted, target.key_schema, keep=[image, position]
    ).unionByName(
        conform_to_schema(deleted, target.key_schema), allowMissingColumns=True
    )
    is_image_null = F.col("_qm_image").isNull()
    return (
        all_images.groupBy(*columns(target.keys))
        .agg(
            F.bool_or(is_image_null).alias("_qm_has_old"),
            F.max_by("_qm_image", "_qm_position").alias("_qm_image"),
        )
        .where("_qm_has_old")
        .select(*columns(target.keys), "_qm_image.*", is_image_null.alias("_qm_delete"))
    )
