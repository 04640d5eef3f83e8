"""Merge with change detection: one join on the key, then one projection to classify each row.

The join key is unique on both sides, so the join cannot be skewed. A source that was just
deduplicated by key is already partitioned on the join key and is not shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietmerge.errors import SpecError
from quietmerge.functions.compare import ChangeDetector
from quietmerge.functions.names import (
    all_of,
    any_null,
    column,
    to_column,
    is_true,
    pack_struct,
    quoted,
)
from quietmerge.functions.times import timestamp_ntz_literal, utc_now
from quietmerge.operators.conform import conform_to_schema, conformed_columns
from quietmerge.operators.constraints import require_primary_key, require_not_null
from quietmerge.operators.inserts import (
    insert_default_values,
    insert_rows,
    recompute_columns,
)
from quietmerge.operators.keyed import (
    DELETE,
    INSERT,
    SKIP,
    UNTOUCHED,
    UPDATE,
    KeyedTable,
    Mutation,
)
from quietmerge.operators.skew import join_on_keys, lookup
from quietmerge.sources.scratch import materialize

_IN_SCOPE = "_qm_in_scope"


@dataclass(frozen=True)
class MergeRules:
    """Rules for merging a target row with the source row in the ``new`` struct column.

    Attributes:
        target: The target table, whose spec defines the column roles.
        supplied: The columns that the statement sets. Others are neither compared nor assigned.
        null_safe: Whether to detect changes to and from null.
        batch_time: The timestamp written to stamped columns.
    """

    target: KeyedTable
    supplied: Sequence[str]
    null_safe: bool = True
    batch_time: datetime = field(default_factory=utc_now)

    @property
    def gate(self) -> ChangeDetector:
        """The change detector that determines whether a matched row is updated."""
        spec = self.target.spec
        compared_cols = spec.compared(self.supplied)
        return ChangeDetector.over(
            self.target.schema, compared_cols, spec.collations, self.null_safe
        )

    def outcome(self, remove: Column, old_col: str = "old") -> Column:
        """Return the operation for the target row in ``old_col``.

        If ``new`` is null, the row is deleted when ``remove`` is true and left untouched otherwise.
        """
        return (
            F.when(F.isnull("new"), F.when(remove, DELETE).otherwise(UNTOUCHED))
            .when(F.isnull(old_col), INSERT)
            .when(self.gate.differs(old_col), UPDATE)
            .otherwise(SKIP)
        )

    def stored(self, op: Column, old_col: str = "old") -> Column:
        """Return the merged row (null if deleted), before computed columns are evaluated."""
        spec = self.target.spec
        schema = self.target.schema
        assigned_cols = set(spec.assigned(self.supplied))
        struct_by_col = {
            quoted(name): "new" if name in assigned_cols else old_col
            for name in schema.names
        }
        fields = ", ".join(
            f"{struct}.{name} AS {name}" for name, struct in struct_by_col.items()
        )
        updated_row = F.expr(f"struct({fields})")
        for name in spec.stamped:
            timestamp = timestamp_ntz_literal(self.batch_time).cast(
                schema[name].dataType
            )
            updated_row = updated_row.withField(quoted(name), timestamp)
        return (
            F.when(op == INSERT, F.col("new"))
            .when(op == UPDATE, updated_row)
            .when(op != DELETE, F.col(old_col))
        )

    def classify(self, joined_df: DataFrame, remove: Column) -> DataFrame:
        """Convert pairs of ``old`` and ``new`` rows into the classified rows of a ``Mutation``."""
        labeled_df = joined_df.select(self.outcome(remove).alias("op"), "old", "new")
        classified = labeled_df.withColumn("new", self.stored(F.col("op")))
        return (
            self._with_computed(classified) if self.target.spec.computed else classified
        )

    def _with_computed(self, classified: DataFrame) -> DataFrame:
        op = F.col("_qm_op")
        flat_df = classified.withColumnsRenamed({"op": "_qm_op", "old": "_qm_old"})
        flat_df = recompute_columns(
            self.target, flat_df.select(op, "_qm_old", "new.*"), op.isin(INSERT, UPDATE)
        )
        new_row = F.when(op != DELETE, pack_struct(self.target.rows.columns))
        return flat_df.select(op, "_qm_old", new_row).toDF("op", "old", "new")


def merge(
    target: KeyedTable,
    source: DataFrame,
    *,
    columns: Sequence[str] | None = None,
    insert_missing: bool = True,
    delete_missing: bool = False,
    delete_within: Sequence[str] = (),
    delete_when: str | Column | None = None,
    null_safe: bool = True,
    batch_time: datetime | None = None,
    validate: bool = True,
) -> Mutation:
    """Merge ``source`` into the target table, skipping no-op updates.

    By default this is an upsert. With ``delete_missing`` it is a full sync with the source.

    Args:
        target: The target table.
        source: At most one row per key. Values are cast to the target's types before comparison,
            and columns not in the target are ignored.
        columns: The non-key columns that the source supplies. By default it must supply every
            column that the table does not populate automatically.
        insert_missing: Insert source rows whose key is not in the target.
        delete_missing: Delete target rows whose key is not in the source.
        delete_within: Delete unmatched target rows only if some source row has the same values in
            these columns. Use this when the source may omit entire groups.
        delete_when: A condition that marks source rows as deletes for their key.
        null_safe: If ``False``, ignore changes to and from null, like the SQL ``<>`` operator.
        batch_time: The timestamp for defaults and stamped columns. Defaults to the current time.
        validate: Eagerly check source keys and not-null constraints, which triggers Spark jobs.

    Raises:
        KeyViolationError: The source has a null or duplicate key.
        NullViolationError: A written row would have a null in a required column.
    """
    spec = target.spec
    supplied_cols = _supplied_columns(target, source, columns)
    rules = MergeRules(target, supplied_cols, null_safe, batch_time or utc_now())
    is_delete = F.lit(False) if delete_when is None else is_true(to_column(delete_when))
    if validate:
        _require_source_key(target, source)

    # Assign identity values to inserts separately, so that only the new rows are sorted.
    generate_identity = insert_missing and spec.identity is not None
    how = "full" if insert_missing and not generate_identity else "left"
    target_df = _prepare_target_side(target, source, delete_missing, delete_within)
    joined_df = _join_sides(
        target, target_df, _prepare_source_side(rules, source, is_delete), how
    )
    if delete_when is not None:
        joined_df = joined_df.where(F.col("old").isNotNull() | F.col("new").isNotNull())
    classified = rules.classify(
        joined_df, remove=F.coalesce("asks_delete", "deletable")
    )
    if generate_identity:
        classified = classified.union(
            _build_identity_inserts(rules, source.where(~is_delete))
        )

    mutation = Mutation(target, classified)
    if validate and spec.not_null:
        require_not_null(mutation)
    return mutation


def update_if_changed(
    target: KeyedTable,
    source: DataFrame,
    columns: Sequence[str] | None = None,
    **options,
) -> Mutation:
    """Update the matched rows that differ in ``columns``. Nothing is inserted or deleted.

    This uses a left join, so Spark can broadcast a small source and avoid shuffling the target.
    ``options`` are passed to ``merge``.
    """
    return merge(target, source, columns=columns, insert_missing=False, **options)


def match_rows(
    target: KeyedTable,
    source: DataFrame,
    columns: Sequence[str] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join target and source rows on the key and return them as ``old`` and ``new`` structs."""
    rules = MergeRules(target, _supplied_columns(target, source, columns))
    target_df = _prepare_target_side(
        target, source, delete_missing=False, delete_within=()
    )
    source_df = _prepare_source_side(rules, source, is_delete=F.lit(False))
    return _join_sides(target, target_df, source_df, how).select("old", "new")


def _supplied_columns(
    target: KeyedTable, source: DataFrame, selected_cols: Sequence[str] | None
) -> list[str]:
    """Return the key and selected columns in target schema order."""
    target_cols = target.rows.columns
    required_cols = {
        *target.keys,
        *(
            target.spec.inserted(target_cols)
            if selected_cols is None
            else selected_cols
        ),
    }
    for table_name, available_cols in (
        (target.name, target_cols),
        (f"the source of {target.name}", source.columns),
    ):
        if missing_cols := sorted(required_cols.difference(available_cols)):
            raise SpecError(f"{table_name} lacks the columns {missing_cols}")
    return [name for name in target_cols if name in required_cols]


def _require_source_key(target: KeyedTable, source: DataFrame) -> None:
    source_keys = conform_to_schema(source, target.key_schema)
    if target.spec.has_identity_key:
        source_keys = source_keys.where(~any_null(target.keys))
    require_primary_key(
        source_keys,
        target.keys,
        f"the source of {target.name}",
        target.spec.nullable_keys,
    )


def _join_keys(target: KeyedTable, side: str) -> list[Column]:
    return [
        column(key_field.name).cast(key_field.dataType).alias(f"{side}_key_{index}")
        for index, key_field in enumerate(target.key_schema)
    ]


def _prepare_target_side(
    target: KeyedTable,
    source: DataFrame,
    delete_missing: bool,
    delete_within: Sequence[str],
) -> DataFrame:
    rows = target.rows
    row_struct = F.struct("*")
    is_deletable = F.lit(delete_missing)
    if delete_within:
        delete_scopes = materialize(
            conform_to_schema(source, target.schema_of(delete_within)).distinct()
        )
        delete_scopes = delete_scopes.withColumn(_IN_SCOPE, F.lit(True))
        rows = lookup(rows, delete_scopes, delete_within, null_safe=True)
        row_struct = pack_struct(target.rows.columns)
        is_deletable = F.col(_IN_SCOPE)
    return rows.select(
        *_join_keys(target, "old"),
        row_struct.alias("old"),
        is_deletable.alias("deletable"),
    )


def _prepare_source_side(
    rules: MergeRules, source: DataFrame, is_delete: Column
) -> DataFrame:
    target = rules.target
    omitted_cols = [name for name in target.rows.columns if name not in rules.supplied]
    defaults = insert_default_values(target.spec, omitted_cols, rules.batch_time)
    row_struct = F.when(
        ~is_delete,
        pack_struct(conformed_columns(source.schema, target.schema, defaults)),
    )
    return source.select(
        *_join_keys(target, "new"),
        row_struct.alias("new"),
        is_delete.alias("asks_delete"),
    )


def _join_sides(
    target: KeyedTable, target_df: DataFrame, source_df: DataFrame, how: str
) -> DataFrame:
    equality_op = "<=>" if target.spec.nullable_keys else "="
    conditions = (
        f"old_key_{index} {equality_op} new_key_{index}"
        for index in range(len(target.keys))
    )
    return target_df.join(source_df, all_of(map(F.expr, conditions)), how)


def _build_identity_inserts(rules: MergeRules, source: DataFrame) -> DataFrame:
    target = rules.target
    conformed_df = conform_to_schema(source, target.schema_of(rules.supplied))
    existing_keys = conform_to_schema(target.rows, target.key_schema)
    # Don't sort by an identity key: in new rows it is only a placeholder, often the same value.
    join_fn, order_by = (
        (lookup, ()) if target.spec.has_identity_key else (join_on_keys, target.keys)
    )
    unmatched_df = join_fn(
        conformed_df,
        existing_keys,
        target.keys,
        "left_anti",
        null_safe=target.spec.nullable_keys,
    )
    return insert_rows(
        target,
        unmatched_df,
        order_by=order_by,
        batch_time=rules.batch_time,
        validate=False,
    ).changes
