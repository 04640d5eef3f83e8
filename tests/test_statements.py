"""Tests for inserts, updates, deletes, key changes and row images."""

import pytest
from pyspark.sql import functions as F

from quietmerge import (
    BATCH_TIME,
    Identity,
    apply_images,
    delete_rows,
    delete_where,
    insert_rows,
    rekey,
    update_where,
)
from quietmerge.errors import KeyViolationError, NullViolationError, SpecError
from quietmerge.functions.compare import IGNORE_CASE
from quietmerge.operators.inserts import assign_identity
from quietmerge.operators.numbering import add_row_numbers
from quietmerge.operators.statements import (
    find_inserted_rows,
    find_rekey_collisions,
    find_deleted_rows,
)
from quietmerge.session import default_setting
from tests.support import T1, T2, T3, T4, assert_rows, make_df, get_physical_plan, table

ROW_SCHEMA = "k int, v string, created timestamp_ntz"
TARGET_ROWS = [(1, "a", T1), (2, "b", T2), (3, "c", T3)]
IDENTITY_ROLES = {
    "identity": Identity("k"),
    "defaults": {"created": BATCH_TIME},
    "not_null": ["created"],
}


class TestUpdate:
    def test_expressions_use_pre_update_values(self):
        target = table("k int, a int, b int", (1, 1, 2), (2, 3, 3), (3, None, 1))

        result = update_where(target, {"a": "b", "b": "a"}, where="a > 0")

        assert_rows(
            result.outcomes(),
            (1, 2, 1, "update"),
            (2, 3, 3, "skip"),
            (3, None, 1, "untouched"),
        )

    def test_bulk_update_avoids_shuffle_and_is_idempotent(self, spark):
        states_df = spark.range(10).selectExpr("id AS k", "if(id = 0, 'wa', 'WA') AS v")
        result = update_where(table(ROW_SCHEMA).with_rows(states_df), {"v": "upper(v)"})

        assert "Exchange" not in get_physical_plan(result.changes)
        assert_rows(result.report, ("update", 1), ("skip", 9))
        assert_rows(update_where(result.table, {"v": "upper(v)"}).report, ("skip", 10))

    def test_updates_single_column_of_wide_table(self, spark):
        wide_df = spark.range(2).selectExpr(
            "id AS k", *(f"id AS `c.{n}`" for n in range(600))
        )

        result = update_where(table(ROW_SCHEMA).with_rows(wide_df), {"c.0": "1"})

        assert_rows(result.changes.select("new.*"), (0, 1, *[0] * 599))

    def test_case_insensitive_collation_skips_case_only_update(self):
        target = table(ROW_SCHEMA, *TARGET_ROWS, collations={"v": IGNORE_CASE})

        assert_rows(update_where(target, {"v": "upper(v)"}).table.rows, *TARGET_ROWS)

    @pytest.mark.parametrize("column", ["k", "unknown"])
    def test_rejects_key_or_unknown_column(self, column):
        with pytest.raises(SpecError, match=column):
            update_where(table(ROW_SCHEMA), {column: "1"})

    def test_enforces_not_null_constraint(self):
        with pytest.raises(NullViolationError):
            update_where(table(ROW_SCHEMA, *TARGET_ROWS, not_null=["v"]), {"v": "NULL"})


class TestInsert:
    def test_overrides_supplied_identities_and_defaults_omitted_columns(self):
        target = table(ROW_SCHEMA, *TARGET_ROWS, **IDENTITY_ROLES)
        source_df = make_df("k int, v string", (1, "z"), (1, "y"))

        result = insert_rows(target, source_df, order_by=["v"], batch_time=T4)

        assert_rows(result.table.rows, *TARGET_ROWS, (4, "y", T4), (5, "z", T4))

    def test_explicit_null_is_not_replaced_by_default(self):
        with pytest.raises(NullViolationError):
            insert_rows(
                table(ROW_SCHEMA, **IDENTITY_ROLES),
                make_df(ROW_SCHEMA, (None, "z", None)),
            )

    @pytest.mark.parametrize(
        "rows", [TARGET_ROWS[:1], [(9, "x", T1)] * 2, [(None, "x", T1)]]
    )
    def test_rejects_existing_duplicate_or_null_key(self, rows):
        with pytest.raises(KeyViolationError):
            insert_rows(table(ROW_SCHEMA, *TARGET_ROWS), make_df(ROW_SCHEMA, *rows))

    def test_identity_respects_seed_step_and_start(self):
        descending = Identity("k", seed=100, step=-10)
        df = make_df("v string", ["a"], ["b"])
        empty_table = table(ROW_SCHEMA, identity=descending)
        populated_table = table(ROW_SCHEMA, *TARGET_ROWS, identity=descending)

        assert_rows(assign_identity(empty_table, df, ["v"]), ("a", 100), ("b", 90))
        assert_rows(assign_identity(populated_table, df, ["v"]), ("a", -9), ("b", -19))
        assert_rows(
            assign_identity(populated_table, df, ["v"], start=0), ("a", 0), ("b", -10)
        )

    @pytest.mark.parametrize("partitions", [3, 11])
    def test_row_numbers_are_consecutive_regardless_of_partitioning(
        self, spark, partitions
    ):
        df = spark.range(5000).repartition(partitions)

        with default_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ):
            numbered_df = add_row_numbers(df, [F.desc("id")], "n")

        assert len(numbered_df.inputFiles()) > 1
        assert "SinglePartition" not in get_physical_plan(numbered_df)
        assert_rows(numbered_df, *((5000 - n, n) for n in range(1, 5001)))


class TestDelete:
    def test_tolerates_duplicate_and_unmatched_keys(self):
        result = delete_rows(
            table(ROW_SCHEMA, *TARGET_ROWS), make_df("k int", [3], [3], [9], [None])
        )

        assert_rows(result.table.rows, *TARGET_ROWS[:2])
        assert_rows(result.changes, ("delete", TARGET_ROWS[2], None))

    def test_keeps_row_when_predicate_is_null(self):
        result = delete_where(table(ROW_SCHEMA, (1, "a", T1), (2, None, T1)), "v = 'a'")

        assert_rows(result.table.rows, (2, None, T1))


class TestRekey:
    @pytest.mark.parametrize(
        "new_key, where, expected",
        [
            ("9", "k = 1", [(2, "b", T2), (3, "c", T3), (9, "a", T1)]),
            ("k + 1", None, [(2, "a", T2), (3, "b", T3), (4, "c", T3)]),
            ("3 - k", "k < 3", [(1, "b", T1), (2, "a", T2), (3, "c", T3)]),
            ("9", "k = 7", TARGET_ROWS),
        ],
    )
    def test_reused_key_retains_its_audit_columns(self, new_key, where, expected):
        assert_rows(
            rekey(table(ROW_SCHEMA, *TARGET_ROWS), {"k": new_key}, where).table.rows,
            *expected,
        )

    @pytest.mark.parametrize("new_key", ["2", "NULL"])
    def test_rejects_key_collision_or_null_key(self, new_key):
        with pytest.raises(KeyViolationError):
            rekey(table(ROW_SCHEMA, *TARGET_ROWS), {"k": new_key}, "k = 1")

    def test_collisions_report_existing_row_and_first_rekeyed_row(self):
        collisions_df = find_rekey_collisions(
            table(ROW_SCHEMA, *TARGET_ROWS), {"k": "2"}, "k != 2"
        )

        assert_rows(collisions_df, ((2,), 3, TARGET_ROWS[1], TARGET_ROWS[0]))

    def test_rejects_identity_key_change(self):
        with pytest.raises(SpecError, match="identity"):
            rekey(table(ROW_SCHEMA, **IDENTITY_ROLES), {"k": "k + 1"})


class TestImages:
    def test_handles_all_before_and_after_image_combinations(self):
        target = table(ROW_SCHEMA, *TARGET_ROWS, (4, "d", T4))
        inserted_df = make_df(
            ROW_SCHEMA, (1, "a", T1), (2, "new", T4), (5, "e", T1), (6, "unstored", T1)
        )
        deleted_df = make_df("k int", [1], [2], [3], [6], [7])

        assert_rows(
            apply_images(target, inserted_df, deleted_df).outcomes(),
            (1, "a", T1, "skip"),
            (2, "new", T2, "update"),
            (3, "c", T3, "delete"),
            (4, "d", T4, "untouched"),
            (5, "e", T1, "insert"),
        )
        assert_rows(find_inserted_rows(target, inserted_df, deleted_df), (5, "e", T1))
        assert_rows(find_deleted_rows(target, inserted_df, deleted_df), (3, "c", T3))

    def test_change_detection_uses_stored_row_instead_of_before_image(self):
        image_df = make_df(ROW_SCHEMA, (1, "stale", T1))

        assert_rows(
            apply_images(table(ROW_SCHEMA, TARGET_ROWS[0]), image_df, image_df).report,
            ("update", 1),
        )

    def test_placeholder_identity_does_not_overwrite_existing_row(self):
        target = table(ROW_SCHEMA, TARGET_ROWS[0], **IDENTITY_ROLES)

        result = apply_images(
            target, make_df(ROW_SCHEMA, (1, "new", T2)), make_df(ROW_SCHEMA)
        )

        assert_rows(result.table.rows, TARGET_ROWS[0], (2, "new", T2))

    def test_rejects_insert_of_existing_key(self):
        with pytest.raises(KeyViolationError):
            apply_images(
                table(ROW_SCHEMA, *TARGET_ROWS),
                make_df(ROW_SCHEMA, (1, "new", T2)),
                make_df(ROW_SCHEMA),
            )

    def test_multiple_after_images_per_key_require_order_by(self):
        target = table(ROW_SCHEMA, TARGET_ROWS[0])
        deleted_df = make_df(ROW_SCHEMA, TARGET_ROWS[0])
        inserted_df = make_df(ROW_SCHEMA, (1, "y", T1), (1, "x", T1))

        with pytest.raises(KeyViolationError):
            apply_images(target, inserted_df, deleted_df)
        result = apply_images(target, inserted_df, deleted_df, order_by=["v"])
        assert_rows(result.table.rows, (1, "y", T1))
