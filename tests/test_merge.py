"""Tests for merge with change detection."""

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quietmerge import (
    BATCH_TIME,
    Identity,
    KeyedTable,
    TableSpec,
    load_keyed,
    merge,
    update_if_changed,
)
from quietmerge.errors import KeyViolationError, NullViolationError, SpecError
from quietmerge.operators.change_feed import apply_changes, invert_changes
from quietmerge.operators.feeds import accepted_rows
from tests.support import T0, T1, T2, assert_rows, make_df, get_physical_plan, table

KV_SCHEMA = "k int, v string"
AUDITED_SCHEMA = f"{KV_SCHEMA}, created timestamp_ntz"

# (target value, source value, source timestamp, null-safe outcome, non-null-safe outcome)
UPDATE_CONDITION_CASES = [
    ("a", "a", T0, "skip", "skip"),
    ("a", "b", T0, "update", "update"),
    (None, "b", T0, "update", "skip"),
    ("a", None, T0, "update", "skip"),
    (None, None, T0, "skip", "skip"),
    ("", None, T0, "update", "skip"),
    ("a", "a", T1, "update", "update"),
    ("a", None, T1, "update", "update"),
]


@pytest.mark.parametrize("null_safe", [True, False])
def test_updates_changed_rows_and_preserves_audit_column(null_safe):
    target_rows, source_rows, expected = [], [], []
    for key, (old, new, timestamp, *outcomes) in enumerate(UPDATE_CONDITION_CASES):
        outcome = outcomes[0] if null_safe else outcomes[1]
        target_rows.append((key, old, T0))
        source_rows.append((key, new, timestamp))
        expected.append((key, new if outcome == "update" else old, T0, outcome))

    merged = merge(
        table(AUDITED_SCHEMA, *target_rows),
        make_df(AUDITED_SCHEMA, *source_rows),
        null_safe=null_safe,
    )

    assert_rows(merged.outcomes(), *expected)


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, {"untouched": 1, "skip": 1, "update": 1, "insert": 1}),
        ({"delete_missing": True}, {"delete": 1, "skip": 1, "update": 1, "insert": 1}),
        ({"insert_missing": False}, {"untouched": 1, "skip": 1, "update": 1}),
        ({"delete_when": "v = 'x'"}, {"untouched": 1, "skip": 1, "delete": 1}),
    ],
)
def test_unmatched_keys_follow_merge_options(options, expected):
    target = table(KV_SCHEMA, (1, "a"), (2, "b"), (3, "c"))

    merged = merge(target, make_df(KV_SCHEMA, (2, "b"), (3, "x"), (4, "x")), **options)

    assert_rows(merged.report, *expected.items())


def test_composite_key_matches_on_all_key_columns():
    schema = "a int, b int, v string"
    target = table(schema, (1, 1, "x"), (1, 2, "x"), (2, 1, "x"), keys=["a", "b"])

    merged = merge(target, make_df(schema, (1, 1, "y")))

    assert_rows(merged.table.rows, (1, 1, "y"), (1, 2, "x"), (2, 1, "x"))


def test_compares_and_updates_only_selected_columns():
    schema = "k int, v string, w string"
    target = table(schema, (1, "a", "kept"), (2, "a", "kept"))

    merged = update_if_changed(
        target, make_df(schema, (1, "a", "new"), (2, None, "new")), ["v"]
    )

    assert_rows(
        merged.outcomes(), (1, "a", "kept", "skip"), (2, None, "kept", "update")
    )


def test_generated_columns_ignore_source_values():
    schema = "k string, seq int, qty int, twice int, created timestamp_ntz, seen timestamp_ntz"
    target = table(
        schema,
        ("same", 7, 1, -1, T0, T0),
        ("more", 3, 1, 2, T0, T0),
        identity=Identity("seq"),
        computed={"twice": "qty * 2"},
        defaults={"created": BATCH_TIME},
        stamped=["seen"],
    )
    source_quantities = [("same", 1), ("more", 5), ("z", 2), ("a", None)]
    source_df = make_df(
        schema, *((key, 99, qty, 99, T1, T1) for key, qty in source_quantities)
    )

    assert_rows(
        merge(target, source_df, columns=["qty"], batch_time=T2).table.rows,
        ("same", 7, 1, -1, T0, T0),
        ("more", 3, 5, 10, T0, T2),
        ("a", 8, None, None, T2, T2),
        ("z", 9, 2, 4, T2, T2),
    )


def test_null_or_unmatched_identity_keys_get_generated_values():
    target = table(KV_SCHEMA, (5, "a"), identity=Identity("k"))

    result_df = merge(
        target, make_df(KV_SCHEMA, (5, "b"), (None, "n"), (None, "n"), (99, "n"))
    ).table.rows

    assert_rows(result_df, (5, "b"), (6, "n"), (7, "n"), (8, "n"))


def test_deletes_are_scoped_to_groups_present_in_source():
    target = table(KV_SCHEMA, (1, "a"), (2, "a"), (3, "b"), (4, None), (5, "c"))

    merged = merge(target, make_df(KV_SCHEMA, (1, "a"), (5, None)), delete_within=["v"])

    assert_rows(merged.table.rows, (1, "a"), (3, "b"), (5, None))


def test_casts_source_to_target_schema_before_comparison():
    target = table("k long, price decimal(6,2)", (1, Decimal("1.50")))

    assert_rows(
        merge(target, make_df("k string, price string", ("1", "1.5"))).report,
        ("skip", 1),
    )


def test_handles_special_characters_and_internal_column_names():
    schema = "`old` int, `a.b` string, `x y` string, `op` string, `t``ick` string, `new` string"
    target = table(schema, (1, "a", "b", "c", "d", "A"), protected=["x y", "t`ick"])
    computed_target = KeyedTable(
        target.rows, TableSpec(["old"], computed={"new": "upper(`a.b`)"})
    )
    source_df = make_df(schema, (1, "z", "z", "z", "z", "z"))

    assert_rows(merge(target, source_df).table.rows, (1, "z", "b", "z", "d", "z"))
    assert_rows(
        merge(computed_target, source_df).table.rows, (1, "z", "z", "z", "z", "Z")
    )


def test_nullable_keys_match_on_null():
    target = table(KV_SCHEMA, (None, "a"), nullable_keys=True)

    assert_rows(
        merge(target, make_df(KV_SCHEMA, (None, "b"))).outcomes(), (None, "b", "update")
    )


def test_after_hook_receives_only_updated_rows():
    merged = merge(
        table(KV_SCHEMA, (1, "a"), (2, "b")),
        make_df(KV_SCHEMA, (1, "a"), (2, "c"), (3, "d")),
    )

    assert_rows(
        merged.after(lambda updates_df: updates_df.select("old.v", "new.v")), ("b", "c")
    )


@pytest.mark.parametrize("rows", [[(1, "a"), (1, "a")], [(None, "a")]])
def test_rejects_duplicate_or_null_source_keys(rows):
    with pytest.raises(KeyViolationError) as exc_info:
        merge(table(KV_SCHEMA), make_df(KV_SCHEMA, *rows))

    assert exc_info.value.violations.count() == 1


def test_enforces_not_null_constraint():
    with pytest.raises(NullViolationError):
        merge(table(KV_SCHEMA, (1, "a"), not_null=["v"]), make_df(KV_SCHEMA, (1, None)))


def test_missing_source_column_raises():
    with pytest.raises(SpecError, match="'v'"):
        merge(table(KV_SCHEMA), make_df("k int, typo string"))


def test_deduplicated_source_is_shuffled_only_once(spark):
    df = spark.range(100).selectExpr("id % 50 AS k", "id AS v")
    source_df = accepted_rows(df, ["k"], "v")

    merged = merge(
        KeyedTable(df, TableSpec(["k"])), source_df, delete_missing=True, validate=False
    )

    assert get_physical_plan(merged.changes).count("Exchange") == 2


def test_target_bucketed_by_key_is_not_shuffled(spark):
    df = spark.range(100).selectExpr("id AS k", "id AS v")
    df.write.bucketBy(8, "k").saveAsTable("bucketed_rows")
    target = load_keyed(spark, "bucketed_rows", TableSpec(["k"]))

    merged = merge(target, df, delete_missing=True, validate=False)

    assert get_physical_plan(merged.changes).count("Exchange") == 1


table_contents = st.dictionaries(
    st.integers(0, 5), st.sampled_from([None, "", "a", "A"])
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(stored=table_contents, source=table_contents)
def test_full_merge_is_replayable_reversible_and_idempotent(stored, source):
    target = table(KV_SCHEMA, *stored.items())
    source_df = make_df(KV_SCHEMA, *source.items())

    merged = merge(target, source_df, delete_missing=True, validate=False)

    assert_rows(merged.table.rows, *source.items())
    assert_rows(apply_changes(target, merged.changes).table.rows, *source.items())
    reverted = apply_changes(merged.table, invert_changes(merged.changes))
    assert_rows(reverted.table.rows, *stored.items())
    assert merge(
        merged.table, source_df, delete_missing=True, validate=False
    ).changes.isEmpty()
