"""Tests for reports and small operators against manually computed results."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from quietmerge import Identity, LogSpec, merge
from quietmerge.functions.compare import IGNORE_CASE_AND_TRAILING_SPACES, ChangeDetector
from quietmerge.operators import churn, explain
from quietmerge.operators.constraints import explain_key_violations
from quietmerge.operators.feeds import find_source_conflicts
from quietmerge.operators.hierarchy import renumber_threads
from quietmerge.operators.merge import MergeRules, match_rows
from quietmerge.operators.rollup import pivot_sums_by_slot
from quietmerge.operators.statements import refresh_computed
from quietmerge.operators.write_log import net_changes
from tests.support import assert_rows, make_df, table

ROW_SCHEMA = "k int, a string, b int"
TARGET_ROWS = [(1, "x", 1), (2, "x", 1), (3, None, 1), (4, "x", None), (5, "gone", 5)]
SOURCE_ROWS = [(1, "x", 1), (2, "X ", 1), (3, "y", None), (4, "y", 2), (6, "new", 6)]

LOG_SPEC = LogSpec(keys=["site", "k"], values=["n"])
LEVEL_SCHEMA = "site int, k int, n int"


def at(day: int, hour: int) -> datetime:
    return datetime(2024, 3, day, hour)


def pairs(how: str = "inner"):
    return match_rows(
        table(ROW_SCHEMA, *TARGET_ROWS), make_df(ROW_SCHEMA, *SOURCE_ROWS), how=how
    )


def gate() -> ChangeDetector:
    return ChangeDetector.over(make_df(ROW_SCHEMA).schema, ["a", "b"])


def make_levels():
    return make_df(LEVEL_SCHEMA, (1, 1, 10), (1, 2, 20), (2, 3, 30))


def writes():
    """Build a sample write log.

    Key 1 starts at 10 and is set to 11, 10, 10 and, two days later, 11. Key 2 is deleted,
    key 3 gets a no-op update and key 4 is inserted.
    """
    return make_df(
        f"write_id long, written_at timestamp_ntz, writer string, op string, {LEVEL_SCHEMA}",
        (1, at(1, 1), "till", "update", 1, 1, 11),
        (1, at(1, 1), "till", "update", 1, 1, 11),
        (2, at(1, 2), "erp", "update", 1, 1, 10),
        (3, at(1, 5), "erp", "update", 1, 1, 10),
        (4, at(1, 6), "erp", "update", 2, 3, 30),
        (5, at(3, 1), "till", "update", 1, 1, 11),
        (6, at(3, 2), None, "delete", 1, 2, None),
        (7, at(3, 9), "till", "insert", 2, 4, 5),
    )


def test_find_changed_cells():
    assert_rows(
        explain.find_changed_cells(pairs(), ["k"], gate()),
        (2, "a", "x", "X "),
        (3, "a", None, "y"),
        (3, "b", "1", None),
        (4, "a", "x", "y"),
        (4, "b", None, "2"),
    )


def test_find_missed_null_changes():
    assert_rows(
        explain.find_missed_null_changes(pairs(), ["k"], gate()),
        (3, "from_null", "to_null"),
    )


def test_column_churn():
    assert_rows(
        explain.column_churn(pairs(), gate()),
        ("a", 4, 3, 0, 1, 1),
        ("b", 4, 2, 1, 1, 0),
    )


def test_classify_cosmetic_changes():
    collated_table = table(
        ROW_SCHEMA, collations={"a": IGNORE_CASE_AND_TRAILING_SPACES}
    )

    assert_rows(
        explain.classify_cosmetic_changes(
            pairs(), MergeRules(collated_table, ["a", "b"])
        ),
        (1, "x", 1, "skip"),
        (2, "x", 1, "cosmetic"),
        (3, "y", None, "update"),
        (4, "y", 2, "update"),
    )


def test_dry_run_reports_recurring_updates():
    rules_by_name = {
        "plain": MergeRules(table(ROW_SCHEMA), ["a", "b"]),
        "protected": MergeRules(table(ROW_SCHEMA, protected=["b"]), ["a", "b"]),
    }

    assert_rows(
        explain.dry_run_merge(pairs("full"), rules_by_name),
        ("plain", 1, 1, 3, 1, 1),
        ("plain", 2, 0, 0, 0, 5),
        ("protected", 1, 1, 3, 1, 1),
        ("protected", 2, 0, 2, 0, 3),
    )


def test_group_impact():
    target = table(ROW_SCHEMA, (1, "a", 1), (2, "a", 1), (3, "b", 1), (4, None, 1))
    result = merge(target, make_df(ROW_SCHEMA, (2, "c", 1), (3, "c", 1)))

    assert_rows(
        explain.group_impact(target.rows, result.table.rows, result.changes, "a"),
        ("a", "rewritten", 2, 1, 1),
        ("b", "removed", 1, 0, 1),
        ("c", "created", 0, 2, 2),
        (None, "kept", 1, 1, 0),
    )


def test_find_stale_images():
    images_df = make_df(ROW_SCHEMA, (1, "x", 1), (3, "y", 1), (9, "x", 1))

    assert_rows(
        explain.find_stale_images(table(ROW_SCHEMA, *TARGET_ROWS), images_df),
        (3, "y", 1, "changed", ["a"]),
        (9, "x", 1, "gone", None),
    )


def test_compare_revisions():
    revisions = [(7, 1, "x", None), (1, 1, "x", 1), (3, 1, "x", 1), (1, 2, "only", 1)]

    diff_df = explain.compare_revisions(
        make_df(f"r int, {ROW_SCHEMA}", *revisions), ["k"], "r", gate()
    )

    assert_rows(diff_df, (1, 3, []), (1, 7, ["b"]))


def test_explain_key_violations():
    records = [(1, "x"), (1, "x"), (2, "x"), (2, None), (2, "x"), (3, "x"), (None, "x")]
    df = make_df(
        "line int, k int, a string", *((n, *record) for n, record in enumerate(records))
    )

    assert_rows(
        explain_key_violations(df, ["k"], ["a"], "line"),
        (1, "copy", 2, 1, 1),
        (2, "conflict", 3, 2, 4),
        (None, "null_key", 1, 1, 6),
    )


def test_find_source_conflicts():
    feed_rows = [
        ("erp", 1, None, 1),
        ("shop", 1, "x", 1),
        ("other", 1, "x", 1),
        ("shop", 2, "y", 2),
    ]

    conflicts_df = find_source_conflicts(
        make_df(f"feed string, {ROW_SCHEMA}", *feed_rows),
        ["k"],
        ["a", "b"],
        "feed",
        ["erp", "shop"],
    )

    assert_rows(conflicts_df, (1, "a", 3, 2, "erp", None, 2))


def test_pivot_sums_by_slot():
    rows = (1, 0, 2), (1, 0, 3), (1, 1, None), (2, 5, 7), (None, 0, 1)
    facts_df = make_df("k int, slot int, n int", *rows)

    pivoted_df = pivot_sums_by_slot(
        facts_df, ["k"], F.col("slot"), "n", ["a.m.", "p m"]
    )

    assert pivoted_df.columns == ["k", "a.m.", "p m"]
    assert_rows(pivoted_df, (1, 5, None), (2, None, None))


def test_renumber_threads():
    notes = table("id long, parent long", (4, None), identity=Identity("id"))
    drafts = [(1, 90, None), (2, 91, 90), (3, 90, 4), (4, None, 77)]

    renumbered_df = renumber_threads(
        notes, make_df("n int, id long, parent long", *drafts), "parent", "n"
    )

    assert_rows(
        renumbered_df.select("id", "draft_id", "parent", "link"),
        (5, 90, None, "none"),
        (6, 91, 5, "new"),
        (7, 90, 4, "stored"),
        (8, None, 77, "dangling"),
    )


def test_refresh_computed():
    target = table(
        ROW_SCHEMA,
        (1, "ab", 2),
        (2, "ab", 9),
        (3, None, 0),
        computed={"b": "length(a)"},
    )

    assert_rows(
        refresh_computed(target).outcomes(),
        (1, "ab", 2, "skip"),
        (2, "ab", 2, "update"),
        (3, None, None, "update"),
    )


def test_count_no_ops_by_writer():
    assert_rows(
        churn.count_no_ops_by_writer(writes(), LOG_SPEC, "writer", make_levels()),
        ("till", 3, 0, 0.0, 0),
        ("erp", 3, 2, 2 / 3, 2),
        (None, 1, 0, 0.0, 0),
    )


def test_flip_flops_include_only_reverts_within_time_window():
    reverts_df = churn.detect_flip_flops(
        writes(), LOG_SPEC, "writer", timedelta(hours=1), make_levels()
    )

    assert_rows(reverts_df, ("till", "erp", 1, 1))


def test_compute_daily_closing_totals():
    totals_df = churn.compute_daily_closing_totals(
        writes(), LOG_SPEC, make_levels(), ["site"], {"sum": lambda row: row["n"]}
    )

    march_1 = date(2024, 3, 1)
    march_3 = date(2024, 3, 3)
    assert_rows(
        totals_df,
        (1, march_1, 30),
        (1, march_3, 11),
        (2, march_1, 30),
        (2, march_3, 35),
    )


def test_net_changes_exclude_reverted_updates():
    assert_rows(
        net_changes(writes(), LOG_SPEC, at(1, 1), at(3, 9), make_levels()),
        ("delete", (1, 2, 20), None),
        ("insert", None, (2, 4, 5)),
    )


def test_compute_rewrite_costs():
    activity_df = churn.compute_batch_activity(
        writes(), LOG_SPEC, make_levels(), batch_hours=4
    )

    costs_df = churn.compute_rewrite_costs(
        activity_df,
        make_levels(),
        LOG_SPEC.keys,
        {key: F.col(key) for key in LOG_SPEC.keys},
    )

    assert_rows(costs_df, ("site", 2, 4, 2, 7, 4), ("k", 3, 5, 3, 5, 3))
