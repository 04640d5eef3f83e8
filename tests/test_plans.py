"""Tests for job side effects: quarantines, audit logs, dependent tables and replicas."""

from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.types import StructType

from quietmerge import (
    Identity,
    Layout,
    StoredTable,
    TableSpec,
    delete_where,
    insert_rows,
    merge,
    rekey,
    update_where,
)
from quietmerge.errors import KeyViolationError, LimitError, NullViolationError
from quietmerge.operators.feeds import Source, latest_per_key
from quietmerge.operators.join_view import JoinView
from quietmerge.operators.rollup import Rollup
from quietmerge.plans.preflight import TableDeclaration, preflight
from quietmerge.plans.replica import sync_replica, restore_table, roll_back
from quietmerge.plans.statements import (
    apply_statement,
    change_schema,
    insert_checked,
    process_table_changes,
    run_statement,
    update_table,
)
from quietmerge.plans.sync import sync_delivery, sync_sources
from quietmerge.plans.views import (
    refresh_join_incrementally,
    refresh_rollup_incrementally,
    refresh_groups,
    refresh_join_view,
    refresh_rollup,
)
from quietmerge.sources.outputs import OutputFolder
from tests.support import assert_rows, list_data_files, get_file_mtimes, make_df

ROW_SCHEMA = "k int, grp string, n int"
ROWS = [(1, "a", 1), (2, "a", 2), (3, "b", 3), (4, None, 4)]
SUM_ROLLUP = Rollup(["grp"], {"total": "sum(n)"}, null_groups=True)


@pytest.fixture
def stored(folder) -> StoredTable:
    layout = Layout.by_value("grp")
    return StoredTable.create(
        f"{folder}/t", make_df(ROW_SCHEMA, *ROWS), TableSpec(["k"]), layout
    )


def mirror(table: StoredTable, *rows: tuple) -> StoredTable:
    return sync_delivery(
        table.path, make_df(ROW_SCHEMA, *rows), position=None, delete_missing=True
    ).table


def test_sync_quarantines_null_keys_and_superseded_rows(spark, folder, stored):
    delivery_df = make_df(
        f"line_no int, {ROW_SCHEMA}", (1, 1, "a", 8), (2, 1, "a", 9), (3, None, "a", 0)
    )

    result = sync_delivery(stored.path, delivery_df, quarantine=f"{folder}/q")

    assert_rows(result.table.rows(), (1, "a", 9), *ROWS[1:])
    quarantined_df = (
        OutputFolder(spark, f"{folder}/q").read().select("line_no", "problem")
    )
    assert_rows(quarantined_df, (1, "superseded"), (3, "null_key"))


def test_sync_merges_sources_with_different_schemas(spark, folder, stored):
    primary = Source(
        make_df("sku string, n int, at int", ("1", 7, 1), (None, 0, 1)), {"k": "sku"}
    )
    secondary = Source(
        make_df("k int, qty long, at int", (1, 8, 9), (5, 1, 1), (5, 2, 2)),
        {"n": "qty"},
    )

    result, _ = sync_sources(
        stored.path,
        [primary, secondary],
        ["at"],
        quarantine=f"{folder}/q",
        columns=["n"],
    )

    assert_rows(result.table.rows(), (1, "a", 7), *ROWS[1:], (5, None, 2))
    assert OutputFolder(spark, f"{folder}/q").read().count() == 1


def test_statement_retries_on_latest_version_after_concurrent_write(spark, stored):
    concurrent_writes = [lambda: mirror(stored, (1, "a", 10))]

    def increment(target):
        while concurrent_writes:
            concurrent_writes.pop()()
        return update_where(target, {"n": "n + 1"})

    assert_rows(run_statement(spark, stored.path, increment).table.rows(), (1, "a", 11))


def test_bulk_update_counts_all_skips_and_is_idempotent(spark, stored):
    update_args = {"n": "greatest(n, 2)"}, "k < 4"

    result = update_table(spark, stored.path, *update_args)

    assert result.table.manifest.counts == {
        "insert": 0,
        "update": 1,
        "delete": 0,
        "skip": 2,
    }
    assert_rows(result.table.rows(), (1, "a", 2), *ROWS[1:])
    assert (
        len(set(stored.rows().inputFiles()) - set(result.table.rows().inputFiles()))
        == 1
    )
    mtimes_before = get_file_mtimes(stored.path)
    assert update_table(spark, stored.path, *update_args).counts["skip"] == 3
    assert get_file_mtimes(stored.path) == mtimes_before


def test_rejected_statement_writes_nothing(spark, stored):
    mtimes_before = get_file_mtimes(stored.path)

    with pytest.raises(KeyViolationError):
        run_statement(spark, stored.path, lambda target: rekey(target, {"k": "k % 2"}))
    with pytest.raises(KeyViolationError):
        insert_checked(stored.path, make_df(ROW_SCHEMA, (9, "z", 9), ROWS[0]))

    assert get_file_mtimes(stored.path) == mtimes_before


def test_insert_appends_valid_rows_and_quarantines_key_violations(
    spark, folder, stored
):
    source_df = make_df(
        ROW_SCHEMA, (9, "a", 9), ROWS[0], (8, "a", 8), (8, "a", 8), (None, "a", 0)
    )

    result, _ = insert_checked(stored.path, source_df, quarantine=f"{folder}/q")

    assert_rows(result.table.rows(), *ROWS, (9, "a", 9))
    assert set(stored.rows().inputFiles()) < set(result.table.rows().inputFiles())
    reasons_df = OutputFolder(spark, f"{folder}/q").read().select("verdict")
    assert_rows(reasons_df, ["exists"], ["repeated"], ["repeated"], ["null_key"])


def test_statement_uses_caller_supplied_spec(spark, folder, stored):
    spec = TableSpec(["k"], identity=Identity("k"), not_null=["n"])
    row_images = make_df(ROW_SCHEMA, (0, "z", None), (0, "z", 5)), make_df(
        ROW_SCHEMA, ROWS[0]
    )

    with pytest.raises(NullViolationError):
        apply_statement(stored.path, *row_images, spec=spec)
    result = apply_statement(
        stored.path, *row_images, spec=spec, quarantine=f"{folder}/q"
    )

    assert_rows(result.table.rows(), *ROWS[1:], (5, "z", 5))
    assert_rows(OutputFolder(spark, f"{folder}/q").read(), (0, "z", None))


def test_change_detection_uses_evolved_schema(spark, stored):
    new_schema = "k int, amount decimal(9,2), colour string"

    evolved_table = change_schema(
        spark,
        stored.path,
        StructType.fromDDL(new_schema),
        {"amount": "n"},
        layout=Layout(),
    )

    source_df = make_df(new_schema, (1, Decimal(1), None), (2, Decimal(2), "red"))
    assert_rows(
        merge(evolved_table.keyed, source_df).report,
        ("skip", 1),
        ("update", 1),
        ("untouched", 2),
    )
    assert_rows(StoredTable.open(spark, stored.path, version=0).rows(), *ROWS)


def test_audit_processes_pending_versions_exactly_once(folder, stored):
    def run_audit(table):
        return process_table_changes(
            table, lambda rows: rows.select("version", "new.n"), f"{folder}/a"
        )

    assert_rows(run_audit(mirror(stored, (1, "a", 5), ROWS[1], (9, "z", 9))), (1, 5))
    latest_table = mirror(mirror(stored, (1, "a", 6)), (1, "a", 7))
    assert_rows(run_audit(latest_table), (1, 5), (2, 6), (3, 7))


def test_rollup_refresh_writes_only_changed_groups(folder):
    path = f"{folder}/sums"
    initial_table = refresh_rollup(
        path, SUM_ROLLUP, make_df(ROW_SCHEMA, *ROWS), Layout.by_value("grp")
    ).table
    mtimes_before = get_file_mtimes(path)

    assert (
        refresh_rollup(path, SUM_ROLLUP, make_df(ROW_SCHEMA, *ROWS)).table
        == initial_table
    )
    assert get_file_mtimes(path) == mtimes_before

    result = refresh_rollup(
        path, SUM_ROLLUP, make_df(ROW_SCHEMA, (1, "a", 3), (4, None, 5), (5, "c", 1))
    )
    assert result.counts == {"insert": 1, "update": 1, "delete": 1, "skip": 1}
    assert_rows(result.table.rows(), ("a", 3), (None, 5), ("c", 1))


def test_incremental_rollup_handles_multiple_writes_and_bulk_load(folder, stored):
    path = f"{folder}/sums"
    refresh_rollup_incrementally(path, SUM_ROLLUP, stored)
    latest_table = mirror(mirror(stored, *ROWS[:3]), *ROWS[:2], (3, "c", 3))

    result = refresh_rollup_incrementally(path, SUM_ROLLUP, latest_table)

    assert result.counts == {"insert": 1, "update": 0, "delete": 2, "skip": 0}
    assert_rows(result.table.rows(), ("a", 3), ("c", 3))
    assert (
        refresh_rollup_incrementally(path, SUM_ROLLUP, latest_table).table
        == result.table
    )
    loaded_table = latest_table.append(make_df(ROW_SCHEMA, (9, "a", 1)))
    assert_rows(
        refresh_rollup_incrementally(path, SUM_ROLLUP, loaded_table).table.rows(),
        ("a", 4),
        ("c", 3),
    )


def test_join_view_refresh_matches_full_rebuild(folder, stored):
    view = JoinView(["fact"], {"product": "k"}, {"worth": "qty * n"})
    facts_df = make_df(
        "fact int, product int, qty int", (1, 1, 2), (2, 1, 0), (3, 2, 1), (4, 9, 1)
    )
    StoredTable.create(f"{folder}/view", view.of(facts_df, stored.rows()), view.spec)
    latest_table = mirror(stored, (1, "a", 5), (9, "z", 9))

    result = refresh_join_view(f"{folder}/view", view, facts_df, latest_table.changes())

    assert result.counts == {"insert": 1, "update": 1, "delete": 1, "skip": 1}
    assert_rows(result.table.rows(), *view.of(facts_df, latest_table.rows()).collect())


def test_incremental_join_applies_fact_and_dimension_changes_together(folder, stored):
    view = JoinView(["fact"], {"product": "k"}, {"worth": "qty * n"})
    path = f"{folder}/view"
    schema = "fact int, product int, qty int"
    unchanged_row = (4, 4, 1)
    before_df = make_df(
        schema, (1, 1, 2), (2, 2, 1), (3, 3, 1), unchanged_row, (6, 1, 1)
    )
    facts = StoredTable.create(f"{folder}/facts", before_df, TableSpec(["fact"]))
    refresh_join_incrementally(path, view, facts, stored)
    after_df = make_df(
        schema, (1, 1, 1), (2, 9, 1), (3, 3, 1), unchanged_row, (5, 2, 3), (6, 1, 1)
    )
    facts = facts.write(merge(facts.keyed, after_df)).table
    products = mirror(stored, (1, "a", 2), ROWS[1], ROWS[3])

    result = refresh_join_incrementally(path, view, facts, products)

    assert result.counts == {"insert": 1, "update": 1, "delete": 2, "skip": 1}
    assert_rows(result.table.rows(), (1, 1, 2), (4, 4, 4), (5, 2, 6), (6, 1, 2))
    mtimes_before = get_file_mtimes(path)
    refresh_join_incrementally(path, view, facts, products)
    assert get_file_mtimes(path) == mtimes_before


def test_new_records_refresh_only_their_old_and_new_groups(folder):
    old_df = make_df(ROW_SCHEMA, *ROWS)
    new_df = make_df(ROW_SCHEMA, (2, "c", 7))
    refresh_rollup(f"{folder}/sums", SUM_ROLLUP, old_df)

    groups_df, affected_df = SUM_ROLLUP.touched(old_df.union(new_df), new_df, ["k"])
    current_df = latest_per_key(affected_df, ["k"], ["n"])
    result = refresh_groups(f"{folder}/sums", SUM_ROLLUP, current_df, groups_df)

    assert_rows(current_df, (1, "a", 1), (2, "c", 7))
    assert result.counts == {"insert": 1, "update": 1, "delete": 0, "skip": 0}
    assert_rows(result.table.rows(), ("a", 1), ("b", 3), ("c", 7), (None, 4))


@pytest.mark.parametrize("step", [1, -2])
def test_identity_values_are_never_reused(spark, folder, step):
    spec = TableSpec(["k"], identity=Identity("k", seed=step, step=step))
    path = f"{folder}/notes"
    StoredTable.create(path, make_df("k int, v string"), spec)
    insert = partial(
        insert_rows, rows=make_df("v string", ["a"], ["b"]), order_by=["v"]
    )

    run_statement(spark, path, insert)
    run_statement(spark, path, partial(delete_where, condition="true"))
    run_statement(spark, path, insert)
    roll_back(spark, path, version=1)
    latest_table = run_statement(spark, path, insert).table

    assert latest_table.manifest.last_identity == 6 * step
    assert_rows(
        latest_table.rows().select("k"), *([number * step] for number in (1, 2, 5, 6))
    )


def test_newly_declared_identity_continues_from_existing_values(spark, stored):
    spec = TableSpec(["k"], identity=Identity("k"))
    run_statement(
        spark, stored.path, partial(delete_where, condition="k = 4"), spec=spec
    )

    result = run_statement(
        spark, stored.path, partial(insert_rows, rows=make_df("n int", [9]))
    )

    assert_rows(result.changes.select("new.*"), (5, None, 9))


def test_partition_limit_is_enforced_before_writing_rows(stored, folder, monkeypatch):
    monkeypatch.setattr("quietmerge.sources.manifest.MAX_PARTITIONS", 3)
    monkeypatch.setattr("quietmerge.sources.table.write_rows", pytest.fail)

    with pytest.raises(LimitError):
        mirror(stored, *ROWS, (5, "fourth", 5))
    with pytest.raises(LimitError):
        StoredTable.create(
            f"{folder}/fine", stored.rows(), stored.spec, Layout.by_value("k")
        )


def test_replica_applies_net_changes_and_checkpoints_progress(folder, stored):
    replica = StoredTable.create(f"{folder}/replica", stored.rows(), stored.spec)
    primary = mirror(
        mirror(stored, (1, "a", 8), (2, "a", 8), (7, "z", 7)), ROWS[0], (2, "a", 9)
    )

    result, net_changes_df = sync_replica(replica.path, primary.changes(), "version")

    assert_rows(result.table.rows(), *primary.rows().collect())
    assert_rows(
        net_changes_df.where("op = 'none'").select("k", "entries"), (1, 2), (7, 2)
    )
    assert (
        sync_replica(replica.path, primary.changes(), "version")[0].table
        == result.table
    )


def test_rollback_and_restore_write_only_changes(spark, stored):
    modified_table = mirror(stored, (1, "a", 8), *ROWS[1:3], (7, "z", 7))
    mirror(modified_table, *ROWS[:2], (3, "b", 9), (5, "b", 5))

    rollback_result = roll_back(spark, stored.path, version=0)

    assert rollback_result.counts == {"insert": 1, "update": 1, "delete": 1, "skip": 0}
    assert_rows(rollback_result.table.rows(), *ROWS)
    restored_table = restore_table(stored.path, make_df(ROW_SCHEMA, *ROWS[:3])).table
    assert (
        list_data_files(restored_table).items()
        < list_data_files(rollback_result.table).items()
    )


def test_preflight_defaults_to_stored_table_key(spark, stored):
    declarations = [
        TableDeclaration("own", stored.path),
        TableDeclaration("gone", f"{stored.path}_gone"),
    ]

    report_df = preflight(spark, declarations)

    assert_rows(report_df, ("own", "ok", 4, 0, 0), ("gone", "missing", *[None] * 3))
