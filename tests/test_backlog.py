"""Tests for backlog syncs: crash recovery, concurrent runs and truncated deliveries."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quietmerge import Layout, StoredTable, TableSpec
from quietmerge.operators.snapshots import SnapshotBatch
from quietmerge.plans.backlog import (
    DeleteGuard,
    DeliverySync,
    last_delivery,
    get_delivery_statuses,
    screen_deliveries,
    sync_backlog,
)
from quietmerge.plans.sync import sync_delivery
from quietmerge.sources.manifest import ManifestLog
from quietmerge.sources.outputs import OutputFolder
from tests.support import (
    T1,
    T2,
    T3,
    T4,
    SimulatedCrash,
    assert_rows,
    crashing,
    get_file_mtimes,
    make_df,
    get_physical_plan,
)

TARGET_ROWS = {1: "a", 2: "b", 3: "c", 4: "d", 5: "e"}
DELIVERIES = {
    T1: TARGET_ROWS | {1: "x"},
    T2: {1: "x", 6: "f"},
    T3: {1: "y", 2: "b", 3: "c", 4: "d", 6: "f"},
}


@pytest.fixture
def deliveries() -> SnapshotBatch:
    rows = [
        (time, *row)
        for time, snapshot in DELIVERIES.items()
        for row in snapshot.items()
    ] + [(T4, None, "")]
    schema = "line_no int, delivered_at timestamp_ntz, k int, v string"
    return SnapshotBatch(
        make_df(schema, *((n, *row) for n, row in enumerate(rows))), ["k"]
    )


@pytest.fixture
def path(folder) -> str:
    df = make_df("k int, v string", *TARGET_ROWS.items())
    layout = Layout.by_hash("k", buckets=3)
    return StoredTable.create(f"{folder}/t", df, TableSpec(["k"]), layout).path


def assert_each_version_is_one_delivery(spark, path: str) -> list:
    """Assert that each version matches its delivery; return the delivery times that changed rows."""
    latest = StoredTable.open(spark, path)
    versions = [StoredTable(spark, path, manifest) for manifest in latest.history(1)]
    for version in versions:
        assert_rows(version.rows(), *DELIVERIES[last_delivery(version)].items())
    return [
        last_delivery(version) for version in versions if version.manifest.change_feed
    ]


@pytest.mark.parametrize("dies_in", [(ManifestLog, "publish"), (StoredTable, "stage")])
def test_sync_resumes_after_crash(spark, folder, path, deliveries, dies_in):
    options = {"delete_missing": True, "quarantine": f"{folder}/quarantine"}
    with crashing(*dies_in, on_call=2), pytest.raises(SimulatedCrash):
        sync_backlog(path, deliveries, **options)

    reports = sync_backlog(path, deliveries, **options)

    assert [report.time for report in reports] == [T2, T3]
    assert assert_each_version_is_one_delivery(spark, path) == [T1, T2, T3]
    assert OutputFolder(spark, f"{folder}/quarantine").read().count() == 1
    mtimes_before = get_file_mtimes(folder)
    assert sync_backlog(path, deliveries, **options) == []
    assert get_file_mtimes(folder) == mtimes_before


def test_single_delivery_read_prunes_partitions_without_aggregation(deliveries):
    delivery_df = deliveries.separated().at(T2)

    assert "Aggregate" not in get_physical_plan(delivery_df)
    assert "PartitionFilters: [isnotnull(delivered_at" in get_physical_plan(delivery_df)
    assert_rows(delivery_df.select("k", "v"), *DELIVERIES[T2].items())


@pytest.mark.parametrize("as_backlog", [False, True])
def test_deduplicates_keys_after_casting_to_target_type(
    spark, folder, path, as_backlog
):
    rows = [
        (1, T1, "1", "a"),
        (2, T1, "01", "last"),
        (3, T1, "7", "b"),
        (4, T1, "007", "last"),
    ]
    source_df = make_df(
        "line_no int, delivered_at timestamp_ntz, k string, v string", *rows
    )
    options = {"quarantine": f"{folder}/quarantine", "delete_missing": True}

    if as_backlog:
        sync_backlog(path, SnapshotBatch(source_df, ["k"]), **options)
    else:
        sync_delivery(path, source_df, **options)

    target = StoredTable.open(spark, path)
    assert target.manifest.row_count == 2
    assert_rows(target.rows(), (1, "last"), (7, "last"))
    quarantined_df = OutputFolder(spark, f"{folder}/quarantine").read()
    assert_rows(
        quarantined_df.select("line_no", "problem"),
        (1, "superseded"),
        (3, "superseded"),
    )


def test_stale_sync_does_not_overwrite_newer_delivery(spark, path, deliveries):
    original_df = StoredTable.open(spark, path).rows()
    stale_sync = DeliverySync(path, deliveries, T1, delete_missing=True)
    DeliverySync(path, deliveries, T2, delete_missing=True).finish()

    assert stale_sync.finish().status == "superseded"
    assert assert_each_version_is_one_delivery(spark, path) == [T2]
    assert_rows(original_df, *TARGET_ROWS.items())


def test_concurrent_syncs_commit_in_order_without_duplicates(spark, path, deliveries):
    def sync(time):
        return DeliverySync(path, deliveries, time, delete_missing=True).finish()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(sync, [T1, T2, T3, T3]))

    committed = assert_each_version_is_one_delivery(spark, path)
    assert committed == sorted(set(committed)) and committed[-1] == T3


def test_delete_guard_quarantines_truncated_deliveries(spark, folder, path, deliveries):
    guard = DeleteGuard(f"{folder}/refused", max_percent=20)

    reports = sync_backlog(path, deliveries, guard=guard, delete_missing=True)

    assert [report.status for report in reports] == [
        "applied",
        "refused",
        "applied",
        "refused",
    ]
    assert get_delivery_statuses(StoredTable.open(spark, path)) == {
        report.time: report.status for report in reports
    }
    assert assert_each_version_is_one_delivery(spark, path) == [T1, T3]
    quarantined_df = OutputFolder(spark, guard.set_aside).read().select("k", "v")
    assert_rows(quarantined_df, *DELIVERIES[T2].items(), (None, ""))
    mtimes_before = get_file_mtimes(folder)
    assert sync_backlog(path, deliveries, guard=guard, delete_missing=True) == []
    assert get_file_mtimes(folder) == mtimes_before


def test_screening_reports_without_writing_to_the_table(
    spark, folder, path, deliveries
):
    guard = DeleteGuard(f"{folder}/refused")
    mtimes_before = get_file_mtimes(path)

    report_df = screen_deliveries(
        StoredTable.open(spark, path).keyed, deliveries, guard
    )

    assert_rows(
        report_df,
        (T1, True, 5, 0, 1, 0, 4),
        (T2, False, 5, 1, 0, 4, 1),
        (T3, True, 5, 1, 1, 1, 3),
        (T4, False, 5, 0, 0, 5, 0),
    )
    assert get_file_mtimes(path) == mtimes_before
    assert OutputFolder(spark, guard.set_aside).read().count() == 3
