"""Tests for StoredTable: incremental writes, partition pruning and atomicity under failure."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quietmerge import (
    Identity,
    Layout,
    StoredTable,
    TableSpec,
    delete_where,
    insert_rows,
    load_keyed,
    merge,
    update_where,
)
from quietmerge.errors import (
    ConcurrentWriteError,
    KeyViolationError,
    LimitError,
    MissingKeyError,
    MissingTableError,
    NullViolationError,
    QuietMergeError,
    SpecError,
)
from quietmerge.session import default_setting
from quietmerge.sources import table as table_module
from quietmerge.sources.files import StagingFolder
from quietmerge.sources.manifest import ManifestLog
from quietmerge.sources.outputs import OutputFolder
from quietmerge.sources.retention import find_expired_folders
from quietmerge.sources.scratch import (
    SHARED_FOLDER_SETTING,
    collect_bounded,
    materialize,
    scratch_scope,
)
from tests.support import (
    SimulatedCrash,
    assert_rows,
    crashing,
    list_data_files,
    get_file_mtimes,
    make_df,
)

ROW_SCHEMA = "k int, part int, v string"
ROWS = [(1, 1, "a"), (2, 1, "b"), (3, 2, "c"), (4, 3, "d"), (5, None, "e")]


@pytest.fixture
def stored(folder) -> StoredTable:
    spec = TableSpec(["k"], not_null=["v"])
    return StoredTable.create(
        f"{folder}/t", make_df(ROW_SCHEMA, *ROWS), spec, Layout.by_value("part")
    )


def upsert(table: StoredTable, *rows: tuple) -> StoredTable:
    return table.write(
        merge(table.keyed, make_df(ROW_SCHEMA, *rows), validate=False)
    ).table


def reopen_table(table: StoredTable, **options) -> StoredTable:
    return StoredTable.open(table.spark, table.path, **options)


def test_rewrites_only_changed_partitions(stored):
    mtimes_before = get_file_mtimes(stored.path)

    updated = upsert(stored, (1, 1, "a"), (3, 2, "changed"))

    old_files = list_data_files(stored)
    new_files = list_data_files(updated)
    assert {name for name in new_files if new_files[name] != old_files[name]} == {"2"}
    assert mtimes_before.items() <= get_file_mtimes(stored.path).items()
    assert updated.manifest.counts == {"insert": 0, "update": 1, "delete": 0, "skip": 1}
    assert reopen_table(stored) == updated


def test_no_op_merge_writes_no_files(stored):
    mtimes_before = get_file_mtimes(stored.path)

    assert upsert(stored, *ROWS) == stored
    assert get_file_mtimes(stored.path) == mtimes_before


def test_partition_value_update_moves_row_and_drops_empty_partition(stored):
    updated = upsert(stored, (4, 1, "d"), (5, 9, "e"))

    assert set(updated.manifest.partitions) == {"1", "2", "9"}
    assert_rows(updated.rows(), *ROWS[:3], (4, 1, "d"), (5, 9, "e"))


@pytest.mark.parametrize("key_bytes, files", [(1000, 2), (10, 1)])
def test_unchanged_rows_skip_shuffle_when_few_keys_change(
    stored, monkeypatch, key_bytes, files
):
    monkeypatch.setattr(table_module, "HEALTHY_FILE_BYTES", 1)
    monkeypatch.setattr(table_module, "MAX_BROADCAST_KEY_BYTES", key_bytes)

    updated = upsert(stored, (1, 1, "x"), (4, 1, "d"))

    assert (
        len(list_data_files(updated)["1"]) == files
        and "3" not in updated.manifest.partitions
    )
    assert_rows(updated.rows(), (1, 1, "x"), *ROWS[1:3], (4, 1, "d"), ROWS[4])


def test_small_batch_prunes_target_without_reusing_identity_values(spark, folder):
    df = spark.range(100).selectExpr("id AS k", "id + 1 AS seq")
    table = StoredTable.create(folder, df, TableSpec(["k"], Identity("seq")))
    batch_df = make_df("k long", [3], [500])

    assert_rows(
        merge(table.target_for(batch_df), batch_df).table.rows, (3, 4), (500, 101)
    )
    assert table.target_for(df) is table.keyed


def test_upsert_after_deleting_all_rows(stored):
    empty_table = stored.write(delete_where(stored.keyed, "true")).table

    assert empty_table.manifest.row_count == 0 and not empty_table.manifest.partitions
    assert_rows(upsert(empty_table, ROWS[0]).rows(), ROWS[0])


def test_inserts_append_files_until_partition_is_compacted(stored, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_WRITES_PER_PARTITION", 2)

    appended = stored.write(
        insert_rows(stored.keyed, make_df(ROW_SCHEMA, (6, 1, "f")))
    ).table
    compacted = upsert(appended, (7, 1, "g"))

    assert list_data_files(stored)["1"] < list_data_files(appended)["1"]
    assert len(compacted.manifest.partitions["1"]) == 1
    assert_rows(compacted.rows(), *ROWS, (6, 1, "f"), (7, 1, "g"))


def test_skewed_partition_is_written_by_multiple_tasks(spark, folder):
    df = spark.range(300_000).selectExpr("id", "int(id % 1000 = 0) AS part")

    with default_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "128k"
    ):
        table = StoredTable.create(
            folder, df, TableSpec(["id"]), Layout.by_value("part")
        )

    assert (
        len(list_data_files(table)["0"]) > 4 and len(list_data_files(table)["1"]) == 1
    )


def test_edge_case_values_map_to_distinct_partitions(folder):
    values = [None, "", " ", "null", "a", "A", "a/b", "%2F", "..", "é" * 400]
    df = make_df("k int, part string", *enumerate(values))

    table = StoredTable.create(folder, df, TableSpec(["k"]), Layout.by_value("part"))

    assert len({name.lower() for name in table.manifest.partitions}) == len(values)
    assert_rows(table.rows(), *enumerate(values))


@pytest.mark.parametrize("period, files", [("day", 3), ("month", 3), ("year", 2)])
def test_rows_from_prunes_earlier_date_partitions(folder, period, files):
    days = [
        date(2023, 12, 31),
        date(2024, 3, 1),
        date(2024, 3, 2),
        date(2024, 4, 1),
        None,
    ]
    df = make_df("k int, day date", *enumerate(days))
    table = StoredTable.create(
        folder, df, TableSpec(["k"]), Layout.by_period(period, "day")
    )

    recent_df = table.rows_from("day", days[2])

    assert len(recent_df.inputFiles()) == files
    assert_rows(recent_df.select("k"), [2], [3], [4])


def test_small_batch_reads_only_matching_partitions(stored):
    matching_df = stored.matching(make_df("part int", [2], [2], [None], [77])).rows

    assert len(matching_df.inputFiles()) == 2
    assert_rows(matching_df, ROWS[2], ROWS[4])


def test_time_travel_and_change_feed(stored):
    latest = upsert(upsert(stored, (1, 1, "x")), (1, 1, "y"))

    assert_rows(reopen_table(stored, version=0).rows(), *ROWS)
    assert_rows(
        latest.changes().select("version", "old.v", "new.v"),
        (1, "a", "x"),
        (2, "x", "y"),
    )
    assert latest.changes(since=1).count() == 1
    with pytest.raises(QuietMergeError, match="bulk"):
        latest.append(make_df(ROW_SCHEMA, (9, 9, "z"))).changes()


def test_open_resolves_latest_version(stored):
    table = stored
    for step in range(1, 10):
        table = table.record({"step": step})
        assert reopen_table(stored).progress == {"step": step}


def test_crash_before_commit_leaves_table_unchanged(stored):
    with crashing(ManifestLog, "publish"), pytest.raises(SimulatedCrash):
        upsert(stored, (1, 2, "x"))

    assert_rows(reopen_table(stored).rows(), *ROWS)
    assert_rows(
        upsert(reopen_table(stored), (1, 2, "x")).rows(), (1, 2, "x"), *ROWS[1:]
    )


def test_conflicting_write_commits_nothing_and_cleans_up(stored):
    committed = upsert(stored, (1, 1, "first"))
    mtimes_before = get_file_mtimes(stored.path)

    with pytest.raises(ConcurrentWriteError):
        upsert(stored, (1, 1, "second"))

    assert reopen_table(stored) == committed
    assert get_file_mtimes(stored.path) == mtimes_before


def test_write_rejects_statement_built_on_stale_version(stored):
    insert = insert_rows(stored.keyed, make_df(ROW_SCHEMA, (6, 1, "f")), validate=False)
    updated = stored.write(insert).table

    with pytest.raises(SpecError, match="version 0"):
        updated.write(insert)


def test_task_retries_do_not_duplicate_rows_or_counts(spark, folder):
    @F.udf("long")
    def flaky_floor_to_even(value: int) -> int:
        if value == 900 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up failure")
        return value - value % 2

    df = spark.range(1000).selectExpr("id", "id AS v")
    table = StoredTable.create(folder, df, TableSpec(["id"]))

    result = table.write(update_where(table.keyed, {"v": flaky_floor_to_even("v")}))

    assert result.counts == {"insert": 0, "update": 500, "delete": 0, "skip": 500}
    assert_rows(result.table.rows(), *((id, id - id % 2) for id in range(1000)))


def test_only_one_concurrent_publish_succeeds(spark, folder):
    staging_dirs = [StagingFolder(spark, folder) for _ in range(8)]
    for staging in staging_dirs:
        staging.write_text("owner", staging.name)

    with ThreadPoolExecutor(len(staging_dirs)) as pool:
        results = list(
            pool.map(lambda staging: staging.publish_as("prize"), staging_dirs)
        )

    assert sum(results) == 1
    assert [file.read_text() for file in get_file_mtimes(folder)] == [
        staging_dirs[results.index(True)].name
    ]


def test_not_null_constraint_is_enforced_with_validation_disabled(stored):
    mtimes_before = get_file_mtimes(stored.path)

    with pytest.raises(NullViolationError) as exc_info:
        stored.write(update_where(stored.keyed, {"v": "NULL"}, "k = 2", validate=False))

    assert_rows(exc_info.value.violations, (2, "v"))
    assert get_file_mtimes(stored.path) == mtimes_before


def test_create_validates_key_and_layout_and_never_overwrites(stored, folder):
    with pytest.raises(KeyViolationError):
        StoredTable.create(
            f"{folder}/other", make_df(ROW_SCHEMA, *ROWS), TableSpec(["part"])
        )
    with pytest.raises(SpecError, match="typo"):
        StoredTable.create(
            f"{folder}/other", make_df(ROW_SCHEMA), stored.spec, Layout.by_value("typo")
        )
    with pytest.raises(ConcurrentWriteError):
        StoredTable.create(stored.path, make_df(ROW_SCHEMA), TableSpec(["k"]))


@pytest.mark.parametrize("open_table", [StoredTable.open, load_keyed])
def test_missing_table_and_missing_key_errors_include_target_name(
    spark, folder, open_table
):
    make_df(ROW_SCHEMA, *ROWS).write.parquet(f"{folder}/heap")

    with pytest.raises(MissingTableError, match="nowhere"):
        open_table(spark, f"{folder}/nowhere")
    with pytest.raises(MissingKeyError, match="heap"):
        open_table(spark, f"{folder}/heap")


def test_load_keyed_supports_catalog_tables(spark):
    make_df(ROW_SCHEMA, *ROWS).createOrReplaceTempView("named_rows")

    assert_rows(load_keyed(spark, "named_rows", TableSpec(["k"])).rows, *ROWS)
    with pytest.raises(MissingTableError):
        load_keyed(spark, "no_such_rows", TableSpec(["k"]))


def test_deleting_expired_folders_preserves_retained_versions(stored):
    latest = upsert(upsert(stored, (3, 2, "x")), (3, 2, "y"))

    (expired_folder,) = find_expired_folders(latest, keep_from=1)
    shutil.rmtree(expired_folder)

    assert [
        reopen_table(stored, version=version).rows().count() for version in (1, 2)
    ] == [5, 5]
    assert find_expired_folders(latest, keep_from=1) == []


def test_output_folder_append_is_idempotent_per_label(spark, folder):
    output = OutputFolder(spark, f"{folder}/out")
    df = make_df(ROW_SCHEMA, ROWS[0])
    assert output.read(df.schema).isEmpty()
    with crashing(StagingFolder, "publish_as"), pytest.raises(SimulatedCrash):
        output.append(df, "a")

    assert [output.append(df, label) for label in "aab"] == [True, False, True]
    assert_rows(spark.read.parquet(f"{folder}/out"), (*ROWS[0], "a"), (*ROWS[0], "b"))


def test_materialize_uses_shared_folder_and_cleans_up_on_scope_exit(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(SHARED_FOLDER_SETTING, folder)

    with scratch_scope():
        assert all(
            folder in file for file in materialize(session.range(3)).inputFiles()
        )
        assert get_file_mtimes(folder)
    assert not get_file_mtimes(folder)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(LimitError, match="things"):
        collect_bounded(spark.range(4), 3, "things")
