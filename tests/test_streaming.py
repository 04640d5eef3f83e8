"""Tests that streaming jobs match batch results across micro-batch boundaries and restarts."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from quietmerge import Layout, LogSpec, StoredTable, TableSpec
from quietmerge.operators.history import versions
from quietmerge.operators.rollup import IncrementalRollup
from quietmerge.operators.snapshots import SnapshotBatch
from quietmerge.sources.inbox import read_stream
from quietmerge.sources.manifest import ManifestLog
from quietmerge.sources.outputs import OutputFolder
from quietmerge.streaming import memory
from quietmerge.streaming.batches import MicroBatch
from quietmerge.streaming.deliveries import (
    publish_changes,
    sync_snapshots,
    watch_csv_folder,
)
from quietmerge.streaming.memory import KeyStateStore
from quietmerge.streaming.no_ops import drop_no_ops, monitor_no_ops
from quietmerge.streaming.totals import maintain_totals
from quietmerge.streaming.writes import apply_writes, maintain_history
from tests.support import (
    T0,
    T1,
    T2,
    T3,
    T4,
    assert_rows,
    crashing,
    list_data_files,
    make_df,
    get_physical_plan,
)

KV_SCHEMA = "k int, v string"
LOG_SPEC = LogSpec(keys=["k"], values=["v"])
WRITE_SCHEMA = f"arrived_at timestamp_ntz, write_id long, written_at timestamp_ntz, op string, {KV_SCHEMA}"
SNAPSHOT_SCHEMA = f"line_no int, delivered_at timestamp_ntz, {KV_SCHEMA}"


class StreamHarness:
    """Writes batches to a streaming job's input folder and runs the job once per batch."""

    def __init__(self, folder: str, schema: str, start_job):
        self.inbox = f"{folder}/inbox"
        self.state = f"{folder}/state"
        self._schema, self._start_job = schema, start_job

    def send(self, *rows: tuple, crash=None) -> None:
        """Write and process a batch. If ``crash`` is set, inject a failure there, then retry."""
        make_df(self._schema, *rows).coalesce(1).write.mode("append").parquet(
            self.inbox
        )
        if crash:
            # Only Exception subclasses propagate from a foreachBatch function back to Spark.
            with crashing(*crash, error=OSError), pytest.raises(
                StreamingQueryException
            ):
                self.run()
        self.run()

    def run(self) -> None:
        empty_df = make_df(self._schema)
        stream = read_stream(empty_df.sparkSession, self.inbox, empty_df.schema)
        self._start_job(stream, self.state).awaitTermination()

    def replay_last_batch(self) -> None:
        """Rerun as if the job crashed after processing a batch but before the checkpoint commit."""
        commits = Path(self.state, "checkpoint", "commits").glob("[0-9]*")
        max(commits, key=lambda file: int(file.name)).unlink()
        self.run()


@pytest.fixture
def arrivals() -> list[tuple]:
    """Return writes in arrival order, with many late arrivals and one hot key."""
    rng, writes = random.Random(7), []
    for write_id in rng.sample(range(1000), 300):
        arrived_at = T0 + timedelta(hours=rng.randrange(120))
        written_at = arrived_at - timedelta(hours=rng.choice([0, 0, 1, 30]))
        op = rng.choice(["update"] * 4 + ["delete"])
        key = rng.choice([0, rng.randrange(25)])
        writes.append(
            (
                arrived_at,
                write_id,
                written_at,
                op,
                key,
                rng.choice([None, "a", "a", "b"]),
            )
        )
    return sorted(writes)


def send_in_three_batches(harness: StreamHarness, writes: list[tuple], crash) -> None:
    """Send three batches; the second starts with a duplicate of the prior write and fails once."""
    harness.send(*writes[:100], writes[5])
    harness.send(*writes[99:200], crash=crash)
    harness.replay_last_batch()
    harness.send(*writes[200:])


def reference_classify_writes(
    writes: list[tuple], initial_rows=(), idle_limit=timedelta.max
) -> list[str]:
    state_by_key = {
        key: (T0, (T0 - timedelta(days=9), 0), (value,)) for key, value in initial_rows
    }
    outcomes = []
    for arrived_at, write_id, written_at, op, key, value in writes:
        position = (written_at, write_id)
        state = None if op == "delete" else (value,)
        last_seen_at, latest_position, stored_state = state_by_key.get(
            key, (None, None, None)
        )
        if last_seen_at is None or arrived_at - last_seen_at > idle_limit:
            outcomes.append("expired" if last_seen_at else "first")
        elif latest_position > position:
            outcomes.append("late")
            position, state = latest_position, stored_state
        else:
            outcomes.append("no_op" if state == stored_state else "changed")
        state_by_key[key] = arrived_at, position, state
    return outcomes


@pytest.mark.parametrize("idle_limit", [None, timedelta(hours=12)])
def test_drop_no_ops_matches_reference(
    spark, folder, split_hot_keys, arrivals, idle_limit, monkeypatch
):
    monkeypatch.setattr(memory, "COMPACT_EVERY", 2)

    def start_job(stream, state_dir):
        return drop_no_ops(
            stream, LOG_SPEC, f"{folder}/out", state_dir, idle_limit=idle_limit
        )

    send_in_three_batches(
        StreamHarness(folder, WRITE_SCHEMA, start_job),
        arrivals,
        crash=(KeyStateStore, "remember"),
    )

    outcomes = reference_classify_writes(
        arrivals, idle_limit=idle_limit or timedelta.max
    )
    expected = [
        (*write, reason)
        for write, reason in zip(arrivals, outcomes)
        if reason not in ("late", "no_op")
    ]
    assert_rows(OutputFolder(spark, f"{folder}/out").read(), *expected)
    ttl_cutoff = (arrivals[-1][0] - idle_limit if idle_limit else T0).replace(hour=0)
    state_keys_df = (
        StoredTable.open(spark, f"{folder}/state/memory").rows().select("k").distinct()
    )
    assert_rows(
        state_keys_df, *{(write[4],) for write in arrivals if write[0] >= ttl_cutoff}
    )


@pytest.mark.parametrize(
    ("key_count", "passes"), [(600, 2), (2, 3)], ids=["even", "hot"]
)
def test_drop_no_ops_avoids_redundant_batch_scans(
    folder, split_hot_keys, monkeypatch, key_count, passes
):
    queries = []
    plans = []
    original_remember = KeyStateStore.remember

    def remember_spy(store, batch, rows, *args):
        plans.append(get_physical_plan(rows))
        original_remember(store, batch, rows, *args)

    def start_job(stream, state_dir):
        queries.append(
            drop_no_ops(
                stream,
                LOG_SPEC,
                f"{folder}/out",
                state_dir,
                idle_limit=timedelta(days=1),
            )
        )
        return queries[-1]

    monkeypatch.setattr(KeyStateStore, "remember", remember_spy)
    harness = StreamHarness(folder, WRITE_SCHEMA, start_job)
    harness.send((T0, -1, T0, "insert", 0, "a"))
    harness.send(*((T1, n, T1, "update", n % key_count, "b") for n in range(600)))

    # Spark adds a batch's rows to numInputRows each time the batch is scanned.
    assert (
        sum(progress.numInputRows for progress in queries[-1].recentProgress)
        == passes * 600
    )
    assert plans and all(
        "PartitionFilters: [isnotnull(_qm_is_" in plan for plan in plans
    )


def test_state_expiry_with_duplicates_nulls_and_empty_batch(
    spark, folder, split_hot_keys
):
    def start_job(stream, state_dir):
        return drop_no_ops(
            stream, LOG_SPEC, f"{folder}/out", state_dir, idle_limit=timedelta(hours=6)
        )

    harness = StreamHarness(folder, WRITE_SCHEMA, start_job)
    after_ttl = T0 + timedelta(days=3)
    harness.send(
        *[(T0, 1, T0, "update", 1, None)] * 100, (T1, 2, T1, "update", 1, None)
    )
    harness.send()
    harness.send(
        (after_ttl, 3, after_ttl, "delete", 2, None), (None, 4, T0, "update", 3, "a")
    )
    harness.send(
        (after_ttl, 5, T0, "update", 1, None), (after_ttl, 6, T0, "update", 3, "a")
    )

    output_df = OutputFolder(spark, f"{folder}/out").read()
    assert output_df.columns == [*make_df(WRITE_SCHEMA).columns, "reason"]
    expected_reasons = [(1, "first"), (3, "first"), (5, "expired"), (6, "first")]
    assert_rows(output_df.select("write_id", "reason"), *expected_reasons)
    with pytest.raises(StreamingQueryException, match="NullViolationError"):
        harness.send((after_ttl, 7, after_ttl, "update", None, "a"))


def test_state_size_and_bytes_read_stay_bounded_across_batches(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(memory, "COMPACT_EVERY", 3)
    monkeypatch.setattr(memory, "BUCKET_ROWS", 2_000)
    initial_df = spark.range(20_000).selectExpr(
        "int(id) AS k", "sha2(string(id), 256) AS v"
    )
    store = KeyStateStore(folder, ["k"], make_df(KV_SCHEMA))
    files_read = set()
    original_rows = StoredTable.rows

    def rows_spy(table, partitions=None):
        df = original_rows(table, partitions)
        files_read.update(
            (uri, Path(urlparse(uri).path).stat().st_size) for uri in df.inputFiles()
        )
        return df

    def get_bytes_on_disk() -> int:
        return sum(file.stat().st_size for file in Path(folder).rglob("*.parquet"))

    store.remember(MicroBatch(initial_df, "job", 0), initial_df)
    store.remember(
        MicroBatch(make_df(KV_SCHEMA), "job", 1), make_df(KV_SCHEMA, (7, "1"))
    )
    baseline_bytes = get_bytes_on_disk()
    monkeypatch.setattr(StoredTable, "rows", rows_spy)

    for batch_id in range(2, 22):
        files_read.clear()
        batch_df = make_df(KV_SCHEMA, (7, str(batch_id)))
        assert_rows(store.recall(batch_df), (7, str(batch_id - 1)))
        store.remember(MicroBatch(batch_df, "job", batch_id), batch_df)
        assert sum(size for _, size in files_read) < baseline_bytes / 10
        assert get_bytes_on_disk() < 1.02 * baseline_bytes


def test_monitor_no_ops_counts_each_write_once(spark, folder, arrivals):
    initial_rows = [(0, "a"), (1, None)]

    def start_job(stream, state_dir):
        counts_path = f"{folder}/counts"
        return monitor_no_ops(
            stream,
            LOG_SPEC,
            make_df(KV_SCHEMA, *initial_rows),
            counts_path,
            state_dir,
            writer="v",
        )

    send_in_three_batches(
        StreamHarness(folder, WRITE_SCHEMA, start_job),
        arrivals,
        crash=(KeyStateStore, "remember"),
    )

    expected_counts = {}
    for (arrived_at, _, _, op, _, writer), outcome in zip(
        arrivals, reference_classify_writes(arrivals, initial_rows)
    ):
        if outcome == "first":
            outcome = "no_op" if op == "delete" else "changed"
        window_start = arrived_at.replace(hour=arrived_at.hour // 4 * 4)
        expected_counts.setdefault((window_start, writer), Counter())[outcome] += 1
    table = StoredTable.open(spark, f"{folder}/counts")
    assert table.version == 2
    assert_rows(
        table.rows().select("window_start", "v", "changes", "no_ops", "late"),
        *(
            (*group, n["changed"], n["no_op"], n["late"])
            for group, n in expected_counts.items()
        ),
    )


def test_late_writes_do_not_overwrite_newer_updates_or_deletes(spark, folder):
    initial_df = make_df(KV_SCHEMA, (1, "a"), (2, "b"), (3, "c"))
    path = f"{folder}/t"
    table = StoredTable.create(path, initial_df, TableSpec(["k"]), Layout.by_value("k"))
    harness = StreamHarness(
        folder,
        WRITE_SCHEMA,
        lambda stream, state_dir: apply_writes(stream, LOG_SPEC, path, state_dir),
    )

    harness.send((T2, 1, T2, "update", 1, "a"), (T2, 2, T2, "delete", 2, None))
    late_writes = [(T3, 3, T1, "update", 1, "late"), (T3, 4, T1, "insert", 2, "late")]
    harness.send(
        *late_writes, (T3, 5, T3, "update", 4, "d"), crash=(ManifestLog, "publish")
    )
    harness.replay_last_batch()

    latest = StoredTable.open(spark, path)
    assert latest.version == 2
    assert_rows(latest.rows(), (1, "a"), (3, "c"), (4, "d"))
    assert list_data_files(latest)["1"] == list_data_files(table)["1"]
    assert SparkSession.active() is spark


def test_history_matches_full_rebuild_after_each_batch(spark, folder, arrivals):
    path = f"{folder}/history"
    harness = StreamHarness(
        folder,
        WRITE_SCHEMA,
        lambda stream, state_dir: maintain_history(stream, LOG_SPEC, path, state_dir),
    )

    send_in_three_batches(harness, arrivals, crash=(ManifestLog, "publish"))

    for version, write_count in enumerate([100, 200, 300]):
        expected_df = versions(make_df(WRITE_SCHEMA, *arrivals[:write_count]), LOG_SPEC)
        assert_rows(
            StoredTable.open(spark, path, version=version).rows(),
            *expected_df.collect(),
        )


def test_maintain_history_prunes_earlier_log_partitions(spark, folder):
    path = f"{folder}/history"
    next_day = T0 + timedelta(days=1)
    harness = StreamHarness(
        folder,
        WRITE_SCHEMA,
        lambda stream, state_dir: maintain_history(stream, LOG_SPEC, path, state_dir),
    )
    harness.send((T1, 1, T1, "insert", 1, "a"))
    # Corrupt the first day's log file so that any read of that partition fails.
    (log_file,) = Path(harness.state, "log").rglob("*.parquet")
    log_file.write_bytes(b"not Parquet")

    harness.send((next_day, 2, next_day, "update", 1, "b"))

    history_df = StoredTable.open(spark, path).rows()
    assert_rows(history_df.select("v", "valid_to"), ("a", next_day), ("b", None))


def test_maintain_totals_retracts_superseded_facts(spark, folder):
    rollup = IncrementalRollup(["product"], "orders", {"units": "qty"})
    path = f"{folder}/totals"

    def start_job(stream, state_dir):
        options = {
            "fact_keys": ["order_id"],
            "order_by": ["entry"],
            "counts_if": "live",
        }
        return maintain_totals(stream, rollup, path, state_dir, **options)

    harness = StreamHarness(
        folder,
        "entry int, order_id int, product string, qty int, live boolean",
        start_job,
    )
    harness.send((1, 1, "a", 5, True), (2, 2, "a", None, True), (3, 3, "b", 1, True))
    harness.send((9, 4, "c", 2, True))
    corrections = [
        (4, 1, "d", 5, True),
        (5, 3, "b", 1, False),
        (6, 4, "outdated", 7, True),
    ]
    harness.send(
        *corrections, (7, 2, "a", None, True), crash=(KeyStateStore, "remember")
    )
    harness.replay_last_batch()

    table = StoredTable.open(spark, path)
    assert table.manifest.counts == {"insert": 1, "update": 1, "delete": 1, "skip": 0}
    assert_rows(
        table.rows().drop("units_terms"), ("a", 1, None), ("c", 1, 2), ("d", 1, 5)
    )


def test_publish_changes_emits_each_snapshot_change_exactly_once(spark, folder):
    path = StoredTable.create(
        f"{folder}/t", make_df(KV_SCHEMA, (1, "a"), (2, "b")), TableSpec(["k"])
    ).path

    def start_job(stream, state_dir):
        return publish_changes(
            SnapshotBatch(stream, ["k"]), ["v"], path, f"{folder}/feed", state_dir
        )

    harness = StreamHarness(folder, SNAPSHOT_SCHEMA, start_job)
    harness.send(
        (1, T1, 1, "a"),
        (2, T2, 1, "x"),
        (3, T2, 2, "b"),
        crash=(ManifestLog, "publish"),
    )
    harness.replay_last_batch()
    harness.send((4, T3, None, "no key"), (5, T0, 1, "outdated"))
    harness.send((6, T4, 2, "b"))

    changes_df = (
        OutputFolder(spark, f"{folder}/feed").read().select("delivered_at", "k", "op")
    )
    assert_rows(
        changes_df,
        (T1, 2, "delete"),
        (T2, 1, "update"),
        (T2, 2, "insert"),
        (T4, 1, "delete"),
    )
    assert_rows(
        OutputFolder(spark, f"{harness.state}/late").read().select("v"), ["outdated"]
    )


def test_sync_snapshots_mirrors_latest_snapshot(spark, folder):
    path = StoredTable.create(
        f"{folder}/t", make_df(KV_SCHEMA, (1, "a")), TableSpec(["k"])
    ).path

    def start_job(stream, state_dir):
        return sync_snapshots(
            SnapshotBatch(stream, ["k"]), path, state_dir, delete_missing=True
        )

    harness = StreamHarness(folder, SNAPSHOT_SCHEMA, start_job)
    harness.send((1, T1, 2, "b"))
    harness.send()

    assert_rows(StoredTable.open(spark, path).rows(), (2, "b"))


def test_watch_csv_folder_syncs_new_files_continuously(spark, folder):
    path = StoredTable.create(
        f"{folder}/t", make_df(KV_SCHEMA, (1, "a")), TableSpec(["k"])
    ).path
    input_dir = Path(folder, "inbox")
    quarantine_dir = f"{folder}/quarantine"
    input_dir.mkdir()
    options = {"interval": "100 milliseconds", "quarantine": quarantine_dir}

    query = watch_csv_folder(spark, str(input_dir), path, f"{folder}/state", **options)
    try:
        for name, text in [
            ("20240301T040000.csv", '2,"b\nb"\nbad\n'),
            ("20240301T080000.csv", ""),
        ]:
            (input_dir / "_incoming").write_text(text)
            (input_dir / "_incoming").rename(input_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()

    assert_rows(StoredTable.open(spark, path).rows(), (1, "a"), (2, "b\nb"))
    assert_rows(OutputFolder(spark, quarantine_dir).read().select("csv_text"), ["bad"])
