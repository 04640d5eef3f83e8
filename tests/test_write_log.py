"""Tests for write log replay and SCD Type 2 history, using a pure-Python replay as a reference."""

import random
from datetime import timedelta

import pytest

from quietmerge import LogSpec, StoredTable, TableSpec
from quietmerge.functions.compare import IGNORE_CASE
from quietmerge.operators.history import as_of, versions
from quietmerge.operators.write_log import join_as_of, replay
from quietmerge.plans.write_log import (
    extend_history,
    read_as_of,
    replay_log,
    store_history,
)
from quietmerge.sources.outputs import OutputFolder
from tests.support import T0, T1, T2, T3, T4, assert_rows, list_data_files, make_df

LOG_SPEC = LogSpec(keys=["k"], values=["v"])
WRITE_SCHEMA = "write_id long, written_at timestamp_ntz, op string, k int, v string"
INITIAL_STATE = {0: "a", 1: None, 99: "idle"}


def make_random_writes(count: int = 400) -> list[tuple]:
    rng = random.Random(3)
    ops = ["update"] * 4 + ["insert", "insert", "delete", "truncate"]
    return [
        (
            write_id,
            T0 + timedelta(hours=8 * rng.randrange(30)),
            rng.choice(ops),
            rng.choice([0, rng.randrange(8)]),
            rng.choice([None, "a", "a", "b"]),
        )
        for write_id in range(count)
    ]


def reference_replay(writes: list[tuple]) -> tuple[dict, list[tuple]]:
    state, classified_writes = dict(INITIAL_STATE), []
    for write in sorted(writes, key=lambda write: (write[1], write[0])):
        _, _, op, key, value = write
        if op not in ("insert", "update", "delete") or (
            op == "insert" and key in state
        ):
            outcome = "rejected"
        elif op != "insert" and key not in state:
            outcome = "missed"
        elif op == "update" and state[key] == value:
            outcome = "skipped"
        else:
            outcome = "applied"
            state[key] = value
            if op == "delete":
                del state[key]
        classified_writes.append((*write, outcome))
    return state, classified_writes


def test_replay_matches_reference(split_hot_keys):
    writes = make_random_writes()
    initial_df = make_df("k int, v string", *INITIAL_STATE.items())

    replayed_df = replay(
        make_df(WRITE_SCHEMA, *writes, *writes[:50]), LOG_SPEC, initial_df
    )

    assert_rows(replayed_df, *reference_replay(writes)[1])


def test_replay_log_writes_final_state_and_quarantines_rejected_writes(folder):
    writes = make_random_writes()
    StoredTable.create(
        f"{folder}/t",
        make_df("k int, v string", *INITIAL_STATE.items()),
        TableSpec(["k"]),
    )

    result, _ = replay_log(
        f"{folder}/t", make_df(WRITE_SCHEMA, *writes), LOG_SPEC, f"{folder}/rejected"
    )

    expected_state, classified_writes = reference_replay(writes)
    assert_rows(result.table.rows(), *expected_state.items())
    quarantined_df = OutputFolder(result.table.spark, f"{folder}/rejected").read()
    assert_rows(
        quarantined_df,
        *(write for write in classified_writes if write[-1] == "rejected"),
    )


def test_versions_open_on_value_change_and_close_on_delete():
    writes_df = make_df(
        WRITE_SCHEMA,
        (1, T0, "delete", 1, None),
        (2, T0, "update", 1, None),
        (3, T1, "update", 1, None),
        (4, T2, "update", 1, "a"),
        (5, T2, "delete", 1, "ignored"),
        (6, T3, "insert", 1, "a"),
        (6, T3, "insert", 1, "a"),
    )

    history_df = versions(writes_df, LOG_SPEC, numbered=True)

    assert_rows(
        history_df,
        (1, 1, 2, None, T0, T2, False),
        (1, 2, 4, "a", T2, T2, False),
        (1, 3, 6, "a", T3, None, True),
    )
    assert [as_of(history_df, ts).count() for ts in (T0, T2, T3)] == [1, 0, 1]


def test_case_only_change_creates_no_version_with_ignore_case():
    writes_df = make_df(
        WRITE_SCHEMA, (1, T0, "insert", 1, "a"), (2, T1, "update", 1, "A")
    )

    assert (
        versions(
            writes_df, LogSpec(["k"], ["v"], collations={"v": IGNORE_CASE})
        ).count()
        == 1
    )


def test_join_as_of_uses_latest_write_at_or_before_fact_timestamp():
    writes_df = make_df(
        WRITE_SCHEMA,
        (1, T1, "update", 1, "b"),
        (2, T1, "update", 1, "c"),
        (3, T3, "delete", 1, None),
    )
    timestamps = [T0, T1, T2, T3, None]
    facts_df = make_df(
        "id int, at timestamp_ntz, k int",
        *((n, ts, 1) for n, ts in enumerate(timestamps)),
    )

    joined_df = join_as_of(
        facts_df, "at", "id", writes_df, LOG_SPEC, make_df("k int, v string", (1, "a"))
    )

    assert_rows(
        joined_df.select("id", "state.v"),
        (0, "a"),
        (1, "c"),
        (2, "c"),
        (3, None),
        (4, None),
    )


@pytest.mark.parametrize("late", [slice(0, 1), slice(0, None, 3)])
def test_extend_history_with_late_writes_matches_full_rebuild(
    folder, split_hot_keys, late
):
    writes = make_random_writes()
    full_log_df = make_df(WRITE_SCHEMA, *writes)
    late_df = make_df(WRITE_SCHEMA, *writes[late])
    table = store_history(
        folder, make_df(WRITE_SCHEMA, *set(writes).difference(writes[late])), LOG_SPEC
    )

    result = extend_history(table, full_log_df, late_df, LOG_SPEC)

    assert_rows(result.table.rows(), *versions(full_log_df, LOG_SPEC).collect())
    assert (
        extend_history(result.table, full_log_df, late_df, LOG_SPEC).table
        == result.table
    )


def test_old_history_partitions_are_not_read_or_rewritten(folder):
    days = [T4 + timedelta(days=day) for day in range(5)]
    writes = [(n, ts, "update", 1, str(n)) for n, ts in enumerate(days)]
    table = store_history(folder, make_df(WRITE_SCHEMA, *writes[:-1]), LOG_SPEC)

    extended = extend_history(
        table,
        make_df(WRITE_SCHEMA, *writes),
        make_df(WRITE_SCHEMA, writes[-1]),
        LOG_SPEC,
    ).table

    closed_partitions = {
        name: files for name, files in list_data_files(table).items() if name != "null"
    }
    assert (
        len(closed_partitions) == 3
        and closed_partitions.items() <= list_data_files(extended).items()
    )
    latest_df = read_as_of(extended, days[-1])
    assert len(latest_df.inputFiles()) == 2
    assert_rows(latest_df.select("v"), ["4"])
