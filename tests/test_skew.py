"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from quietmerge.functions.compare import ChangeDetector
from quietmerge.operators.skew import MIN_CHUNK_ROWS_SETTING, hot_key_filter, lookup
from quietmerge.operators.snapshots import SnapshotBatch
from quietmerge.operators.timeline import (
    Timeline,
    lead_value,
    last_before,
    max_before,
    lag_value,
    sum_before,
)
from quietmerge.queries.stock_statements import stock_latest_per_key
from quietmerge.queries.tables import SCHEMAS
from quietmerge.session import default_setting
from tests.support import T0, T1, T2, T3, assert_rows, make_df, get_physical_plan


def apply_all_window_functions(timeline: Timeline) -> Timeline:
    value = F.col("v")
    return timeline.look(
        previous=lag_value(value),
        next=lead_value(value),
        last=last_before(value),
        peak=max_before(value),
        total=sum_before(value),
    )


def brute_force(rows: list[tuple]) -> list[tuple]:
    result = []
    for _, group in groupby(
        sorted(rows, key=lambda r: (str(r[0]), r[1])), key=lambda r: r[0]
    ):
        group = list(group)
        padded = [None, *(row[2] for row in group), None]
        for index, row in enumerate(group):
            preceding = [value for value in padded[: index + 1] if value is not None]
            last_value, max_value = (
                (preceding[-1], max(preceding)) if preceding else (None, None)
            )
            result.append(
                (
                    *row,
                    padded[index],
                    padded[index + 2],
                    last_value,
                    max_value,
                    sum(preceding),
                )
            )
    return result


def largest_task_share(spark, rows) -> float:
    with default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        partition_sizes = [
            row["count"]
            for row in rows.groupBy(F.spark_partition_id()).count().collect()
        ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed_rows() -> list[tuple]:
    """Generate rows with two hot keys (one null) and long runs of null values."""
    rng = random.Random(1)
    keys = ["hot", "hot", None, *"abcdefg"]
    return [
        (
            rng.choice(keys),
            step,
            None if 300 < step < 700 else rng.choice([None, *range(50)]),
        )
        for step in range(1200)
    ]


@pytest.mark.parametrize("split", [False, True])
def test_window_functions_match_brute_force(request, skewed_rows, split):
    if split:
        request.getfixturevalue("split_hot_keys")
    timeline = Timeline.of(
        make_df("k string, step int, v long", *skewed_rows), ["k"], ["step"]
    )

    result_df = apply_all_window_functions(timeline).rows

    assert ("Broadcast" in get_physical_plan(result_df)) is split
    assert_rows(result_df, *brute_force(skewed_rows))


def test_chained_windows_span_chunks_emptied_by_filter(split_hot_keys, skewed_rows):
    timeline = Timeline.of(
        make_df("k string, step int, v long", *skewed_rows), ["k"], ["step"]
    )

    result_df = apply_all_window_functions(
        apply_all_window_functions(timeline).where(F.col("previous").isNotNull())
    ).rows

    filtered_rows = [row[:3] for row in brute_force(skewed_rows) if row[3] is not None]
    assert_rows(result_df, *brute_force(filtered_rows))


def test_chained_windows_do_not_rescan_source(
    spark, folder, split_hot_keys, skewed_rows
):
    make_df("k string, step int, v long", *skewed_rows).write.json(f"{folder}/log")
    first_pass = apply_all_window_functions(
        Timeline.of(spark.read.json(f"{folder}/log"), ["k"], ["step"])
    )

    third_pass = apply_all_window_functions(apply_all_window_functions(first_pass))

    assert "Broadcast" in get_physical_plan(third_pass.rows)
    assert (
        get_physical_plan(first_pass.rows).count("Scan json")
        == get_physical_plan(third_pass.rows).count("Scan json")
        == 1
    )


def test_hot_key_is_split_across_tasks(spark):
    df = spark.range(400_000).selectExpr(
        "if(id % 10 = 0, id, -1) AS k", "id AS step", "id AS v"
    )

    result_df = apply_all_window_functions(Timeline.of(df, ["k"], ["step"])).rows

    assert (
        largest_task_share(spark, result_df.where("previous IS NULL OR previous < v"))
        < 0.4
    )
    assert result_df.where("previous IS NULL").count() == 40_001


def test_window_functions_scale_to_thousands_of_chunks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2500")
    session.conf.set(MIN_CHUNK_ROWS_SETTING, "1")
    df = session.range(200_000).selectExpr("0 AS k", "id AS step", "id AS v")

    result_df = apply_all_window_functions(Timeline.of(df, ["k"], ["step"])).rows

    assert (
        result_df.where("previous = v - 1 AND 2 * total = v * (v - 1)").count()
        == 199_999
    )


def test_large_duplicate_group_is_deduplicated_before_sort(spark):
    df = spark.range(200_000).selectExpr("0 AS k", "if(id % 2 = 0, id, 7) AS step")

    timeline = Timeline.of(df, ["k"], ["step"], has_copies=True)

    assert timeline.rows.count() == 100_001


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(split_hot_keys, how):
    keys = [1] * 200 + [2] * 200 + [None] * 200 + list(range(3, 40))
    df = make_df("k int, n int", *((key, n) for n, key in enumerate(keys)))
    lookup_df = make_df(
        "k long, name string", (1, "hot"), (5, "cold"), (None, "null"), (2**40, "far")
    )

    assert hot_key_filter(df, ["k"]) is not None
    assert_rows(
        lookup(df, lookup_df, ["k"], how), *df.join(lookup_df, "k", how).collect()
    )


def test_null_safe_lookup_matches_hot_null_key(split_hot_keys):
    df = make_df("k int", *[[None]] * 100, [1])
    lookup_df = make_df("k int, name string", (None, "null"))

    assert_rows(
        lookup(df, lookup_df, ["k"], null_safe=True), *[(None, "null")] * 100, (1, None)
    )


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert hot_key_filter(spark.range(200_000), ["id"]) is None


def run_latest_per_key_query(spark, folder: str, *writes: tuple):
    """Run ``stock_latest_per_key`` on ``(write_id, written_at, product_id, on_hand)`` tuples."""
    rows = (
        (write_id, written_at, T1, None, "update", 1, key, value, None, None)
        for write_id, written_at, key, value in writes
    )
    make_df(SCHEMAS["stock_writes"], *rows).write.parquet(
        f"{folder}/stock_writes.parquet"
    )
    return stock_latest_per_key(spark, folder)


def test_counting_writes_needs_no_extra_shuffle_by_write_id(spark, folder):
    latest_df = run_latest_per_key_query(spark, folder)

    exchanges = re.findall(r"Exchange (\w+)\((.*)\)", get_physical_plan(latest_df))
    assert [partitioning for partitioning, keys in exchanges if "write_id" in keys] == [
        "rangepartitioning"
    ]
    assert_rows(latest_df)


def test_latest_per_key_handles_hot_keys_ties_and_nulls(spark, folder):
    hot_key_rows = [(n, T1 if n == 5 else T0, 1, n) for n in range(1_000)]
    tied_rows = [(2_000, T0, 2, 7), (2_001, T0, 2, None)]
    null_key_rows = [(3_000, None, None, 1), (3_001, T0, None, 2), (None, T0, None, 3)]
    with default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        latest_df = run_latest_per_key_query(
            spark,
            folder,
            *hot_key_rows,
            *tied_rows,
            *null_key_rows,
            *hot_key_rows,
            *tied_rows,
        )

        result_df = latest_df.select("product_id", "write_id", "on_hand", "writes")
        assert_rows(
            result_df, (1, 5, 5, 1_000), (2, 2_001, None, 2), (None, 3_001, 2, 2)
        )


def test_large_duplicate_group_is_deduplicated_before_range_partitioning(
    spark, folder, split_hot_keys
):
    latest_df = run_latest_per_key_query(
        spark, folder, *[(1, T1, 1, None)] * 500, (2, T0, 1, 5)
    )

    assert (
        "HashAggregate"
        in get_physical_plan(latest_df).partition("rangepartitioning")[2]
    )
    assert_rows(latest_df.select("write_id", "on_hand", "writes"), (1, None, 2))


def build_delivery_history(*records: tuple):
    """Build a history from ``(delivered_at, k, v)`` tuples, assigning line numbers in order."""
    schema = "line_no int, delivered_at timestamp_ntz, k int, v string"
    df = make_df(
        schema, *((line_no, *record) for line_no, record in enumerate(records))
    )
    history_df = SnapshotBatch(df, ["k"]).history(ChangeDetector.over(df.schema, ["v"]))
    return history_df.select("k", "v", "valid_from", "valid_to")


def test_history_shuffles_deliveries_once():
    plan = get_physical_plan(build_delivery_history((T0, 1, "a"), (T1, 1, "b")))

    post_shuffle_plan, _ = plan.split("Exchange hashpartitioning")
    assert post_shuffle_plan.count("Sort [") == 2 and "Join" not in post_shuffle_plan


def test_history_preaggregates_hot_key_before_shuffle(split_hot_keys):
    history_df = build_delivery_history(
        *((delivered_at, 1, str(n)) for delivered_at in (T0, T1) for n in range(200))
    )

    assert (
        "partial_max_by"
        in get_physical_plan(history_df).rpartition("Exchange hashpartitioning")[2]
    )
    assert_rows(history_df, (1, "199", T0, None))


@pytest.mark.parametrize("repeats", [1, 200])
def test_history_handles_duplicates_nulls_and_gaps(split_hot_keys, repeats):
    first_snapshot = [
        *[(T0, 1, "replaced")] * repeats,
        (T0, 1, None),
        (T0, 2, "a"),
        (T0, None, "keyless"),
    ]
    last_snapshot = [(T3, 1, ""), *[(T3, 2, "a")] * repeats]

    history_df = build_delivery_history(
        *first_snapshot, (T1, None, "keyless"), (T2, 1, None), *last_snapshot
    )

    assert_rows(
        history_df,
        (1, None, T0, T3),
        (1, "", T3, None),
        (2, "a", T0, T2),
        (2, "a", T3, None),
    )
    assert_rows(build_delivery_history())
