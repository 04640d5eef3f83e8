"""Tests that compare estimates with exact counts and evaluate models on held-out writes."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quietmerge import KeyedTable, LogSpec, TableSpec
from quietmerge.operators.estimates import (
    estimate_change_rates,
    find_hot_keys,
    estimate_lifetime_quantiles,
    estimate_daily_distinct_keys,
)
from quietmerge.operators.forecast import forecast_changes, forecast_error
from quietmerge.operators.layout_advice import advise_layout
from quietmerge.queries.stock_churn import (
    churn_layout_scores,
    stock_change_forecast_error,
)
from tests.support import T0, assert_rows, make_df, table

LOG_SPEC = LogSpec(keys=["site", "k"], values=["v"])
ROW_SCHEMA = "site int, k int, v int"
WRITE_SCHEMA = f"write_id long, written_at timestamp_ntz, op string, {ROW_SCHEMA}"
CUTOFF = datetime(2024, 3, 22)
PERIODS = {
    "trial_from": datetime(2024, 3, 15),
    "held_out_from": CUTOFF,
    "batch_hours": 4,
}


def test_estimates_change_rates_from_sample(spark):
    target = KeyedTable(
        spark.range(90_000).selectExpr("id", "0 AS v"), TableSpec(["id"])
    )
    source_df = spark.range(10_000, 160_000).selectExpr(
        "id AS line_no",
        "CASE WHEN id < 100000 THEN id WHEN id % 2 = 0 THEN 10001 END AS id",
        "if(id % 4 = 0, NULL, 0) AS v",
    )

    estimate = estimate_change_rates(target, source_df, "line_no").collect()

    expected = {"insert": 0.1, "update": 0.2, "delete": 0.1, "skip": 0.6}
    assert {row.outcome: row.share for row in estimate} == pytest.approx(
        expected, abs=0.015
    )
    assert {row.sampled_ids for row in estimate} == {20_000}
    assert (
        estimate_change_rates(target, source_df.repartition(5), "line_no").collect()
        == estimate
    )


def test_change_rates_are_zero_without_valid_keys():
    estimate_df = estimate_change_rates(
        table("id int"), make_df("line_no int, id int", (1, None)), "line_no"
    )

    assert_rows(estimate_df.drop("outcome"), *[(0.0, 0)] * 4)


def test_distinct_key_estimates_are_accurate_and_ignore_duplicates(spark):
    writes_df = spark.range(300_000).selectExpr(
        "id % 100000 + id DIV 100000 * 30000 AS k",
        "timestamp_ntz '2024-03-01 23:59:59' + make_dt_interval(int(id DIV 100000)) AS at",
    )

    daily_counts = (
        estimate_daily_distinct_keys(writes_df, ["k"], "at").orderBy("day").collect()
    )

    assert [row[:2] for row in daily_counts] == [
        (date(2024, 3, day), 100_000) for day in (1, 2, 3)
    ]
    assert [row.day_keys for row in daily_counts] == pytest.approx(
        [100_000] * 3, rel=0.03
    )
    assert [row.keys_so_far for row in daily_counts] == pytest.approx(
        [100_000, 130_000, 160_000], rel=0.03
    )
    with_duplicates_df = estimate_daily_distinct_keys(
        writes_df.union(writes_df).repartition(7), ["k"], "at"
    )
    assert_rows(
        with_duplicates_df.select("day_keys", "keys_so_far"),
        *(row[2:] for row in daily_counts),
    )


def test_finds_hot_keys_with_exact_counts(spark):
    key_expr = "if(id < 300000, NULL, if(id < 301000, 1, if(id < 301999, 2, id)))"
    df = spark.range(1_000_000).selectExpr(f"{key_expr} AS k")

    assert_rows(find_hot_keys(df, ["k"], share=0.001), (None, 300_000), (1, 1000))


def test_lifetime_quantiles_are_within_rank_error_bounds():
    rng = random.Random(2)
    seconds = sorted(int(rng.paretovariate(0.7)) % 10**7 - 1 for _ in range(30_000))
    closed_versions = [
        (1, T0, T0 + timedelta(seconds=n, microseconds=999_999)) for n in seconds
    ]
    schema = "site int, valid_from timestamp_ntz, valid_to timestamp_ntz"

    (row,) = estimate_lifetime_quantiles(
        make_df(schema, *closed_versions, (2, T0, None)), ["site"]
    ).collect()

    assert row.lifetimes == len(seconds)
    for percentile in (50, 90, 99):
        value = row[f"p{percentile}"]
        rank = len(seconds) * percentile / 100
        assert (
            bisect_left(seconds, value) - 30
            <= rank
            <= bisect_right(seconds, value) + 30
        )


def make_write_log(changes: list[tuple[datetime, int]]) -> list[tuple]:
    """Build a write log with an update followed by a no-op write for each (time, key) pair."""
    return [
        (2 * n + offset, time, "update", key % 3, key, n + 1)
        for n, (time, key) in enumerate(changes)
        for offset in (0, 1)
    ]


def test_forecast_beats_constant_baseline_without_data_leakage():
    rng = random.Random(4)
    days = [T0 + timedelta(days=day) for day in range(28)]
    change_probs = {key: rng.choice([0, 0.01, 0.1, 0.5]) for key in range(600)}
    log = make_write_log(
        [
            (day, key)
            for day in days
            for key in change_probs
            if rng.random() < change_probs[key]
        ]
    )
    target_df = make_df(ROW_SCHEMA, *((key % 3, key, None) for key in change_probs))
    writes_df = make_df(WRITE_SCHEMA, *log, (-1, T0, "delete", 0, 9999, None))

    forecast_df = forecast_changes(
        writes_df, LOG_SPEC, target_df, CUTOFF, group_by=["site"]
    )

    score = forecast_error(forecast_df).first()
    assert score["keys"] == 600 and score.error < 0.6 * score.constant_error
    assert forecast_df.where(~F.col("probability").between(0, 1)).isEmpty()
    train_df = make_df(WRITE_SCHEMA, *(write for write in log if write[1] < CUTOFF))
    train_only_forecast_df = forecast_changes(
        train_df, LOG_SPEC, target_df, CUTOFF, group_by=["site"]
    )
    assert_rows(
        train_only_forecast_df.drop("changed"), *forecast_df.drop("changed").collect()
    )


def test_layout_advice_colocates_rows_that_change_together():
    rng = random.Random(6)
    batch_times = [T0 + timedelta(hours=4 * n) for n in range(168)]
    groups = {key: n % 8 for n, key in enumerate(rng.sample(range(160), 160))}
    changes = [
        (time, key)
        for n, time in enumerate(batch_times)
        for key in groups
        if groups[key] == n % 7
    ]
    target_df = make_df(ROW_SCHEMA, *((key % 3, key, None) for key in groups))
    writes_df = make_df(WRITE_SCHEMA, *make_write_log(changes))

    advice = advise_layout(writes_df, LOG_SPEC, target_df, partitions=8, **PERIODS)

    assert advice.layout == "co_change"
    assert (
        len({(groups[row.k], row.partition) for row in advice.placement.collect()}) == 8
    )
    assert advice.scores.where("recommended").first().saving > 0.8


def test_layout_selection_ignores_holdout_period():
    days = [T0 + timedelta(days=day) for day in range(28)]
    changes = [
        (day, key) for day in days for key in ([0, 3, 6, 9] if day < CUTOFF else [1, 4])
    ]
    changes += [(day, key) for day in days[:21] for key in (2, 4)]
    target_df = make_df(ROW_SCHEMA, *((key % 3, key, None) for key in range(12)))

    advice = advise_layout(
        make_df(WRITE_SCHEMA, *make_write_log(changes)),
        LOG_SPEC,
        target_df,
        partitions=2,
        **PERIODS,
    )

    scores = {row.layout: row.rewritten_rows for row in advice.scores.collect()}
    assert advice.layout == "churn" and scores["churn"] == 2 * scores["key_range"]


def test_models_beat_baselines_on_retail_write_log(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")

    score = stock_change_forecast_error(spark, tables_dir).first()
    recommended = churn_layout_scores(spark, tables_dir).where("recommended").first()

    assert score.error < 0.85 * score.constant_error
    assert recommended.saving > 0.05
