"""Cheap, deterministic estimates for sizing jobs without shuffling the full table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quietmerge.functions.names import any_null, column, columns
from quietmerge.functions.times import seconds_between
from quietmerge.operators.conform import conform_to_schema
from quietmerge.operators.explain import COUNT_COLUMNS, aggregate_report_rows
from quietmerge.operators.feeds import accepted_rows
from quietmerge.operators.keyed import KeyedTable
from quietmerge.operators.merge import merge
from quietmerge.operators.skew import SAMPLE_SEED, join_on_keys, key_hash

# A sketch keeps 2**14 hashes, for a standard error of 0.8%, and is exact below that many keys.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Expected sample count for a key at the hot-key threshold. The probability of sampling it fewer
# than half as many times is about one in a trillion.
EXPECTED_SAMPLE_HITS = 200
MIN_HOT_KEY_SHARE = 1e-5

_HASH_RANGE = 2**62


def estimate_change_rates(
    target: KeyedTable, feed: DataFrame, position_col: str, sample_size: int = 20_000
) -> DataFrame:
    """Estimate the ``share`` of each ``outcome`` in a full merge from ``sampled_ids`` keys.

    Both sides keep the keys with the lowest hashes, so they select the same sample without being
    joined first. A high change rate means an overwrite is cheaper than a change-detecting merge.
    """
    feed = conform_to_schema(
        feed.where(~any_null(target.keys)), target.schema, keep=[position_col]
    )
    sample_hash = F.pmod(key_hash(target.keys), F.lit(_HASH_RANGE))
    hashes = target.rows.select(sample_hash.alias("ticket")).union(
        feed.select(sample_hash)
    )
    population = hashes.agg(F.approx_count_distinct("ticket")).first()[0]
    # Oversample because the population size is approximate, then limit to sample_size below.
    is_sampled = sample_hash < min(
        _HASH_RANGE, 2 * sample_size * _HASH_RANGE // max(population, 1)
    )

    source_sample = accepted_rows(feed.where(is_sampled), target.keys, position_col)
    target_sample = target.with_rows(target.rows.where(is_sampled))
    outcomes = merge(
        target_sample, source_sample, delete_missing=True, validate=False
    ).outcomes("_qm_outcome")
    sample = outcomes.orderBy(sample_hash, *columns(target.keys)).limit(sample_size)

    def build_report_row(outcome: str) -> dict[str, Column]:
        share = F.count_if(F.col("_qm_outcome") == outcome) / F.greatest(
            F.count("*"), F.lit(1)
        )
        return {"outcome": F.lit(outcome), "share": share, "sampled_ids": F.count("*")}

    return aggregate_report_rows(
        sample, [build_report_row(outcome) for outcome in COUNT_COLUMNS]
    )


def estimate_daily_distinct_keys(
    writes: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Estimate daily (``day_keys``) and cumulative (``keys_so_far``) distinct key counts.

    ``log_rows`` is the exact row count per ``day``. The log is aggregated to one theta sketch per
    day, so the cumulative union only processes those sketches.
    """
    sketch = F.col("sketch")
    daily_sketches = writes.groupBy(column(time_col).cast("date").alias("day")).agg(
        F.count("*").alias("log_rows"),
        F.theta_sketch_agg(key_hash(keys), SKETCH_BITS).alias("sketch"),
    )
    # A self-union keeps exactly the lowest hashes, making the estimate independent of row order.
    normalized_sketch = F.theta_union(sketch, sketch, SKETCH_BITS)
    cumulative_sketch = F.theta_union_agg(sketch, SKETCH_BITS).over(
        Window.orderBy("day")
    )
    return daily_sketches.select(
        "day",
        "log_rows",
        F.theta_sketch_estimate(normalized_sketch).alias("day_keys"),
        F.theta_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], share: float = 0.001
) -> DataFrame:
    """Return the keys that account for at least ``share`` of all rows, with their ``row_count``.

    Sampling yields at most about ``2 / share`` candidate keys. These are broadcast and counted
    exactly, which avoids shuffling the remaining keys.
    """
    if not MIN_HOT_KEY_SHARE <= share <= 1:
        raise ValueError(f"share must lie between {MIN_HOT_KEY_SHARE} and 1")
    key_rows = rows.select(*columns(keys))
    threshold = max(share * key_rows.count(), 1)
    fraction = min(1.0, EXPECTED_SAMPLE_HITS / threshold)

    def find_frequent_keys(df: DataFrame, min_count: float) -> DataFrame:
        key_counts = df.groupBy(*columns(keys)).agg(F.count("*").alias("row_count"))
        return key_counts.where(F.col("row_count") >= round(min_count, 6))

    candidates = find_frequent_keys(
        key_rows.sample(fraction, SAMPLE_SEED), threshold * fraction / 2
    )
    candidate_keys = F.broadcast(candidates.drop("row_count"))
    return find_frequent_keys(
        join_on_keys(key_rows, candidate_keys, keys, "left_semi", null_safe=True),
        threshold,
    )


def estimate_lifetime_quantiles(
    history: DataFrame,
    group_by: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate lifetime percentiles, in seconds, for the closed versions in each group.

    Returns the number of closed versions as ``lifetimes`` and one column per percentile, such as
    ``p50``. Useful for choosing a refresh interval.
    """
    lifetime = seconds_between(F.col("valid_from"), F.col("valid_to"))
    quantiles = F.percentile_approx(
        lifetime, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        history.where(F.col("valid_to").isNotNull())
        .groupBy(*columns(group_by))
        .agg(F.count("*").alias("lifetimes"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{p}": F.col("quantiles")[index] for index, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )
