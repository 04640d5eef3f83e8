"""Recommend a partition layout that reduces write amplification for merges with change detection.

One changed row forces a rewrite of its whole partition, so a layout should co-locate rows that
change in the same batches and separate them from cold rows. The write log is split into training,
validation and holdout periods. Each candidate sorts the keys by features from the training period
and splits them into equal-sized partitions. The best layout is selected on the validation period,
and scores are reported on the holdout period, which is not used for training or selection.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietmerge.functions.names import column, columns
from quietmerge.functions.times import timestamp_ntz_literal
from quietmerge.operators.churn import compute_batch_activity, compute_rewrite_costs
from quietmerge.operators.numbering import add_row_numbers
from quietmerge.operators.skew import key_hash, lookup
from quietmerge.sources.scratch import materialize, create_literal_df
from quietmerge.spec import LogSpec

# Hash partitioning is the baseline because it ignores write patterns.
BASELINE = "hash"

# Sort columns for the other candidates, with the key as tiebreaker. The signature is a MinHash of
# the batches in which a key changed, so keys with similar batch sets tend to share a signature.
ORDERINGS = {
    "key_range": (),
    "churn": ("changed_batches", "group_changes", "written_batches"),
    "co_change": ("group_changes", "churn_tier", "signature"),
}
SIGNATURE_LENGTH = 3


@dataclass(frozen=True)
class LayoutAdvice:
    """The recommended partition layout and the scores of all candidates.

    Attributes:
        layout: The name of the recommended layout.
        placement: Each key with its proposed ``partition``.
        scores: Per ``layout``, the partition ``rewrites`` and ``rewritten_rows`` in the holdout
            batches, the ``saving`` over hash partitioning, and whether it is ``recommended``.
    """

    layout: str
    placement: DataFrame
    scores: DataFrame


def advise_layout(
    writes: DataFrame,
    spec: LogSpec,
    table: DataFrame,
    *,
    partitions: int,
    trial_from: datetime,
    held_out_from: datetime,
    batch_hours: int,
) -> LayoutAdvice:
    """Recommend how to distribute the keys of ``table`` across the given number of ``partitions``.

    Candidates are trained on batches before ``trial_from``, validated on batches from then until
    ``held_out_from``, and scored on the rest.
    """
    activity = materialize(compute_batch_activity(writes, spec, table, batch_hours))
    is_holdout = F.col("batch") >= timestamp_ntz_literal(held_out_from)
    is_training = F.col("batch") < timestamp_ntz_literal(trial_from)
    assignments = materialize(
        _build_key_profiles(activity.where(is_training), table, spec)
    )
    key_count = max(assignments.count(), 1)
    assignments = assignments.withColumn(
        BASELINE, F.pmod(key_hash(spec.keys), F.lit(partitions))
    )
    for name, sort_cols in ORDERINGS.items():
        assignments = add_row_numbers(assignments, [*sort_cols, *spec.keys], name)
        assignments = assignments.withColumn(
            name, F.expr(f"({name} - 1) * {partitions} DIV {key_count}")
        )

    layouts = {name: F.col(name) for name in (BASELINE, *ORDERINGS)}
    validation_costs = compute_rewrite_costs(
        activity.where(~is_training & ~is_holdout), assignments, spec.keys, layouts
    )
    holdout_costs = compute_rewrite_costs(
        activity.where(is_holdout), assignments, spec.keys, layouts
    ).collect()
    best_layout = min(
        validation_costs.collect(), key=lambda cost: cost.gated_rows
    ).layout
    baseline_rows = next(
        cost.gated_rows for cost in holdout_costs if cost.layout == BASELINE
    )
    scores = [
        (
            cost.layout,
            cost.gated_rewrites,
            cost.gated_rows,
            1 - cost.gated_rows / baseline_rows if baseline_rows else 0.0,
            cost.layout == best_layout,
        )
        for cost in holdout_costs
    ]
    schema = "layout string, rewrites long, rewritten_rows long, saving double, recommended boolean"
    return LayoutAdvice(
        layout=best_layout,
        placement=assignments.select(
            *columns(spec.keys), F.col(best_layout).cast("int").alias("partition")
        ),
        scores=create_literal_df(table.sparkSession, scores, schema),
    )


def _build_key_profiles(
    activity: DataFrame, table: DataFrame, spec: LogSpec
) -> DataFrame:
    """Compute training features for each key in ``table`` and its group (the first key column)."""
    is_changed = F.col("changed")
    group_col = spec.keys[0]
    hashes = [F.xxhash64("batch", F.lit(seed)) for seed in range(SIGNATURE_LENGTH)]
    key_stats = activity.groupBy(*columns(spec.keys)).agg(
        F.count("*").alias("written_batches"),
        F.count_if(is_changed).alias("changed_batches"),
        F.array(
            *(F.min(F.when(is_changed, batch_hash)) for batch_hash in hashes)
        ).alias("signature"),
    )
    key_profiles = materialize(
        table.select(*columns(spec.keys))
        .join(key_stats, list(spec.keys), "left")
        .fillna(0, ["written_batches", "changed_batches"])
        .withColumn("churn_tier", F.ceil(F.log2(F.col("changed_batches") + 1)))
    )
    group_stats = key_profiles.groupBy(column(group_col)).agg(
        (F.max("changed_batches") > 0).alias("group_changes")
    )
    return lookup(key_profiles, group_stats, [group_col], "inner")
