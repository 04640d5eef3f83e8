"""Incrementally maintain counts and sums over a fact stream with corrections and cancellations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quietmerge.functions.names import columns, to_column, pack_struct
from quietmerge.operators.rollup import IncrementalRollup
from quietmerge.sources.layout import Layout
from quietmerge.sources.scratch import materialize, create_literal_df
from quietmerge.sources.table import StoredTable
from quietmerge.streaming.batches import MicroBatch, start_foreach_batch
from quietmerge.streaming.memory import KeyStateStore


def maintain_totals(
    entries: DataFrame,
    rollup: IncrementalRollup,
    totals_path: str,
    state_path: str,
    *,
    fact_keys: Sequence[str],
    order_by: Sequence[str],
    counts_if: str | Column = "true",
    layout: Layout | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge only the changed groups into the totals table after each batch.

    A superseded entry is retracted from its old group before its replacement is added, so entries
    may arrive arbitrarily late and no group is ever recomputed from scratch.

    Args:
        entries: Streaming DataFrame of entries. Several entries may describe the same fact.
        rollup: Counts and sums to maintain.
        totals_path: Path of the totals table, created on first use.
        state_path: State directory dedicated to this job.
        fact_keys: Columns that identify a fact.
        order_by: Columns that order a fact's entries. The greatest entry is the current one.
        counts_if: Condition the current entry must meet to be counted, such as not being cancelled.
        layout: Partition layout of the totals table.
        interval: Trigger interval, if the job should run continuously.
    """
    empty_df = create_literal_df(entries.sparkSession, [], entries.schema)
    state_store = KeyStateStore(f"{state_path}/memory", fact_keys, empty_df)

    def process_batch(batch: MicroBatch) -> None:
        if state_store.holds(batch):
            return
        state_df = state_store.recall(batch.rows)
        changes_df = materialize(
            _find_changed_entries(batch.rows, state_df, fact_keys, order_by)
        )
        new_df = changes_df.select("new.*")
        old_df = changes_df.where(F.col("old").isNotNull()).select("old.*")
        is_counted = to_column(counts_if)
        delta_df = rollup.difference(
            added=new_df.where(is_counted), removed=old_df.where(is_counted)
        )
        apply_batch_delta(batch, totals_path, rollup, delta_df, layout)
        state_store.remember(batch, new_df)

    return start_foreach_batch(entries, state_path, process_batch, interval)


def apply_batch_delta(
    batch: MicroBatch,
    path: str,
    rollup: IncrementalRollup,
    delta_df: DataFrame,
    layout: Layout | None,
) -> None:
    """Add a batch's delta to the totals table, unless the batch has already been applied."""
    if not StoredTable.exists(batch.spark, path):
        options = {"progress": batch.progress, "validate": False}
        StoredTable.create(path, delta_df, rollup.spec, layout, **options)
        return
    table = StoredTable.open(batch.spark, path)
    if not batch.is_in(table):
        delta_df = materialize(delta_df)
        affected_df = table.matching(delta_df.select(*columns(rollup.keys)))
        table.write(rollup.add(affected_df, delta_df), batch.progress)


def _find_changed_entries(
    batch_df: DataFrame,
    state_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the ``old`` and ``new`` entry of each fact that has a newer entry in the batch."""
    entry = pack_struct(batch_df.columns)
    sort_key = pack_struct(order_by)
    is_from_state = F.col("_qm_known")
    combined_df = batch_df.withColumn("_qm_known", F.lit(False)).unionByName(
        state_df.withColumn("_qm_known", F.lit(True))
    )
    return (
        combined_df.groupBy(*columns(keys))
        .agg(
            F.max_by(entry, F.when(is_from_state, sort_key)).alias("old"),
            F.max_by(entry, sort_key).alias("new"),
            F.max_by(is_from_state, F.struct(sort_key, is_from_state)).alias(
                "_qm_known"
            ),
        )
        .where(~is_from_state)
        .select("old", "new")
    )
