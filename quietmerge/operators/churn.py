"""Write log reports: no-op writes per writer, conflicting writers, and savings from skipping no-ops.

``initial`` is the table before the first write, as in ``write_log``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quietmerge.functions.names import alias_columns, column, columns, pack_struct
from quietmerge.functions.times import window_start
from quietmerge.operators.explain import aggregate_report_rows
from quietmerge.operators.timeline import lag_value
from quietmerge.operators.write_log import build_state_gate, trace_states
from quietmerge.sources.scratch import collect_bounded, materialize
from quietmerge.spec import LogSpec

# Maximum number of days in a daily report (over a century).
MAX_DAYS = 40_000


def count_no_ops_by_writer(
    writes: DataFrame, spec: LogSpec, writer_col: str, initial: DataFrame | None = None
) -> DataFrame:
    """Return ``writes``, ``no_ops``, ``no_op_share`` and distinct ``no_op_keys`` per writer."""
    per_key = (
        trace_states(writes, spec, initial, [writer_col])
        .rows.groupBy(*columns([writer_col, *spec.keys]))
        .agg(
            F.count("*").alias("writes"),
            F.count_if(~F.col("is_change")).alias("no_ops"),
        )
    )
    return per_key.groupBy(column(writer_col)).agg(
        F.sum("writes").alias("writes"),
        F.sum("no_ops").alias("no_ops"),
        (F.sum("no_ops") / F.sum("writes")).alias("no_op_share"),
        F.count_if(F.col("no_ops") > 0).alias("no_op_keys"),
    )


def detect_flip_flops(
    writes: DataFrame,
    spec: LogSpec,
    writer_col: str,
    within: timedelta,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Find writers that revert each other's changes, which change detection cannot filter out.

    A revert restores the state from just before the key's previous change, at most ``within`` after
    that change. Returns one row per ``undone_writer`` and ``reverting_writer``, with ``reverts``
    and ``key_count``.
    """
    previous = F.col("previous")
    restores_state = ~build_state_gate(writes, spec).state_differs(
        "previous.before", "after"
    )
    is_within_interval = column(spec.time) - previous[spec.time] <= F.lit(within)
    per_key = (
        trace_states(writes, spec, initial, [writer_col])
        .where(F.col("is_change"))
        .look(previous=lag_value(pack_struct(["before", writer_col, spec.time])))
        .rows.where(is_within_interval & restores_state)
        .groupBy(
            previous[writer_col].alias("undone_writer"),
            column(writer_col).alias("reverting_writer"),
            *columns(spec.keys),
        )
        .count()
    )
    return per_key.groupBy("undone_writer", "reverting_writer").agg(
        F.sum("count").alias("reverts"), F.count("*").alias("key_count")
    )


def compute_daily_closing_totals(
    writes: DataFrame,
    spec: LogSpec,
    initial: DataFrame,
    group_by: Sequence[str],
    measures: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute end-of-day totals per group for every ``day`` on which the log has a write.

    Totals are running sums of per-write deltas, which avoids rebuilding daily table snapshots.

    Args:
        writes: The write log.
        spec: The column specification of the log.
        initial: The table before the first write.
        group_by: A subset of the key columns.
        measures: Maps each measure name to a function that returns a row state's contribution to
            the total: an integer, a boolean or null.
    """

    def evaluate_measures(state: Column) -> dict[str, Column]:
        return {
            name: F.zeroifnull(fn(state).cast("long")) for name, fn in measures.items()
        }

    def sum_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols, "day").agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    group_cols = columns(group_by)
    after = evaluate_measures(F.col("after"))
    before = evaluate_measures(F.col("before"))
    deltas = trace_states(writes, spec, initial).rows.select(
        *group_cols,
        column(spec.time).cast("date").alias("day"),
        *alias_columns({name: after[name] - before[name] for name in measures}),
    )
    initial_values = initial.select(
        *group_cols, *alias_columns(evaluate_measures(pack_struct(spec.values)))
    )
    daily_deltas = materialize(
        sum_by_day(deltas.unionByName(initial_values, allowMissingColumns=True))
    )

    days = collect_bounded(
        daily_deltas.select(F.col("day").cast("string")).distinct(), MAX_DAYS, "days"
    )
    calendar = F.lit([row.day for row in days if row.day]).cast("array<date>")
    date_spine = (
        daily_deltas.select(*group_cols)
        .distinct()
        .withColumn("day", F.explode(calendar))
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy("day")
    return (
        sum_by_day(daily_deltas.unionByName(date_spine, allowMissingColumns=True))
        .withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(cumulative_window))
                for name in measures
            }
        )
        .where(F.col("day").isNotNull())
    )


def compute_batch_activity(
    writes: DataFrame, spec: LogSpec, initial: DataFrame, batch_hours: int
) -> DataFrame:
    """Return one row per key and ``batch`` in which it was written, with a ``changed`` flag."""
    batch = window_start(column(spec.time), batch_hours).alias("batch")
    return (
        trace_states(writes, spec, initial)
        .rows.groupBy(*columns(spec.keys), batch)
        .agg(F.bool_or("is_change").alias("changed"))
    )


def compute_rewrite_costs(
    activity: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    layouts: Mapping[str, Column],
) -> DataFrame:
    """Compute the rewrite cost of ``activity`` under each partition layout of ``table``.

    ``activity`` is the output of ``compute_batch_activity``. Returns one row per ``layout``, with
    its ``partition_count``. ``blind_rewrites`` counts the (batch, partition) pairs with any write,
    and ``gated_rewrites`` counts those with an actual change. ``blind_rows`` and ``gated_rows``
    weight these counts by partition size. Writes to keys that are not in the table are ignored.
    """
    layout_partitions = F.array(
        *(
            F.struct(
                F.lit(name).alias("layout"), partition.cast("string").alias("partition")
            )
            for name, partition in layouts.items()
        )
    )
    key_partitions = table.select(*columns(keys), layout_partitions.alias("_qm_places"))
    row_markers = key_partitions.select(
        F.inline("_qm_places"), F.lit(True).alias("is_row")
    )
    partition_writes = (
        activity.join(key_partitions, list(keys))
        .select(F.inline("_qm_places"), "batch", "changed")
        .groupBy("layout", "partition", "batch")
        .agg(F.bool_or("changed").alias("changed"))
    )
    partition_stats = (
        partition_writes.unionByName(row_markers, allowMissingColumns=True)
        .groupBy("layout", "partition")
        .agg(
            F.count("is_row").alias("size"),
            F.count("changed").alias("blind"),
            F.count_if("changed").alias("gated"),
        )
    )
    metrics = {
        "partition_count": F.lit(1),
        "blind_rewrites": F.col("blind"),
        "gated_rewrites": F.col("gated"),
        "blind_rows": F.col("blind") * F.col("size"),
        "gated_rows": F.col("gated") * F.col("size"),
    }

    def build_report_row(layout: str) -> dict[str, Column]:
        is_layout = F.col("layout") == layout
        sums = {
            name: F.zeroifnull(F.sum(F.when(is_layout, expr)))
            for name, expr in metrics.items()
        }
        return {"layout": F.lit(layout), **sums}

    return aggregate_report_rows(
        partition_stats, [build_report_row(layout) for layout in layouts]
    )
