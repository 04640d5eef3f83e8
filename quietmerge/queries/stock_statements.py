"""DML on the stock table, which has a composite key, a non-key identity and a computed column."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietmerge.functions.compare import ChangeDetector
from quietmerge.functions.names import order_keys_for_sort
from quietmerge.operators.feeds import latest_per_key
from quietmerge.operators.keyed import DELETE, flatten_changes
from quietmerge.operators.skew import reduce_hot_keys
from quietmerge.operators.statements import (
    delete_rows,
    refresh_computed,
    rekey,
    find_rekey_collisions,
    update_where,
)
from quietmerge.operators.write_log import VERDICTS
from quietmerge.plans.statements import run_statement
from quietmerge.plans.write_log import merge_writes, replay_log
from quietmerge.queries.tables import (
    STOCK_KEY,
    STOCK_LOG_SPEC,
    STOCK_VALUE_COLUMNS,
    keyed,
    read,
    create_scratch_copy,
)
from quietmerge.sources.scratch import materialize

MERGE_TIME = datetime(2024, 4, 1)
NON_NEGATIVE_AVAILABLE_EXPR = (
    "greatest(CAST(on_hand AS BIGINT) - coalesce(reserved, 0), 0)"
)


def stock_update_where(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Swap transposed ``on_hand`` and ``reserved`` values and recompute ``available``."""
    result = update_where(
        keyed(spark, sf_dir, "stock_levels"),
        {
            "on_hand": "greatest(on_hand, reserved)",
            "reserved": "least(on_hand, reserved)",
        },
        where="on_hand >= 0 AND reserved >= 0",
    )
    output_columns = [
        "outcome",
        "row_no",
        "on_hand",
        "reserved",
        "available",
        "created",
    ]
    return result.outcomes().select(*STOCK_KEY, *output_columns)


def stock_formula_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Redefine ``available`` so that it is never null or negative; return the updated rows."""
    stock = create_scratch_copy(keyed(spark, sf_dir, "stock_levels"))
    spec = replace(stock.spec, computed={"available": NON_NEGATIVE_AVAILABLE_EXPR})
    result = run_statement(spark, stock.path, refresh_computed, spec=spec)
    return flatten_changes(result.changes, STOCK_KEY, ["available"]).drop("op")


def stock_delete_by_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete every key that has a delete in the write log; return the remaining rows."""
    stock = create_scratch_copy(keyed(spark, sf_dir, "stock_levels"))
    deletes = read(spark, sf_dir, "stock_writes").where(F.col("op") == DELETE)
    remaining = stock.write(delete_rows(stock.keyed, deletes)).table.rows()
    return remaining.select(
        *STOCK_KEY, "row_no", *STOCK_VALUE_COLUMNS, "available", "created"
    )


def stock_rekey(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Increment every ``depot_id`` in one statement; return the outcome for each old or new key."""
    stock = create_scratch_copy(keyed(spark, sf_dir, "stock_levels"))
    result = stock.write(rekey(stock.keyed, {"depot_id": "depot_id + 1"}))
    outcomes = result.outcomes().unionByName(result.deleted())
    return outcomes.select(*STOCK_KEY, "outcome", *STOCK_VALUE_COLUMNS, "created")


def stock_rekey_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the key collisions that would block rekeying each odd depot to ``depot_id - 1``."""
    stock = keyed(spark, sf_dir, "stock_levels")
    collisions = find_rekey_collisions(
        stock, {"depot_id": "depot_id - 1"}, where="depot_id % 2 != 0"
    )
    values_differ = ChangeDetector.over(stock.schema, STOCK_VALUE_COLUMNS).differs(
        "moved", "resident"
    )
    return collisions.select(
        "key.*",
        F.col("moved.row_no").alias("moved_row_no"),
        F.col("resident.row_no").alias("resident_row_no"),
        (~values_differ).alias("same_values"),
    )


def stock_latest_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest write per key by event time, with the count of distinct ``writes``."""
    writes = _writes(spark, sf_dir)
    # The distinct count has to shuffle every write. Range partitioning co-locates a key's writes,
    # so only one row per key is shuffled again, while still splitting a hot key across tasks.
    # It cannot split duplicates of one write, so heavily duplicated writes are deduplicated first.
    writes = reduce_hot_keys(
        writes, ["write_id"], lambda duplicates: duplicates.distinct()
    )
    writes = writes.repartitionByRange(*order_keys_for_sort(STOCK_KEY), "write_id")
    return latest_per_key(
        writes, STOCK_KEY, STOCK_LOG_SPEC.order, writes=F.count_distinct("write_id")
    )


def stock_merge_compound(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the latest write per key into the stock table; return the merged table."""
    stock = create_scratch_copy(keyed(spark, sf_dir, "stock_levels"))
    latest = materialize(
        latest_per_key(_writes(spark, sf_dir), STOCK_KEY, STOCK_LOG_SPEC.order)
    )
    result = merge_writes(stock, latest, STOCK_LOG_SPEC, batch_time=MERGE_TIME)
    outcomes = result.outcomes(latest.select(*STOCK_KEY))
    return outcomes.select(
        *STOCK_KEY, "outcome", "row_no", *STOCK_VALUE_COLUMNS, "available", "created"
    )


def stock_log_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the log as single-row DML; return each logged key's final row and verdict counts."""
    stock = create_scratch_copy(keyed(spark, sf_dir, "stock_levels"))
    writes = read(spark, sf_dir, "stock_writes")
    quarantine_path = f"{stock.path}_quarantine"
    result, summary = replay_log(
        stock.path, writes, STOCK_LOG_SPEC, quarantine_path, batch_time=MERGE_TIME
    )
    counts = summary.select(*STOCK_KEY, *VERDICTS)
    final_rows = counts.join(result.table.rows(), list(STOCK_KEY), "left")
    is_present = F.col("row_no").isNotNull().alias("present")
    return final_rows.select(*STOCK_KEY, is_present, *STOCK_VALUE_COLUMNS, *VERDICTS)


def _writes(spark: SparkSession, sf_dir: str) -> DataFrame:
    writes = read(spark, sf_dir, "stock_writes")
    return writes.select(
        *STOCK_KEY, "write_id", "written_at", "op", *STOCK_VALUE_COLUMNS
    )
