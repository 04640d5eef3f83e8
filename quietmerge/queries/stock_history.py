"""History and point-in-time queries on the stock table, derived from its write log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietmerge.functions.times import timestamp_ntz_literal
from quietmerge.operators.churn import compute_daily_closing_totals
from quietmerge.operators.keyed import flatten_changes
from quietmerge.operators.write_log import join_as_of, net_changes
from quietmerge.plans.write_log import extend_history, read_as_of, store_history
from quietmerge.queries.tables import (
    STOCK_KEY,
    STOCK_LOG_SPEC,
    STOCK_VALUE_COLUMNS,
    read,
)
from quietmerge.sources.scratch import create_scratch_folder

END_OF_WEEK_1 = datetime(2024, 3, 8)
END_OF_WEEK_2 = datetime(2024, 3, 15)
END_OF_WEEK_3 = datetime(2024, 3, 22)


def stock_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the write log as an SCD Type 2 table. No-op writes do not create a new version."""
    path = f"{create_scratch_folder(spark, 'job')}/stock_history"
    return store_history(
        path, read(spark, sf_dir, "stock_writes"), STOCK_LOG_SPEC, numbered=True
    ).rows()


def stock_history_late_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update a three-week history with new writes, including late-arriving ones.

    Returns the versions that were inserted, deleted or given a new ``valid_to``.
    """
    writes = read(spark, sf_dir, "stock_writes")
    is_new = F.col("arrived_at") >= timestamp_ntz_literal(END_OF_WEEK_3)
    path = f"{create_scratch_folder(spark, 'job')}/stock_history"
    history = store_history(path, writes.where(~is_new), STOCK_LOG_SPEC)
    result = extend_history(history, writes, writes.where(is_new), STOCK_LOG_SPEC)
    changes = flatten_changes(
        result.changes, ["write_id", *STOCK_KEY, "valid_from"], ["valid_to"]
    )
    validity_columns = ["valid_from", "old_valid_to", "new_valid_to"]
    return changes.select("write_id", *STOCK_KEY, "op", *validity_columns)


def stock_as_of(
    spark: SparkSession, sf_dir: str, as_of: datetime = END_OF_WEEK_2
) -> DataFrame:
    """Return a snapshot of the table at ``as_of``, read from its stored version history."""
    path = f"{create_scratch_folder(spark, 'job')}/stock_history"
    history = store_history(path, read(spark, sf_dir, "stock_writes"), STOCK_LOG_SPEC)
    return read_as_of(history, as_of).select(
        *STOCK_KEY, *STOCK_VALUE_COLUMNS, "valid_from", "valid_to"
    )


def stock_net_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the net changes between the ends of weeks 1 and 3, ignoring intermediate states."""
    writes = read(spark, sf_dir, "stock_writes")
    levels = read(spark, sf_dir, "stock_levels")
    changes = net_changes(writes, STOCK_LOG_SPEC, END_OF_WEEK_1, END_OF_WEEK_3, levels)
    return flatten_changes(changes, STOCK_KEY, STOCK_VALUE_COLUMNS)


def order_stock_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each order entry to its stock row as of the time the order was placed."""
    entries = read(spark, sf_dir, "order_entries").select(
        "entry_id", "ordered_at", *STOCK_KEY
    )
    writes = read(spark, sf_dir, "stock_writes")
    levels = read(spark, sf_dir, "stock_levels")
    joined = join_as_of(
        entries, "ordered_at", "entry_id", writes, STOCK_LOG_SPEC, levels
    )
    return joined.select(
        "entry_id", F.col("state").isNotNull().alias("found"), "state.*"
    )


def stock_daily_closing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return end-of-day stock totals per depot, carrying unchanged rows forward."""
    measures = {
        "stocked_keys": lambda state: state.isNotNull(),
        "total_on_hand": lambda state: state["on_hand"],
        "out_of_stock": lambda state: state["on_hand"] <= 0,
    }
    writes = read(spark, sf_dir, "stock_writes")
    levels = read(spark, sf_dir, "stock_levels")
    return compute_daily_closing_totals(
        writes, STOCK_LOG_SPEC, levels, ["depot_id"], measures
    )
