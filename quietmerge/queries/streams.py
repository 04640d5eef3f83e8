"""Streaming jobs, backfilled from archived writes, orders and deliveries.

Each archive is replayed through an input directory in its original arrival order, and the job is
stopped and restarted from its checkpoint partway through. Results are read from the job's sink.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quietmerge.functions.names import unpack_struct
from quietmerge.operators.inserts import recompute_columns
from quietmerge.operators.keyed import new_or_old_row
from quietmerge.operators.rollup import IncrementalRollup
from quietmerge.operators.snapshots import SnapshotBatch
from quietmerge.queries.tables import (
    CATALOG_VALUE_COLUMNS,
    IS_ACTIVE_ORDER,
    STOCK_KEY,
    STOCK_LOG_SPEC,
    STOCK_VALUE_COLUMNS,
    SYNC_INTERVAL_HOURS,
    by_product,
    keyed,
    read,
    create_scratch_copy,
)
from quietmerge.sources.outputs import OutputFolder
from quietmerge.sources.scratch import create_scratch_folder
from quietmerge.sources.table import StoredTable
from quietmerge.streaming.backfill import backfill
from quietmerge.streaming.deliveries import publish_changes
from quietmerge.streaming.no_ops import drop_no_ops, monitor_no_ops
from quietmerge.streaming.totals import maintain_totals
from quietmerge.streaming.writes import apply_writes, maintain_history

IDLE_TIMEOUT = timedelta(hours=24)

PRODUCT_SALES = IncrementalRollup(
    ["product_id"], "order_count", {"units": "quantity", "total": "amount"}
)


def stream_drop_no_ops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter out late writes and no-op writes that repeat their key's latest value."""
    emitted = _run_drop_no_ops(spark, sf_dir, idle_limit=None)
    return emitted.select(
        "write_id", *STOCK_KEY, "written_at", "op", *STOCK_VALUE_COLUMNS
    )


def stream_drop_no_ops_expiring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each emitted write and its ``reason``, expiring a key's state after 24 idle hours."""
    return _run_drop_no_ops(spark, sf_dir, IDLE_TIMEOUT).select(
        "write_id", *STOCK_KEY, "reason"
    )


def stream_no_op_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count changes, no-ops and late writes per writer application and four-hour window."""
    job_dir = create_scratch_folder(spark, "job")
    levels = read(spark, sf_dir, "stock_levels")

    def start_query(writes: DataFrame) -> StreamingQuery:
        options = {"writer": "writer", "window_hours": SYNC_INTERVAL_HOURS}
        return monitor_no_ops(
            writes,
            STOCK_LOG_SPEC,
            levels,
            f"{job_dir}/counts",
            f"{job_dir}/state",
            **options,
        )

    backfill(
        read(spark, sf_dir, "stock_writes"),
        "arrived_at",
        f"{job_dir}/inbox",
        start_query,
    )
    counts = StoredTable.open(spark, f"{job_dir}/counts").rows()
    return counts.select("window_start", "writer", "changes", "no_ops", "late")


def stream_stock_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all writes and return the stock table. A late write never overwrites a newer one."""
    levels = keyed(spark, sf_dir, "stock_levels")
    path = create_scratch_copy(
        levels.with_rows(recompute_columns(levels, levels.rows))
    ).path

    def start_query(writes: DataFrame) -> StreamingQuery:
        return apply_writes(writes, STOCK_LOG_SPEC, path, f"{path}_state")

    backfill(
        read(spark, sf_dir, "stock_writes"), "arrived_at", f"{path}_inbox", start_query
    )
    return (
        StoredTable.open(spark, path)
        .rows()
        .select(*STOCK_KEY, *STOCK_VALUE_COLUMNS, "available")
    )


def stream_stock_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the version history per micro-batch, placing late writes in event-time order."""
    job_dir = create_scratch_folder(spark, "job")

    def start_query(writes: DataFrame) -> StreamingQuery:
        return maintain_history(
            writes, STOCK_LOG_SPEC, f"{job_dir}/history", f"{job_dir}/state"
        )

    backfill(
        read(spark, sf_dir, "stock_writes"),
        "arrived_at",
        f"{job_dir}/inbox",
        start_query,
    )
    history = StoredTable.open(spark, f"{job_dir}/history").rows()
    return history.select(
        "write_id", *STOCK_KEY, *STOCK_VALUE_COLUMNS, "valid_from", "valid_to"
    )


def stream_rollup_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally refresh sales per product from new orders, corrections and cancellations."""
    job_dir = create_scratch_folder(spark, "job")

    def start_query(entries: DataFrame) -> StreamingQuery:
        return maintain_totals(
            entries.select(
                "order_id", "entry_id", "cancelled", "product_id", "quantity", "amount"
            ),
            PRODUCT_SALES,
            f"{job_dir}/sales",
            f"{job_dir}/state",
            fact_keys=["order_id"],
            order_by=["entry_id"],
            counts_if=IS_ACTIVE_ORDER,
            layout=by_product(spark),
        )

    backfill(
        read(spark, sf_dir, "order_entries"),
        "loaded_at",
        f"{job_dir}/inbox",
        start_query,
    )
    sales = StoredTable.open(spark, f"{job_dir}/sales").rows()
    return sales.select("product_id", "order_count", "units", "total")


def stream_catalog_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the change feed of inserts, updates and deletes between consecutive full snapshots."""
    path = create_scratch_copy(keyed(spark, sf_dir, "catalog_stored")).path

    def start_query(snapshots: DataFrame) -> StreamingQuery:
        batch = SnapshotBatch(snapshots, ["id"])
        return publish_changes(
            batch, CATALOG_VALUE_COLUMNS, path, f"{path}_feed", f"{path}_state"
        )

    backfill(
        read(spark, sf_dir, "catalog_snapshots"),
        "delivered_at",
        f"{path}_inbox",
        start_query,
    )
    feed = OutputFolder(spark, f"{path}_feed").read()
    return feed.select(
        "delivered_at",
        "id",
        "op",
        *unpack_struct(new_or_old_row(), CATALOG_VALUE_COLUMNS),
    )


def _run_drop_no_ops(
    spark: SparkSession, sf_dir: str, idle_limit: timedelta | None
) -> DataFrame:
    job_dir = create_scratch_folder(spark, "job")
    output_path = f"{job_dir}/emitted"

    def start_query(writes: DataFrame) -> StreamingQuery:
        return drop_no_ops(
            writes,
            STOCK_LOG_SPEC,
            output_path,
            f"{job_dir}/state",
            idle_limit=idle_limit,
        )

    backfill(
        read(spark, sf_dir, "stock_writes"),
        "arrived_at",
        f"{job_dir}/inbox",
        start_query,
    )
    return OutputFolder(spark, output_path).read()
