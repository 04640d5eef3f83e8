"""Queries over a series of full catalog snapshots, delivered every four hours.

``modified`` is excluded from change detection, so a row is updated only if a value column changes.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietmerge.functions.compare import ChangeDetector
from quietmerge.functions.names import unpack_struct
from quietmerge.functions.times import timestamp_ntz_literal
from quietmerge.operators.change_feed import mirror, require_equal
from quietmerge.operators.explain import column_churn
from quietmerge.operators.keyed import (
    CHANGE_OPS,
    SKIP,
    UNTOUCHED,
    KeyedTable,
    flatten_new_values,
)
from quietmerge.plans.backlog import (
    DeleteGuard,
    DeliverySync,
    SyncReport,
    last_delivery,
    screen_deliveries,
    sync_backlog,
)
from quietmerge.plans.replica import sync_replica, restore_table, roll_back
from quietmerge.plans.write_log import HISTORY_LAYOUT
from quietmerge.queries.tables import (
    CATALOG_COLUMNS,
    CATALOG_VALUE_COLUMNS,
    SPECS,
    catalog_deliveries,
    keyed,
    create_scratch_copy,
    read_tracked_catalog,
)
from quietmerge.sources.outputs import OutputFolder
from quietmerge.sources.scratch import create_scratch_folder, create_literal_df
from quietmerge.sources.table import StoredTable
from quietmerge.spec import TableSpec

RESTORE_POINT = datetime(2024, 3, 1, 13)
ROLLBACK_MERGE_COUNT = 3

_OVERLAP_REPORT_SCHEMA = (
    "delivered_at timestamp_ntz, status string, attempts int, version int, visible_rows long, "
    "torn_rows long"
)


def catalog_backlog_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process all deliveries in order, each as a resumable step, and return the final catalog."""
    path = create_scratch_copy(read_tracked_catalog(spark, sf_dir)).path
    sync_backlog(path, catalog_deliveries(spark, sf_dir), delete_missing=True)
    return StoredTable.open(spark, path).rows()


def catalog_delivery_guard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run each delivery, rejecting any that would delete more than 20% of the rows."""
    catalog = keyed(spark, sf_dir, "catalog_stored", ignore=["modified"])
    guard = DeleteGuard(
        set_aside=f"{create_scratch_folder(spark, 'job')}/refused", max_percent=20
    )
    return screen_deliveries(catalog, catalog_deliveries(spark, sf_dir), guard)


def catalog_guarded_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process all deliveries, rejecting any that is empty or would delete over 20% of the rows.

    Returns the final catalog.
    """
    path = create_scratch_copy(read_tracked_catalog(spark, sf_dir)).path
    guard = DeleteGuard(set_aside=f"{path}_refused", max_percent=20)
    sync_backlog(
        path, catalog_deliveries(spark, sf_dir), guard=guard, delete_missing=True
    )
    return StoredTable.open(spark, path).rows()


def catalog_overlapping_syncs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync deliveries in overlapping pairs, starting the second before the first commits.

    In every other pair the newer sync commits first, leaving the older one ``superseded``. Returns
    one row per delivery, with its number of ``attempts`` and the ``version`` visible to a reader
    while the sync's changes are staged. ``torn_rows`` counts the rows that differ between the
    reader's snapshot and the delivery recorded for that version, and must be 0.
    """
    original = create_scratch_copy(read_tracked_catalog(spark, sf_dir))
    path = original.path
    deliveries = catalog_deliveries(spark, sf_dir).separated()
    summaries = []
    for pair_index, times in enumerate(batched(deliveries.times, 2)):
        pending_syncs = [
            DeliverySync(path, deliveries, time, delete_missing=True) for time in times
        ]
        for sync in reversed(pending_syncs) if pair_index % 2 else pending_syncs:
            snapshot = StoredTable.open(spark, path)
            expected_df = (
                deliveries.at(time)
                if (time := last_delivery(snapshot))
                else original.rows()
            )
            summaries.append(
                _summarize_read_consistency(sync.finish(), snapshot, expected_df)
            )
    return reduce(
        DataFrame.union, summaries, create_literal_df(spark, [], _OVERLAP_REPORT_SCHEMA)
    )


def catalog_roll_back(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all deliveries, then roll back the last three using only the table's change feed.

    Returns every product with its rollback outcome and restored values.
    """
    path = create_scratch_copy(
        keyed(spark, sf_dir, "catalog_stored", ignore=["modified"])
    ).path
    reports = sync_backlog(path, catalog_deliveries(spark, sf_dir), delete_missing=True)
    target_version = max(
        (report.table.version for report in reports[:-ROLLBACK_MERGE_COUNT]), default=0
    )
    result = roll_back(spark, path, target_version)
    restored_df = result.outcomes().replace(SKIP, UNTOUCHED, "outcome")
    deleted_df = result.deleted().select("id", "outcome")
    return deleted_df.unionByName(restored_df, allowMissingColumns=True)


def catalog_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the catalog's SCD Type 2 history, closing a version when a delivery omits its key."""
    deliveries = catalog_deliveries(spark, sf_dir)
    history_df = deliveries.history(
        ChangeDetector.over(deliveries.rows.schema, CATALOG_VALUE_COLUMNS)
    )
    path = f"{create_scratch_folder(spark, 'job')}/catalog_history"
    spec = TableSpec(keys=["id", "valid_from"])
    return StoredTable.create(
        path, history_df, spec, HISTORY_LAYOUT, validate=False
    ).rows()


def catalog_column_churn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count changes per column between consecutive deliveries, including ``modified``."""
    deliveries = catalog_deliveries(spark, sf_dir)
    pairs_df = deliveries.pairs(CATALOG_COLUMNS).dropna(subset=["old", "new"])
    return column_churn(
        pairs_df, ChangeDetector.over(deliveries.rows.schema, CATALOG_COLUMNS)
    )


def catalog_restore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the catalog from the latest delivery to ``RESTORE_POINT`` and return the changes."""
    deliveries = catalog_deliveries(spark, sf_dir)
    current_df = deliveries.as_of(datetime.max).select("id", *CATALOG_COLUMNS)
    catalog = create_scratch_copy(
        KeyedTable(current_df, SPECS["catalog_stored"], "catalog_stored")
    )
    result = restore_table(
        catalog.path, deliveries.as_of(RESTORE_POINT), CATALOG_VALUE_COLUMNS
    )
    return flatten_new_values(result.changes, ["id"], CATALOG_VALUE_COLUMNS)


def catalog_replica_catch_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the change feed and apply it to a replica that has missed every delivery.

    Returns one row per id in the feed, with its ``feed_entries`` count and compacted ``net_op``.
    """
    catalog = keyed(spark, sf_dir, "catalog_stored")
    deliveries = catalog_deliveries(spark, sf_dir)
    replica = create_scratch_copy(catalog)
    changes_df = deliveries.changes(
        ChangeDetector.over(catalog.schema, CATALOG_VALUE_COLUMNS),
        baseline=catalog.rows,
    )
    feed = OutputFolder(spark, f"{replica.path}_feed")
    feed.append(changes_df)

    result, net_changes_df = sync_replica(
        replica.path, feed.read(changes_df.schema), "delivered_at"
    )
    primary_df = deliveries.as_of(datetime.max) if deliveries.times else catalog.rows
    require_equal(result.table.keyed, primary_df, "the primary", CATALOG_VALUE_COLUMNS)
    return net_changes_df.select(
        "id",
        F.col("entries").alias("feed_entries"),
        F.col("op").alias("net_op"),
        *unpack_struct("new", CATALOG_VALUE_COLUMNS),
    )


def _summarize_read_consistency(
    report: SyncReport, snapshot: StoredTable, expected_df: DataFrame
) -> DataFrame:
    diff_df = mirror(snapshot.keyed, expected_df, CATALOG_VALUE_COLUMNS).classified
    return diff_df.agg(
        timestamp_ntz_literal(report.time),
        F.lit(report.status),
        F.lit(report.attempts),
        F.lit(snapshot.version),
        F.count("old"),
        F.count_if(F.col("op").isin(*CHANGE_OPS)),
    )
