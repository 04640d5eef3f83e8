"""CSV load, sync and export queries for the product catalog.

``catalog_csv`` is the archive of raw supplier records. The two sync queries read from a folder of
files, so they first write that archive out to an inbox.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quietmerge.plans.csv_sync import (
    load_records,
    publish_snapshot,
    split_csv_files,
    sync_csv_folder,
)
from quietmerge.queries.tables import (
    CATALOG_TEXT_COLUMNS,
    SCHEMAS,
    keyed,
    read,
    create_scratch_copy,
    read_tracked_catalog,
)
from quietmerge.sources.inbox import write_csv_deliveries, write_delivery_file
from quietmerge.sources.scratch import create_scratch_folder
from quietmerge.sources.table import StoredTable
from quietmerge.streaming.backfill import split_by_arrival
from quietmerge.streaming.deliveries import watch_csv_folder

FILE_TIME = datetime(2024, 3, 1, 4)


def catalog_csv_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load raw records into a typed staging table, quarantining invalid ones with a ``problem``."""
    schema = StructType.fromDDL(SCHEMAS["catalog_stored"])
    path = f"{create_scratch_folder(spark, 'job')}/catalog_load"
    loaded_df = load_records(read(spark, sf_dir, "catalog_csv"), schema, ["id"], path)
    return loaded_df.select("line_no", "delivered_at", "problem", *schema.names)


def catalog_csv_file_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split one large CSV file into records, quarantining malformed lines."""
    job_dir = create_scratch_folder(spark, "job")
    schema = StructType.fromDDL(SCHEMAS["catalog_stored"])
    write_delivery_file(
        read(spark, sf_dir, "catalog_file_lines"), f"{job_dir}/inbox", FILE_TIME
    )
    records = split_csv_files(
        spark, f"{job_dir}/inbox", len(schema), f"{job_dir}/records"
    )
    return records.selectExpr(
        "line_no AS first_line", "line_count", "well_formed", "csv_text"
    )


def catalog_csv_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync matched products' text columns from each CSV delivery and count ``updates`` per product.

    The comparison is not null-safe, so a change to or from null alone does not trigger an update.
    """
    catalog = create_scratch_copy(keyed(spark, sf_dir, "catalog_stored"))
    inbox = f"{catalog.path}_inbox"
    write_csv_deliveries(read(spark, sf_dir, "catalog_csv"), inbox)
    sync_csv_folder(
        spark,
        inbox,
        catalog.path,
        quarantine=f"{catalog.path}_quarantine",
        columns=CATALOG_TEXT_COLUMNS,
        insert_missing=False,
        null_safe=False,
    )
    synced_table = StoredTable.open(spark, catalog.path)
    update_counts = (
        synced_table.changes().groupBy("new.id").agg(F.count("*").alias("updates"))
    )
    result_df = (
        synced_table.rows().join(update_counts, "id", "left").fillna({"updates": 0})
    )
    return result_df.select("id", *CATALOG_TEXT_COLUMNS, "updates")


def catalog_csv_stream_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each CSV delivery as it lands in a watched folder; return the final catalog."""
    path = create_scratch_copy(read_tracked_catalog(spark, sf_dir)).path
    inbox = f"{path}_inbox"
    state_dir = f"{path}_state"
    quarantine = f"{path}_quarantine"
    for records in split_by_arrival(read(spark, sf_dir, "catalog_csv"), "delivered_at"):
        write_csv_deliveries(records, inbox)
        watch_csv_folder(
            spark, inbox, path, state_dir, quarantine=quarantine
        ).awaitTermination()
    return StoredTable.open(spark, path).rows()


def catalog_csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the catalog as CSV, verify a lossless round trip, and return the rows read back."""
    path = f"{create_scratch_folder(spark, 'job')}/catalog_export"
    return publish_snapshot(keyed(spark, sf_dir, "catalog_stored"), path)
