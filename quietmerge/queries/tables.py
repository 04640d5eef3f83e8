"""Schemas, table specs and partition layouts for the retailer's tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietmerge.operators.feeds import accepted_rows
from quietmerge.operators.keyed import KeyedTable
from quietmerge.operators.snapshots import SnapshotBatch
from quietmerge.sources.layout import Layout
from quietmerge.sources.scratch import create_scratch_folder
from quietmerge.sources.table import StoredTable
from quietmerge.spec import BATCH_TIME, Identity, LogSpec, TableSpec

_PRODUCT_SCHEMA = (
    "id bigint, field1 string, field2 string, category string, price decimal(12,2), "
    "modified timestamp_ntz"
)
_NOTE_SCHEMA = (
    "note_id bigint, object_id bigint, column_id bigint, parent_note_id bigint, note string, "
    "created timestamp_ntz"
)
_STOCK_SCHEMA = (
    "depot_id bigint, product_id bigint, on_hand int, reserved int, shelf string"
)

SCHEMAS = {
    "catalog_stored": _PRODUCT_SCHEMA,
    "catalog_staged": f"line_no bigint, {_PRODUCT_SCHEMA}",
    "catalog_snapshots": f"line_no bigint, delivered_at timestamp_ntz, {_PRODUCT_SCHEMA}",
    "catalog_csv": "line_no bigint, delivered_at timestamp_ntz, csv_text string",
    "catalog_file_lines": "line_no bigint, line_text string",
    "source_feeds": (
        "row_no bigint, feed string, sent_at timestamp_ntz, sku bigint, price_text string, "
        "title string, details string, colour string"
    ),
    "spec_revisions": (
        "product_id bigint, revision int, tags array<string>, "
        "attrs array<struct<attr: string, val: string>>, "
        "dims struct<width: double, height: double, unit: string>, "
        "weight double, fragile boolean, launched date, thumb binary"
    ),
    "notes": _NOTE_SCHEMA,
    "note_images": f"image_no bigint, side string, {_NOTE_SCHEMA}",
    "customer_addresses": (
        "customer_id bigint, full_name string, street string, city string, state_abbrev string, "
        "created timestamp_ntz, modified timestamp_ntz"
    ),
    "stock_levels": f"row_no bigint, {_STOCK_SCHEMA}, available bigint, created timestamp_ntz",
    "stock_writes": (
        "write_id bigint, written_at timestamp_ntz, arrived_at timestamp_ntz, writer string, "
        f"op string, {_STOCK_SCHEMA}"
    ),
    "order_entries": (
        "entry_id bigint, order_id bigint, loaded_at timestamp_ntz, ordered_at timestamp_ntz, "
        "customer_id bigint, depot_id bigint, product_id bigint, quantity int, "
        "amount decimal(12,2), cancelled boolean"
    ),
    "lineitem": "l_orderkey bigint, l_linenumber int",
}

SPECS = {
    "catalog_stored": TableSpec(keys=["id"]),
    "notes": TableSpec(
        keys=["note_id"],
        identity=Identity("note_id"),
        defaults={"created": BATCH_TIME},
        not_null=["created"],
    ),
    "customer_addresses": TableSpec(keys=["customer_id"], not_null=["created"]),
    "stock_levels": TableSpec(
        keys=["depot_id", "product_id"],
        identity=Identity("row_no"),
        computed={"available": "CAST(on_hand AS BIGINT) - reserved"},
        defaults={"created": BATCH_TIME},
        not_null=["created"],
    ),
}

# Partition each table by the column on which its changes cluster.
LAYOUTS = {
    "catalog_stored": Layout.by_value("category"),
    "notes": Layout.by_period("month", "created"),
    "customer_addresses": Layout.by_period("year", "created"),
    "stock_levels": Layout.by_value("depot_id"),
}

CATALOG_TEXT_COLUMNS = ("field1", "field2")
CATALOG_VALUE_COLUMNS = (*CATALOG_TEXT_COLUMNS, "category", "price")
CATALOG_COLUMNS = (*CATALOG_VALUE_COLUMNS, "modified")

STOCK_KEY = ("depot_id", "product_id")
STOCK_VALUE_COLUMNS = ("on_hand", "reserved", "shelf")
STOCK_LOG_SPEC = LogSpec(STOCK_KEY, STOCK_VALUE_COLUMNS)

IS_ACTIVE_ORDER = "cancelled IS NOT TRUE"

# Snapshots arrive and write batches are merged every four hours.
SYNC_INTERVAL_HOURS = 4


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def keyed(spark: SparkSession, data_dir: str, name: str, **overrides) -> KeyedTable:
    """Read a table as a DML target. ``overrides`` replace fields of its default spec."""
    return KeyedTable(
        read(spark, data_dir, name), replace(SPECS[name], **overrides), name
    )


def create_scratch_copy(table: KeyedTable) -> StoredTable:
    """Create a writable copy, in scratch space, of a table returned by ``keyed``."""
    path = f"{create_scratch_folder(table.rows.sparkSession, 'job')}/{table.name}"
    return StoredTable.create(
        path, table.rows, table.spec, LAYOUTS[table.name], validate=False
    )


def by_product(spark: SparkSession) -> Layout:
    """Return a hash layout on ``product_id`` with one bucket per shuffle partition.

    Used for product aggregates, whose changes do not cluster.
    """
    return Layout.by_hash(
        "product_id", buckets=int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def read_staged_catalog(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CATALOG_COLUMNS
) -> DataFrame:
    """Read ``id`` and ``columns`` of the staged catalog, keeping the last line per non-null id."""
    staged = read(spark, data_dir, "catalog_staged").select("line_no", "id", *columns)
    return accepted_rows(staged, ["id"], "line_no")


def catalog_deliveries(spark: SparkSession, data_dir: str) -> SnapshotBatch:
    """Read the full catalog snapshots, which are delivered every four hours."""
    return SnapshotBatch(read(spark, data_dir, "catalog_snapshots"), ["id"])


def read_tracked_catalog(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Read the catalog and add ``changed_at``, the time of the last sync that changed the row."""
    catalog = read(spark, data_dir, "catalog_stored")
    spec = TableSpec(keys=["id"], ignore=["modified"], stamped=["changed_at"])
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    return KeyedTable(
        catalog.withColumn("changed_at", null_timestamp), spec, "catalog_stored"
    )
