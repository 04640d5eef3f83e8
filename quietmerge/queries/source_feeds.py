"""Queries on external product feeds, which use their own schema and often conflict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from quietmerge.functions.text import parse_decimal
from quietmerge.operators.conform import conform_to_schema
from quietmerge.operators.feeds import Source, latest_per_key, find_source_conflicts
from quietmerge.plans.statements import change_schema
from quietmerge.plans.sync import sync_delivery, sync_sources
from quietmerge.queries.tables import (
    CATALOG_VALUE_COLUMNS,
    SCHEMAS,
    keyed,
    read,
    create_scratch_copy,
)

# Trusted feeds, highest priority first. Unlisted feeds rank last.
FEED_PRIORITY = ("erp", "portal", "legacy")
RECENCY = ("sent_at", "row_no")

CATALOG_WITH_COLOUR = (
    "id bigint, field1 string, colour string, category string, price decimal(14,4), "
    "modified timestamp_ntz"
)


def source_feed_conform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform every feed row to the catalog schema, flagging unparseable prices."""
    schema = StructType.fromDDL(SCHEMAS["catalog_stored"])
    feeds = read(spark, sf_dir, "source_feeds")
    conformed = conform_to_schema(
        feeds, schema, _catalog_mapping(), keep=["row_no", "price_text"]
    )
    is_invalid_price = F.col("price_text").isNotNull() & F.col("price").isNull()
    return conformed.select(
        "row_no", *schema.names, is_invalid_price.alias("bad_price")
    )


def source_feed_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report conflicting titles and details in the feeds' latest rows, with the winning feed."""
    text_columns = ["title", "details"]
    feeds = read(spark, sf_dir, "source_feeds").select(
        "sku", "feed", *RECENCY, *text_columns
    )
    latest = latest_per_key(
        feeds.where(F.col("sku").isNotNull()), ["sku", "feed"], RECENCY
    )
    conflicts = find_source_conflicts(
        latest, ["sku"], text_columns, "feed", FEED_PRIORITY
    )
    return conflicts.withColumnRenamed("sources", "feeds")


def multi_source_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each product's latest row from its highest-priority feed; return the new catalog."""
    catalog = create_scratch_copy(keyed(spark, sf_dir, "catalog_stored"))
    feeds = read(spark, sf_dir, "source_feeds")
    feed = F.col("feed")
    feed_filters = [
        *(feed == name for name in FEED_PRIORITY),
        ~feed.isin(*FEED_PRIORITY),
    ]
    result, selected_rows = sync_sources(
        catalog.path,
        [
            Source(feeds.where(feed_filter), _catalog_mapping())
            for feed_filter in feed_filters
        ],
        RECENCY,
        keep=["feed"],
        quarantine=f"{catalog.path}_quarantine",
        columns=["field1", "field2", "price"],
    )
    outcomes = result.outcomes(selected_rows.select("id", "feed"))
    return outcomes.select("id", "outcome", "feed", *CATALOG_VALUE_COLUMNS)


def catalog_schema_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop ``field2``, add ``colour`` and widen ``price``, then resume syncing from the feeds."""
    catalog = create_scratch_copy(keyed(spark, sf_dir, "catalog_stored"))
    schema = StructType.fromDDL(CATALOG_WITH_COLOUR)
    change_schema(spark, catalog.path, schema)
    source = read(spark, sf_dir, "source_feeds").select(
        "row_no", F.col("sku").alias("id"), F.col("title").alias("field1"), "colour"
    )
    update_only_options = {"columns": ["field1", "colour"], "insert_missing": False}
    result = sync_delivery(
        catalog.path, source, position="row_no", **update_only_options
    )
    outcomes = result.outcomes(source.select("id").distinct())
    return outcomes.select("id", "outcome", *schema.names[1:])


def _catalog_mapping() -> dict[str, str | Column]:
    price = parse_decimal(F.col("price_text"), DecimalType(12, 2))
    return {"id": "sku", "field1": "title", "field2": "details", "price": price}
