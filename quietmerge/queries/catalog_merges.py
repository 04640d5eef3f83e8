"""Strategies for merging a staged delivery into the product catalog.

The delivery was loaded without constraints, so null ids are dropped and duplicate ids are resolved
by keeping the last line. ``modified`` is an audit column that updates compare but never assign.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietmerge.functions.compare import IGNORE_CASE_AND_TRAILING_SPACES
from quietmerge.functions.times import timestamp_ntz_literal
from quietmerge.operators.explain import classify_cosmetic_changes, group_impact
from quietmerge.operators.keyed import CHANGE_OPS, flatten_changes
from quietmerge.operators.merge import MergeRules, match_rows, merge, update_if_changed
from quietmerge.operators.skew import lookup
from quietmerge.plans.statements import insert_checked, process_table_changes
from quietmerge.plans.sync import sync_delivery, sync_named_table
from quietmerge.queries.tables import (
    CATALOG_COLUMNS,
    CATALOG_TEXT_COLUMNS,
    CATALOG_VALUE_COLUMNS,
    keyed,
    read,
    read_staged_catalog,
    create_scratch_copy,
)
from quietmerge.sources.scratch import create_scratch_folder
from quietmerge.spec import TableSpec

DELIVERY_TIME = datetime(2024, 3, 1, 4)

# One partition value per category, hashed because Spark's catalog treats empty strings as null.
CATEGORY_CODE = "coalesce(md5(category), 'none')"


def catalog_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows the delivery would change, with old and new values. Nothing is written."""
    catalog = keyed(spark, sf_dir, "catalog_stored")
    source_df = read_staged_catalog(spark, sf_dir)
    result = merge(catalog, source_df, delete_missing=True, validate=False)
    return flatten_changes(result.changes, ["id"], CATALOG_COLUMNS)


def catalog_merge_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fully sync the stored catalog to the delivery and return the resulting and deleted rows."""
    catalog = create_scratch_copy(keyed(spark, sf_dir, "catalog_stored"))
    delivery_df = read(spark, sf_dir, "catalog_staged")
    quarantine_path = f"{catalog.path}_quarantine"
    result = sync_delivery(
        catalog.path, delivery_df, quarantine=quarantine_path, delete_missing=True
    )
    products_df = result.outcomes().unionByName(result.deleted())
    return products_df.select("id", "outcome", *CATALOG_COLUMNS)


def catalog_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert new and changed products without deleting any, and return the resulting table."""
    catalog = create_scratch_copy(keyed(spark, sf_dir, "catalog_stored"))
    delivery_df = read(spark, sf_dir, "catalog_staged")
    outcomes_df = sync_delivery(catalog.path, delivery_df).outcomes(
        delivery_df.select("id").distinct()
    )
    return outcomes_df.select("id", "outcome", *CATALOG_COLUMNS)


def catalog_upsert_stamped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert with ``modified`` excluded from change detection and set only on insert or update."""
    catalog = keyed(spark, sf_dir, "catalog_stored", stamped=["modified"])
    result = merge(
        catalog,
        read_staged_catalog(spark, sf_dir),
        batch_time=DELIVERY_TIME,
        validate=False,
    )
    return result.outcomes().select("id", "outcome", *CATALOG_COLUMNS)


def catalog_sync_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync only the two text columns of matched products, using null-safe comparison."""
    catalog = keyed(spark, sf_dir, "catalog_stored")
    source_df = read_staged_catalog(spark, sf_dir, CATALOG_TEXT_COLUMNS)
    result = update_if_changed(catalog, source_df, CATALOG_TEXT_COLUMNS, validate=False)
    return result.outcomes().select("id", "outcome", *CATALOG_COLUMNS)


def catalog_update_collated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update matched products, ignoring case and trailing spaces when comparing text columns."""
    collations = dict.fromkeys(CATALOG_TEXT_COLUMNS, IGNORE_CASE_AND_TRAILING_SPACES)
    catalog = keyed(spark, sf_dir, "catalog_stored", collations=collations)
    pairs_df = match_rows(
        catalog,
        read_staged_catalog(spark, sf_dir, CATALOG_VALUE_COLUMNS),
        CATALOG_VALUE_COLUMNS,
    )
    updated_df = classify_cosmetic_changes(
        pairs_df, MergeRules(catalog, CATALOG_VALUE_COLUMNS)
    )
    return updated_df.select("id", "outcome", *CATALOG_VALUE_COLUMNS)


def catalog_scoped_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge a partial delivery, limiting deletes to the categories it contains."""
    catalog = create_scratch_copy(keyed(spark, sf_dir, "catalog_stored"))
    delivery_df = read(spark, sf_dir, "catalog_staged")
    result = sync_delivery(catalog.path, delivery_df, delete_within=["category"])
    changed_df = flatten_changes(
        result.changes, ["id"], ["category"]
    ).withColumnRenamed("op", "outcome")
    outcomes_df = result.outcomes(delivery_df.select("id").distinct())
    unchanged_df = outcomes_df.where(~F.col("outcome").isin(*CHANGE_OPS))
    return changed_df.union(
        unchanged_df.select("id", "outcome", "category", "category")
    )


def catalog_partition_rewrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge in place and report whether each category's partition had to be rewritten."""
    catalog = create_scratch_copy(keyed(spark, sf_dir, "catalog_stored"))
    delivery_df = read(spark, sf_dir, "catalog_staged")
    result = sync_delivery(catalog.path, delivery_df, delete_missing=True)
    return group_impact(catalog.rows(), result.table.rows(), result.changes, "category")


def catalog_table_write_back(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge in place into a regular Spark catalog table and read it back by name.

    ``partition_written`` indicates whether the product's category partition had to be written.
    """
    table_name = f"catalog_{uuid.uuid4().hex}"
    path = f"{create_scratch_folder(spark, 'job')}/catalog"
    products_df = read(spark, sf_dir, "catalog_stored").withColumn(
        "code", F.expr(CATEGORY_CODE)
    )
    products_df.hint("rebalance", "code").write.saveAsTable(
        table_name, partitionBy="code", path=path
    )

    spec = TableSpec(keys=["id"], computed={"code": CATEGORY_CODE})
    delivery_df = read(spark, sf_dir, "catalog_staged")
    changes_df = sync_named_table(table_name, spec, delivery_df, delete_missing=True)
    changed_partitions_df = changes_df.selectExpr(
        "explode(array(old.code, new.code)) AS code"
    ).distinct()
    flagged_df = lookup(
        spark.table(table_name),
        changed_partitions_df.withColumn("written", F.lit(True)),
        ["code"],
    )
    return flagged_df.select(
        "id", *CATALOG_COLUMNS, F.isnotnull("written").alias("partition_written")
    )


def catalog_update_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge, append one audit row per updated product, and return the audit table."""
    catalog = create_scratch_copy(keyed(spark, sf_dir, "catalog_stored"))
    delivery_df = read(spark, sf_dir, "catalog_staged")
    result = sync_delivery(catalog.path, delivery_df, delete_missing=True)
    return process_table_changes(result.table, _audit_prices, f"{catalog.path}_audit")


def catalog_insert_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert staged rows that satisfy the primary key constraint and return every row's status."""
    catalog = create_scratch_copy(keyed(spark, sf_dir, "catalog_stored"))
    staged_df = read(spark, sf_dir, "catalog_staged")
    _, validation_df = insert_checked(
        catalog.path, staged_df, quarantine=f"{catalog.path}_quarantine"
    )
    return validation_df.select("line_no", "id", "verdict")


def _audit_prices(updates: DataFrame) -> DataFrame:
    old, new = F.col("old"), F.col("new")
    return updates.select(
        new["id"].alias("id"),
        old["price"].alias("old_price"),
        new["price"].alias("new_price"),
        (new["price"] - old["price"]).alias("price_delta"),
        (~new["category"].eqNullSafe(old["category"])).alias("moved"),
        timestamp_ntz_literal(DELIVERY_TIME).alias("audited_at"),
    )
