"""Refreshes of materialized rollups and views that write only the rows whose values changed.

An order's latest entry supersedes its earlier ones and may cancel it. Order rollups are first
built from the entries loaded before ``LAST_REFRESH``. The refresh reads all entries but
recomputes only the groups affected by the newer ones.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quietmerge.functions.compare import ChangeDetector
from quietmerge.functions.text import upper_case
from quietmerge.functions.times import timestamp_ntz_literal, seconds_between
from quietmerge.operators.feeds import latest_per_key
from quietmerge.operators.join_view import JoinView
from quietmerge.operators.keyed import UPDATE, KeyedTable, flatten_new_values
from quietmerge.operators.merge import merge
from quietmerge.operators.rollup import Rollup, pivot_sums_by_slot
from quietmerge.operators.skew import lookup
from quietmerge.plans.sync import sync_delivery
from quietmerge.plans.views import (
    refresh_join_incrementally,
    refresh_rollup_incrementally,
    refresh_groups,
    refresh_join_view,
    refresh_rollup,
)
from quietmerge.plans.write_log import merge_writes
from quietmerge.queries.tables import (
    IS_ACTIVE_ORDER,
    STOCK_KEY,
    STOCK_LOG_SPEC,
    SYNC_INTERVAL_HOURS,
    by_product,
    keyed,
    read,
    read_staged_catalog,
    create_scratch_copy,
)
from quietmerge.sources.layout import Layout
from quietmerge.sources.scratch import materialize, create_scratch_folder
from quietmerge.sources.table import WriteResult, StoredTable
from quietmerge.spec import TableSpec

LAST_REFRESH = datetime(2024, 3, 27)

FIRST_SLOT = datetime(2024, 3, 1)
SLOT_LENGTH = timedelta(hours=SYNC_INTERVAL_HOURS)
SLOT_NAMES = [
    f"{FIRST_SLOT + index * SLOT_LENGTH:%Y.%m.%d %Hh}" for index in range(168)
]

CUSTOMER_ORDERS = Rollup(
    keys=["customer_id"],
    figures={
        "order_count": "count(*)",
        "total": "sum(amount)",
        "last_ordered_at": "max(ordered_at)",
    },
)
DAILY_SALES = Rollup(
    keys=["day", "product_id"],
    figures={
        "order_count": "count(*)",
        "customers": "count(DISTINCT customer_id)",
        "total": "sum(amount)",
    },
)
CATEGORY_PRICES = Rollup(
    keys=["category"],
    figures={
        "products": "count(*)",
        "min_price": "min(price)",
        "max_price": "max(price)",
        "price_sum": "sum(price)",
    },
    null_groups=True,
)
SALES_MART = Rollup(
    keys=["category", "state_abbrev"], figures=DAILY_SALES.figures, null_groups=True
)
STOCK_VALUE = JoinView(
    keys=STOCK_KEY,
    foreign_key={"product_id": "id"},
    values={
        "field1": "field1",
        "category": "category",
        "stock_value": "on_hand * price",
    },
)


def customer_rollup_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the per-customer rollup; return each customer's outcome and new aggregates."""
    path = f"{create_scratch_folder(spark, 'job')}/customer_orders"
    entries = _load_order_entries(spark, sf_dir, "customer_id", "amount", "ordered_at")
    # Partition by last order date so inactive customers land in partitions that rarely change.
    layout = Layout.by_period("day", "last_ordered_at")
    groups = _all_groups(_store_and_refresh(path, CUSTOMER_ORDERS, entries, layout))
    return groups.select("customer_id", "outcome", *CUSTOMER_ORDERS.figures)


def daily_rollup_late_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh daily sales after late, corrected and cancelled orders; return the changed groups."""
    path = f"{create_scratch_folder(spark, 'job')}/daily_sales"
    layout = Layout.by_value("day")
    entries = _load_order_entries(
        spark, sf_dir, "date(ordered_at) day", "product_id", "customer_id", "amount"
    )
    result = _store_and_refresh(path, DAILY_SALES, entries, layout)
    return flatten_new_values(
        result.changes, DAILY_SALES.keys, list(DAILY_SALES.figures)
    )


def wide_rollup_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh a pivot table of units per product, one column per four-hour slot over four weeks.

    Returns one row per updated product: the changed slot count and the first and last changed slot.
    """
    entries = _load_order_entries(spark, sf_dir, "product_id", "ordered_at", "quantity")
    initial_units = _units_by_slot(
        _live_orders(entries.where(~_is_since_last_refresh("loaded_at")))
    )
    path = f"{create_scratch_folder(spark, 'job')}/units_by_slot"
    spec = TableSpec(["product_id"])
    target = StoredTable.create(
        path, initial_units, spec, by_product(spark), validate=False
    )

    product_rollup = Rollup(spec.keys, {})
    new_entries = entries.where(_is_since_last_refresh("loaded_at"))
    affected_products, relevant_entries = product_rollup.touched(
        entries, new_entries, ["order_id"]
    )
    current_units = _units_by_slot(
        product_rollup.within(_live_orders(relevant_entries), affected_products)
    )
    merged = merge(
        target.matching(affected_products),
        current_units,
        delete_missing=True,
        validate=False,
    )
    result = target.write(merged)

    changed_slots = ChangeDetector.over(target.schema, SLOT_NAMES).changed_columns()
    return (
        result.changes.where(F.col("op") == UPDATE)
        .select("new.product_id", changed_slots.alias("slots"))
        .select(
            "product_id",
            F.size("slots").alias("changed_slots"),
            F.element_at("slots", 1).alias("first_slot"),
            F.element_at("slots", -1).alias("last_slot"),
        )
    )


def category_rollup_after_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync the catalog, then refresh the price rollup for the affected categories."""
    catalog = create_scratch_copy(keyed(spark, sf_dir, "catalog_stored"))
    path = f"{catalog.path}_by_category"
    refresh_rollup_incrementally(path, CATEGORY_PRICES, catalog)
    sync_result = sync_delivery(
        catalog.path, read(spark, sf_dir, "catalog_staged"), delete_missing=True
    )
    groups = _all_groups(
        refresh_rollup_incrementally(path, CATEGORY_PRICES, sync_result.table)
    )
    return groups.select("category", "outcome", *CATEGORY_PRICES.figures)


def stock_view_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the stock-catalog join view after a catalog sync; return the changed rows."""
    catalog_columns = ["field1", "category", "price"]
    stock = read(spark, sf_dir, "stock_levels")
    catalog = keyed(spark, sf_dir, "catalog_stored").narrowed(catalog_columns)
    path = f"{create_scratch_folder(spark, 'job')}/stock_value"
    view = STOCK_VALUE.of(stock, catalog.rows)
    StoredTable.create(
        path, view, STOCK_VALUE.spec, Layout.by_value("category"), validate=False
    )

    source = read_staged_catalog(spark, sf_dir, catalog_columns)
    merged = merge(catalog, source, delete_missing=True, validate=False)
    result = refresh_join_view(path, STOCK_VALUE, stock, merged.changes)
    return flatten_new_values(result.changes, STOCK_KEY, list(STOCK_VALUE.values))


def stock_view_fact_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the join view after stock writes, then again after more writes and a catalog sync.

    Returns the changed view rows, tagged with their ``refresh`` number.
    """
    levels = read(spark, sf_dir, "stock_levels").select(*STOCK_KEY, "on_hand", "row_no")
    levels = latest_per_key(levels, STOCK_KEY, ["row_no"]).drop("row_no")
    stock = create_scratch_copy(
        KeyedTable(levels, TableSpec(STOCK_KEY), "stock_levels")
    )
    catalog = create_scratch_copy(keyed(spark, sf_dir, "catalog_stored"))
    path = f"{stock.path}_value"
    log_spec = replace(STOCK_LOG_SPEC, values=["on_hand"])
    refresh_join_incrementally(
        path, STOCK_VALUE, stock, catalog, Layout.by_value("category")
    )

    writes = read(spark, sf_dir, "stock_writes").drop("writer", "reserved", "shelf")
    first_batch = latest_per_key(
        writes.where(~_is_since_last_refresh("arrived_at")), STOCK_KEY, log_spec.order
    )
    stock = merge_writes(stock, materialize(first_batch), log_spec).table
    first_refresh = refresh_join_incrementally(path, STOCK_VALUE, stock, catalog)

    second_batch = latest_per_key(writes, STOCK_KEY, log_spec.order).where(
        _is_since_last_refresh("arrived_at")
    )
    stock = merge_writes(stock, materialize(second_batch), log_spec).table
    sync_result = sync_delivery(
        catalog.path, read(spark, sf_dir, "catalog_staged"), delete_missing=True
    )
    second_refresh = refresh_join_incrementally(
        path, STOCK_VALUE, stock, sync_result.table
    )

    def tag_changes(refresh_number: int, result: WriteResult) -> DataFrame:
        changes = flatten_new_values(
            result.changes, STOCK_KEY, list(STOCK_VALUE.values)
        )
        return changes.select(F.lit(refresh_number).alias("refresh"), "*")

    return tag_changes(1, first_refresh).union(tag_changes(2, second_refresh))


def sales_mart_restate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh sales by category and state after new orders, a catalog sync and state code fixes.

    Historical orders are restated under their current category and state. Returns every group
    with its outcome.
    """
    path = f"{create_scratch_folder(spark, 'job')}/sales_mart"
    entries = _load_order_entries(spark, sf_dir, "product_id", "customer_id", "amount")
    catalog = read(spark, sf_dir, "catalog_stored")
    addresses = read(spark, sf_dir, "customer_addresses")
    initial_facts = _build_sales_facts(
        entries.where(~_is_since_last_refresh("loaded_at")), catalog, addresses
    )
    refresh_rollup(path, SALES_MART, initial_facts, Layout.by_value("category"))

    normalized_addresses = addresses.withColumn(
        "state_abbrev", upper_case(F.col("state_abbrev"))
    )
    current_facts = _build_sales_facts(
        entries, read_staged_catalog(spark, sf_dir, ["category"]), normalized_addresses
    )
    groups = _all_groups(refresh_rollup(path, SALES_MART, current_facts))
    return groups.select(*SALES_MART.keys, "outcome", *SALES_MART.figures)


def _load_order_entries(
    spark: SparkSession, sf_dir: str, *extra_exprs: str
) -> DataFrame:
    entries = read(spark, sf_dir, "order_entries")
    return entries.selectExpr(
        "order_id", "entry_id", "cancelled", "loaded_at", *extra_exprs
    )


def _is_since_last_refresh(timestamp_column: str) -> Column:
    return F.col(timestamp_column) >= timestamp_ntz_literal(LAST_REFRESH)


def _live_orders(entries: DataFrame) -> DataFrame:
    latest = latest_per_key(entries.drop("loaded_at"), ["order_id"], ["entry_id"])
    return latest.where(IS_ACTIVE_ORDER)


def _store_and_refresh(
    path: str, rollup: Rollup, entries: DataFrame, layout: Layout
) -> WriteResult:
    refresh_rollup(
        path,
        rollup,
        _live_orders(entries.where(~_is_since_last_refresh("loaded_at"))),
        layout,
    )
    affected_groups, relevant_entries = rollup.touched(
        entries, entries.where(_is_since_last_refresh("loaded_at")), ["order_id"]
    )
    return refresh_groups(path, rollup, _live_orders(relevant_entries), affected_groups)


def _build_sales_facts(
    entries: DataFrame, catalog: DataFrame, customers: DataFrame
) -> DataFrame:
    """Enrich active orders with the product category and customer state."""
    categories = catalog.selectExpr("id AS product_id", "category")
    orders = materialize(
        lookup(materialize(_live_orders(entries)), categories, ["product_id"])
    )
    return lookup(
        orders, customers.select("customer_id", "state_abbrev"), ["customer_id"]
    )


def _units_by_slot(orders: DataFrame) -> DataFrame:
    start = timestamp_ntz_literal(FIRST_SLOT)
    ordered_at = F.col("ordered_at")
    elapsed_seconds = F.when(ordered_at >= start, seconds_between(start, ordered_at))
    slot_index = F.floor(elapsed_seconds / SLOT_LENGTH.total_seconds())
    return pivot_sums_by_slot(
        orders, ["product_id"], slot_index, "quantity", SLOT_NAMES
    )


def _all_groups(result: WriteResult) -> DataFrame:
    """Return a refreshed rollup's groups, including deleted groups with null aggregates."""
    deleted_groups = result.deleted().select(*result.table.spec.keys, "outcome")
    return result.outcomes().unionByName(deleted_groups, allowMissingColumns=True)
