"""Reference SQL for the ``rollups`` queries. ``o`` is the old row and ``n`` the recomputed row."""

from itertools import pairwise

from quietmerge.queries.sql_fragments import (
    STAGED,
    differs,
    live_orders,
    prefixed_columns,
)

_EARLIER_ORDERS = live_orders("loaded_at < '2024-03-27'")
_ORDERS = live_orders()


def _rollup_diff_sql(
    template: str,
    old_input: str,
    new_input: str,
    keys: list[str],
    figures: list[str],
    label: str,
) -> str:
    """Build SQL that diffs the results of ``template`` between the old and new ``{input}``."""
    return f"""
SELECT {", ".join(f"coalesce(o.{key}, n.{key}) AS {key}" for key in keys)},
    CASE WHEN o.present IS NULL THEN 'insert' WHEN n.present IS NULL THEN 'delete'
        WHEN {differs("o", "n", figures)} THEN 'update' ELSE 'skip' END AS {label},
    {prefixed_columns("n", "", figures)}
FROM (SELECT *, true AS present FROM ({template.format(input=old_input)})) o
FULL JOIN (SELECT *, true AS present FROM ({template.format(input=new_input)})) n
    ON {" AND ".join(f"o.{key} IS NOT DISTINCT FROM n.{key}" for key in keys)}
"""


_PER_CUSTOMER = """
    SELECT customer_id, count(*) AS order_count, sum(amount)::DECIMAL(22, 2) AS total,
        max(ordered_at) AS last_ordered_at
    FROM {input} WHERE customer_id IS NOT NULL GROUP BY customer_id"""

_PER_DAY_AND_PRODUCT = """
    SELECT ordered_at::DATE AS day, product_id, count(*) AS order_count,
        count(DISTINCT customer_id) AS customers, sum(amount)::DECIMAL(22, 2) AS total
    FROM {input} WHERE ordered_at IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL"""

_PER_CATEGORY = """
    SELECT category, count(*) AS products, min(price) AS min_price, max(price) AS max_price,
        sum(price)::DECIMAL(22, 2) AS price_sum
    FROM {input} GROUP BY category"""

_STOCK_VALUE = """
    SELECT depot_id, product_id, field1, category,
        (on_hand * price::DECIMAL(23, 2))::DECIMAL(23, 2) AS stock_value
    FROM {input}"""

_PER_SLOT = """
    SELECT product_id, strftime(time_bucket(INTERVAL 4 HOUR, ordered_at), '%Y.%m.%d %Hh') AS slot,
        sum(quantity) AS units
    FROM {input}
    WHERE ordered_at >= '2024-03-01' AND ordered_at < '2024-03-29' AND quantity IS NOT NULL
    GROUP BY ALL"""

CUSTOMER_ROLLUP_REFRESH = _rollup_diff_sql(
    _PER_CUSTOMER,
    _EARLIER_ORDERS,
    _ORDERS,
    keys=["customer_id"],
    figures=["order_count", "total", "last_ordered_at"],
    label="outcome",
)

_DAILY_GROUPS = _rollup_diff_sql(
    _PER_DAY_AND_PRODUCT,
    _EARLIER_ORDERS,
    _ORDERS,
    keys=["day", "product_id"],
    figures=["order_count", "customers", "total"],
    label="op",
)

DAILY_ROLLUP_LATE_FACTS = f"{_DAILY_GROUPS} WHERE op <> 'skip'"

_SLOTS = _rollup_diff_sql(
    _PER_SLOT, _EARLIER_ORDERS, _ORDERS, ["product_id", "slot"], ["units"], "op"
)

WIDE_ROLLUP_REFRESH = f"""
SELECT product_id, count(*)::INT AS changed_slots, min(slot) AS first_slot, max(slot) AS last_slot
FROM ({_SLOTS})
WHERE op <> 'skip'
    AND product_id IN (SELECT product_id FROM {_EARLIER_ORDERS})
    AND product_id IN (SELECT product_id FROM {_ORDERS})
GROUP BY product_id
"""

CATEGORY_ROLLUP_AFTER_SYNC = f"WITH {STAGED}" + _rollup_diff_sql(
    _PER_CATEGORY,
    "catalog_stored",
    "source",
    keys=["category"],
    figures=["products", "min_price", "max_price", "price_sum"],
    label="outcome",
)


def _view_diff_sql(old_input: str, new_input: str) -> str:
    keys = ["depot_id", "product_id"]
    value_columns = ["field1", "category", "stock_value"]
    return _rollup_diff_sql(
        _STOCK_VALUE, old_input, new_input, keys, value_columns, "op"
    )


_JOINS = (
    f"stock_levels JOIN {name} ON id = product_id"
    for name in ("catalog_stored", "source")
)

STOCK_VIEW_REFRESH = f"WITH {STAGED} {_view_diff_sql(*_JOINS)} WHERE op <> 'skip'"


def _stock_with_products_sql(write_filter: str, catalog: str) -> str:
    """Build SQL that applies the stock writes matching ``write_filter`` and joins ``catalog``."""
    return f"""(
    FROM (
        SELECT *, '-infinity'::TIMESTAMP AS written_at, row_no AS write_id FROM stock_levels
        UNION ALL BY NAME FROM stock_writes WHERE {write_filter}
    )
    QUALIFY row_number() OVER (
        PARTITION BY depot_id, product_id ORDER BY written_at DESC, write_id DESC) = 1
        AND op IS DISTINCT FROM 'delete'
) JOIN {catalog} ON id = product_id"""


_VIEW_INPUTS = (
    _stock_with_products_sql("false", "catalog_stored"),
    _stock_with_products_sql("arrived_at < '2024-03-27'", "catalog_stored"),
    _stock_with_products_sql("true", "source"),
)

STOCK_VIEW_FACT_REFRESH = f"WITH {STAGED} " + " UNION ALL ".join(
    f"SELECT {refresh_number} AS refresh, * FROM ({_view_diff_sql(old, new)}) WHERE op <> 'skip'"
    for refresh_number, (old, new) in enumerate(pairwise(_VIEW_INPUTS), 1)
)


def _sales_join_sql(orders: str, catalog: str, state_expr: str) -> str:
    return f"""{orders} LEFT JOIN {catalog} ON id = product_id LEFT JOIN (
        SELECT customer_id, {state_expr} AS state_abbrev FROM customer_addresses) USING (customer_id)"""


SALES_MART_RESTATE = f"WITH {STAGED}" + _rollup_diff_sql(
    """SELECT category, state_abbrev, count(*) AS order_count,
        count(DISTINCT customer_id) AS customers, sum(amount)::DECIMAL(22, 2) AS total
    FROM {input} GROUP BY ALL""",
    _sales_join_sql(_EARLIER_ORDERS, "catalog_stored", "state_abbrev"),
    _sales_join_sql(_ORDERS, "source", "upper(state_abbrev)"),
    keys=["category", "state_abbrev"],
    figures=["order_count", "customers", "total"],
    label="outcome",
)
