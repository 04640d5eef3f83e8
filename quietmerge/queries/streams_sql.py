"""SQL equivalents of the ``streams`` queries, computed as a single batch over all rows."""

from quietmerge.queries.sql_fragments import (
    DELIVERY_CHANGES,
    STOCK_VERSIONS,
    live_orders,
    stock_trace,
)

_ARRIVAL_WINDOW = (
    "PARTITION BY depot_id, product_id, life ORDER BY arrived_at, write_id"
)


def _arrivals_cte(from_levels: bool, is_new_life: str = "false") -> str:
    """Build the CTEs ``arrivals`` (flags late rows) and ``timely`` (flags changes in the rest)."""
    return f"""{stock_trace(from_levels)},
lives AS (
    SELECT *, count(*) FILTER ({is_new_life}) OVER (
        PARTITION BY depot_id, product_id ORDER BY arrived_at, write_id) AS life
    FROM (
        SELECT *, lag(arrived_at) OVER (
            PARTITION BY depot_id, product_id ORDER BY arrived_at, write_id) AS previous_arrival
        FROM events
    )
),
arrivals AS (
    SELECT *, max((written_at, write_id)) OVER ({_ARRIVAL_WINDOW})
        IS DISTINCT FROM (written_at, write_id) AS is_late
    FROM lives
),
timely AS (
    SELECT *, row_number() OVER ({_ARRIVAL_WINDOW}) = 1 AS is_first,
        state IS DISTINCT FROM lag(state) OVER ({_ARRIVAL_WINDOW}) AS is_change
    FROM arrivals WHERE NOT is_late
)"""


STREAM_DROP_NO_OPS = f"""
WITH {_arrivals_cte(from_levels=False)}
SELECT DISTINCT write_id, depot_id, product_id, written_at, op, on_hand, reserved, shelf
FROM stock_writes WHERE write_id IN (SELECT write_id FROM timely WHERE is_first OR is_change)
"""

STREAM_DROP_NO_OPS_EXPIRING = f"""
WITH {_arrivals_cte(from_levels=False, is_new_life="arrived_at > previous_arrival + INTERVAL 24 HOUR")}
SELECT write_id, depot_id, product_id,
    CASE WHEN NOT is_first THEN 'changed' WHEN life = 0 THEN 'first' ELSE 'expired' END AS reason
FROM timely WHERE is_first OR is_change
"""

STREAM_NO_OP_MONITOR = f"""
WITH {_arrivals_cte(from_levels=True)}
SELECT time_bucket(INTERVAL 4 HOUR, arrived_at) AS window_start, writer,
    count(*) FILTER (is_change) AS changes,
    count(*) FILTER (NOT is_change) AS no_ops,
    count(*) FILTER (is_late) AS late
FROM (FROM timely UNION ALL BY NAME FROM arrivals WHERE is_late)
WHERE write_id IS NOT NULL GROUP BY window_start, writer
"""

STREAM_STOCK_APPLY = f"""
WITH {stock_trace(from_levels=True)}
SELECT depot_id, product_id, state.on_hand, state.reserved, state.shelf,
    state.on_hand::BIGINT - state.reserved AS available
FROM events
QUALIFY state IS NOT NULL AND row_number() OVER (
    PARTITION BY depot_id, product_id ORDER BY written_at DESC, write_id DESC) = 1
"""

STREAM_STOCK_HISTORY = f"""
WITH {STOCK_VERSIONS}
SELECT write_id, depot_id, product_id, on_hand, reserved, shelf, valid_from, valid_to FROM versions
"""

STREAM_ROLLUP_REFRESH = f"""
SELECT product_id, count(*) AS order_count, sum(quantity)::BIGINT AS units,
    sum(amount)::DECIMAL(22, 2) AS total
FROM {live_orders()} WHERE product_id IS NOT NULL GROUP BY product_id
"""

STREAM_CATALOG_CHANGES = f"""
WITH {DELIVERY_CHANGES}
SELECT delivered_at, id, op, field1, field2, category, price FROM feed
"""
