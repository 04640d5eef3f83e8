"""SQL equivalents of the ``stock_history`` queries. ``o`` and ``n`` alias the old and new state."""

from quietmerge.queries.sql_fragments import (
    BY_STOCK_KEY,
    STOCK_VERSIONS,
    prefixed_columns,
    stock_trace,
)
from quietmerge.queries.tables import STOCK_VALUE_COLUMNS

_INTERVALS_CTE = f"""{stock_trace(from_levels=True)},
intervals AS (
    SELECT depot_id, product_id, state, written_at AS held_from,
        coalesce(lead(written_at) OVER ({BY_STOCK_KEY}), 'infinity'::TIMESTAMP) AS held_until
    FROM events
)"""


def _rows_as_of_sql(as_of: str) -> str:
    return f"""(FROM intervals
    WHERE held_from <= '{as_of}' AND held_until > '{as_of}' AND state IS NOT NULL)"""


STOCK_HISTORY = f"""
WITH {STOCK_VERSIONS}
SELECT depot_id, product_id,
    row_number() OVER (PARTITION BY depot_id, product_id ORDER BY valid_from, write_id) AS version,
    write_id, on_hand, reserved, shelf, valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions
"""

STOCK_HISTORY_LATE_REPAIR = f"""
WITH all_writes AS (FROM stock_writes),
o AS (
    WITH stock_writes AS (FROM all_writes WHERE arrived_at < '2024-03-22'), {STOCK_VERSIONS}
    FROM versions
),
n AS (WITH {STOCK_VERSIONS} FROM versions)
SELECT write_id, depot_id, product_id,
    CASE WHEN o.write_id IS NULL THEN 'insert' WHEN n.write_id IS NULL THEN 'delete'
        ELSE 'update' END AS op,
    valid_from, o.valid_to AS old_valid_to, n.valid_to AS new_valid_to
FROM o FULL JOIN n USING (write_id, depot_id, product_id, valid_from)
WHERE op <> 'update' OR o.valid_to IS DISTINCT FROM n.valid_to
"""

STOCK_AS_OF = f"""
WITH {STOCK_VERSIONS}
SELECT * EXCLUDE (write_id) FROM versions
WHERE valid_from <= '2024-03-15' AND (valid_to IS NULL OR valid_to > '2024-03-15')
"""

STOCK_NET_CHANGES = f"""
WITH {_INTERVALS_CTE}
SELECT depot_id, product_id,
    CASE WHEN o.state IS NULL THEN 'insert' WHEN n.state IS NULL THEN 'delete'
        ELSE 'update' END AS op,
    {prefixed_columns("o.state", "old_", STOCK_VALUE_COLUMNS)}, {prefixed_columns("n.state", "new_", STOCK_VALUE_COLUMNS)}
FROM {_rows_as_of_sql("2024-03-08")} o
FULL JOIN {_rows_as_of_sql("2024-03-22")} n USING (depot_id, product_id)
WHERE o.state IS DISTINCT FROM n.state
"""

ORDER_STOCK_AS_OF = f"""
WITH {_INTERVALS_CTE}
SELECT entry_id, state IS NOT NULL AS found, state.on_hand, state.reserved, state.shelf
FROM order_entries e
ASOF LEFT JOIN (FROM intervals WHERE held_from < held_until) i
    ON i.depot_id = e.depot_id AND i.product_id = e.product_id AND ordered_at >= held_from
"""

STOCK_DAILY_CLOSING = f"""
WITH {_INTERVALS_CTE},
days AS (SELECT DISTINCT written_at::DATE AS day FROM stock_writes),
closing AS (
    SELECT depot_id, day, if(held_from < day + 1 AND held_until >= day + 1, state, NULL) AS state
    FROM intervals, days
)
SELECT depot_id, day, count(state) AS stocked_keys,
    coalesce(sum(state.on_hand), 0)::BIGINT AS total_on_hand,
    count(*) FILTER (state.on_hand <= 0) AS out_of_stock
FROM closing GROUP BY depot_id, day
"""
