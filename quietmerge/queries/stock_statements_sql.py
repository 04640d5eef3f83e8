"""SQL equivalents of the ``stock_statements`` queries. ``t`` is the target, ``s`` the source."""

from quietmerge.queries.sql_fragments import (
    BY_STOCK_KEY,
    conditional_columns,
    differs,
    stock_trace,
)
from quietmerge.queries.tables import STOCK_VALUE_COLUMNS

_PRECEDING_WRITES_WINDOW = (
    f"{BY_STOCK_KEY} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

STOCK_UPDATE_WHERE = """
SELECT depot_id, product_id,
    CASE WHEN (t.on_hand >= 0 AND t.reserved >= 0) IS NOT TRUE THEN 'untouched'
        WHEN t.on_hand < t.reserved THEN 'update' ELSE 'skip' END AS outcome,
    row_no,
    if(outcome = 'update', t.reserved, t.on_hand) AS on_hand,
    if(outcome = 'update', t.on_hand, t.reserved) AS reserved,
    if(outcome = 'update', t.reserved::BIGINT - t.on_hand, t.available) AS available,
    created
FROM stock_levels t
"""

STOCK_FORMULA_CHANGE = """
SELECT depot_id, product_id, available AS old_available,
    if(on_hand > coalesce(reserved, 0), on_hand::BIGINT - coalesce(reserved, 0), 0) AS new_available
FROM stock_levels WHERE new_available IS DISTINCT FROM available
"""

STOCK_DELETE_BY_KEYS = """
SELECT depot_id, product_id, row_no, on_hand, reserved, shelf, available, created
FROM stock_levels
ANTI JOIN (SELECT depot_id, product_id FROM stock_writes WHERE op = 'delete')
    USING (depot_id, product_id)
"""

STOCK_REKEY = f"""
SELECT depot_id, product_id,
    CASE WHEN t.row_no IS NULL THEN 'insert' WHEN s.row_no IS NULL THEN 'delete'
        WHEN {differs("t", "s", [*STOCK_VALUE_COLUMNS, "created"])} THEN 'update'
        ELSE 'skip' END AS outcome,
    {conditional_columns("s.row_no IS NULL", "t", "s", STOCK_VALUE_COLUMNS)}, coalesce(t.created, s.created) AS created
FROM stock_levels t
FULL JOIN (SELECT * REPLACE (depot_id + 1 AS depot_id) FROM stock_levels) s
    USING (depot_id, product_id)
"""

STOCK_REKEY_CONFLICTS = f"""
SELECT t.depot_id, t.product_id, s.row_no AS moved_row_no, t.row_no AS resident_row_no,
    NOT {differs("t", "s", STOCK_VALUE_COLUMNS)} AS same_values
FROM stock_levels t
JOIN stock_levels s ON s.depot_id - 1 = t.depot_id AND s.product_id = t.product_id
WHERE s.depot_id % 2 <> 0
"""

STOCK_LATEST_PER_KEY = """
SELECT depot_id, product_id, write_id, written_at, op, on_hand, reserved, shelf,
    count(*) OVER (PARTITION BY depot_id, product_id) AS writes
FROM (SELECT DISTINCT * FROM stock_writes)
QUALIFY row_number() OVER (
    PARTITION BY depot_id, product_id ORDER BY written_at DESC, write_id DESC) = 1
"""

STOCK_MERGE_COMPOUND = f"""
WITH merged AS (
    SELECT depot_id, product_id,
        CASE WHEN s.op IS NULL THEN 'untouched' WHEN t.row_no IS NULL THEN 'insert'
            WHEN {differs("t", "s", STOCK_VALUE_COLUMNS)} THEN 'update' ELSE 'skip' END AS outcome,
        t.row_no, {conditional_columns("s.op IS NULL", "t", "s", STOCK_VALUE_COLUMNS)}, t.available, t.created
    FROM stock_levels t FULL JOIN ({STOCK_LATEST_PER_KEY}) s USING (depot_id, product_id)
    WHERE s.op IS DISTINCT FROM 'delete'
)
SELECT * REPLACE (
    coalesce(row_no, (SELECT coalesce(max(row_no), 0) FROM stock_levels)
        + row_number() OVER (PARTITION BY outcome ORDER BY depot_id, product_id)) AS row_no,
    if(outcome IN ('insert', 'update'), on_hand::BIGINT - reserved, available) AS available,
    coalesce(created, TIMESTAMP '2024-04-01 00:00:00') AS created
)
FROM merged
"""

STOCK_LOG_REPLAY = f"""
WITH {stock_trace(from_levels=True)},
met AS (
    SELECT *, coalesce(last_value(
            CASE coalesce(op, 'insert') WHEN 'insert' THEN true WHEN 'delete' THEN false END
            IGNORE NULLS) OVER ({_PRECEDING_WRITES_WINDOW}), false) AS was_present
    FROM events
),
allowed AS (
    SELECT *, op IS NULL OR if(was_present, op IN ('update', 'delete'), op = 'insert') AS is_allowed
    FROM met
),
judged AS (
    SELECT *, CASE WHEN op IS NULL THEN NULL
        WHEN NOT is_allowed THEN if(op IN ('update', 'delete'), 'missed', 'rejected')
        WHEN state IS NOT DISTINCT FROM lag(state) OVER among_allowed THEN 'skipped'
        ELSE 'applied' END AS verdict,
        is_allowed AND lead(true) OVER among_allowed IS NULL AS is_final
    FROM allowed
    WINDOW among_allowed AS (
        PARTITION BY depot_id, product_id, is_allowed ORDER BY written_at, write_id)
)
SELECT depot_id, product_id, count(state) FILTER (is_final) > 0 AS present,
    {", ".join(f"max(state.{name}) FILTER (is_final) AS {name}" for name in STOCK_VALUE_COLUMNS)},
    count(*) FILTER (verdict = 'applied') AS applied,
    count(*) FILTER (verdict = 'skipped') AS skipped,
    count(*) FILTER (verdict = 'missed') AS missed,
    count(*) FILTER (verdict = 'rejected') AS rejected
FROM judged GROUP BY depot_id, product_id HAVING count(write_id) > 0
"""
