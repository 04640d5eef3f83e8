"""SQL equivalents of the ``catalog_deliveries`` queries. ``o`` is the old row, ``n`` the new."""

from quietmerge.queries.sql_fragments import (
    DELIVERIES,
    DELIVERY_CHANGES,
    differs,
    prefixed_columns,
)
from quietmerge.queries.tables import CATALOG_COLUMNS, CATALOG_VALUE_COLUMNS

_FINAL_STATE = "(FROM states WHERE step = (SELECT max(step) FROM states))"


def _column_churn_sql(name: str) -> str:
    other_columns = [column for column in CATALOG_COLUMNS if column != name]
    return f"""
SELECT '{name}' AS column_name, count(*) AS pairs,
    count(*) FILTER ({differs("o", "n", [name])}) AS changed,
    count(*) FILTER (o.{name} IS NOT NULL AND n.{name} IS NULL) AS to_null,
    count(*) FILTER (o.{name} IS NULL AND n.{name} IS NOT NULL) AS from_null,
    count(*) FILTER ({differs("o", "n", [name])} AND NOT {differs("o", "n", other_columns)}) AS sole_cause
FROM delivered o JOIN delivered n ON n.id = o.id AND n.step = o.step + 1
"""


CATALOG_BACKLOG_RESUME = f"""
WITH {DELIVERY_CHANGES},
last_insert AS (
    SELECT id, modified FROM feed WHERE op = 'insert'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC) = 1
)
SELECT n.id, {prefixed_columns("n", "", CATALOG_VALUE_COLUMNS)},
    if(i.id IS NULL, t.modified, i.modified) AS modified,
    (SELECT max(delivered_at) FROM feed WHERE feed.id = n.id) AS changed_at
FROM {_FINAL_STATE} n
LEFT JOIN last_insert i ON i.id = n.id
LEFT JOIN catalog_stored t ON t.id = n.id
"""

CATALOG_DELIVERY_GUARD = f"""
WITH RECURSIVE {DELIVERIES},
turns AS (
    SELECT delivered_at, row_number() OVER (ORDER BY delivered_at) AS turn,
        count(DISTINCT id) AS ids
    FROM catalog_snapshots GROUP BY delivered_at
    UNION ALL SELECT NULL, 0, count(*) FROM catalog_stored
),
states AS (
    SELECT delivered.*, turn FROM delivered JOIN turns USING (delivered_at)
    UNION ALL BY NAME SELECT *, 0 AS turn FROM catalog_stored
),
shared AS (
    SELECT o.turn AS baseline, n.turn, count(*) AS matched,
        count(*) FILTER ({differs("o", "n", CATALOG_VALUE_COLUMNS)}) AS differing
    FROM states o JOIN states n ON n.id = o.id AND n.turn > o.turn
    GROUP BY o.turn, n.turn
),
compared AS (
    SELECT o.turn AS baseline, n.turn, n.delivered_at, o.ids AS baseline_rows,
        n.ids - coalesce(matched, 0) AS inserts, coalesce(differing, 0) AS updates,
        o.ids - coalesce(matched, 0) AS deletes, coalesce(matched - differing, 0) AS skips,
        n.ids > 0 AND 5 * deletes <= o.ids AS accepted
    FROM turns o JOIN turns n ON n.turn > o.turn
    LEFT JOIN shared ON shared.baseline = o.turn AND shared.turn = n.turn
),
taken AS (
    SELECT 0::BIGINT AS baseline, 1::BIGINT AS turn
    UNION ALL
    SELECT if(accepted, turn, baseline), turn + 1 FROM taken JOIN compared USING (baseline, turn)
)
SELECT delivered_at, accepted, baseline_rows, inserts, updates, deletes, skips
FROM taken JOIN compared USING (baseline, turn)
"""

# Rejected deliveries change no rows, so run the regular backlog query on the accepted ones.
CATALOG_GUARDED_BACKLOG = f"""
WITH accepted_rows AS (
    FROM catalog_snapshots
    WHERE delivered_at IN (SELECT delivered_at FROM ({CATALOG_DELIVERY_GUARD}) WHERE accepted)
)
FROM ({CATALOG_BACKLOG_RESUME.replace("catalog_snapshots", "accepted_rows")})
"""

CATALOG_OVERLAPPING_SYNCS = f"""
WITH {DELIVERIES},
turns AS (
    SELECT delivered_at, step, count(*) AS size,
        CASE WHEN step % 4 = 0 THEN step - 1
            WHEN step % 4 = 3 AND step < max(step) OVER () THEN step + 1 ELSE step END AS turn
    FROM delivered GROUP BY delivered_at, step
)
SELECT delivered_at, if(turn > step, 'superseded', 'applied') AS status,
    if(step % 4 = 2, 2, 1) AS attempts, (turn - 1)::INT AS version,
    coalesce((SELECT arg_max(size, step) FROM turns earlier WHERE earlier.turn < turns.turn),
        (SELECT count(*) FROM catalog_stored)) AS visible_rows,
    0::BIGINT AS torn_rows
FROM turns
"""

CATALOG_ROLL_BACK = f"""
WITH {DELIVERY_CHANGES},
stored AS (
    SELECT * REPLACE (first_value(modified) OVER (PARTITION BY id, life ORDER BY step) AS modified)
    FROM (SELECT *, step - row_number() OVER (PARTITION BY id ORDER BY step) AS life FROM states)
),
merges AS (SELECT count(*) AS total FROM steps)
SELECT coalesce(o.id, n.id) AS id,
    CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete'
        WHEN {differs("o", "n", CATALOG_COLUMNS)} THEN 'update' ELSE 'untouched' END AS outcome,
    {prefixed_columns("n", "", CATALOG_COLUMNS)}
FROM (FROM stored WHERE step = (SELECT total FROM merges)) o
FULL JOIN (FROM stored WHERE step = (SELECT greatest(total - 3, 0) FROM merges)) n ON n.id = o.id
"""

CATALOG_HISTORY = f"""
WITH {DELIVERIES},
unbroken_runs AS (
    SELECT id, field1, field2, category, price,
        min(delivered_at) AS valid_from, max(step) AS last_step
    FROM (
        SELECT *, step - row_number() OVER (
            PARTITION BY id, field1, field2, category, price ORDER BY step) AS run
        FROM delivered
    )
    GROUP BY id, field1, field2, category, price, run
)
SELECT id, valid_from, delivered_at AS valid_to, delivered_at IS NULL AS is_current,
    field1, field2, category, price
FROM unbroken_runs LEFT JOIN steps ON step = last_step + 1
"""

CATALOG_COLUMN_CHURN = f"WITH {DELIVERIES}" + "UNION ALL".join(
    map(_column_churn_sql, CATALOG_COLUMNS)
)

CATALOG_RESTORE = f"""
WITH {DELIVERIES},
present AS (FROM delivered WHERE step = (SELECT max(step) FROM steps)),
wanted AS (
    FROM delivered
    WHERE step = (SELECT max(step) FROM steps WHERE delivered_at <= '2024-03-01 13:00:00')
)
SELECT coalesce(o.id, n.id) AS id,
    CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS op,
    {prefixed_columns("n", "", CATALOG_VALUE_COLUMNS)}
FROM present o FULL JOIN wanted n ON n.id = o.id
WHERE {differs("o", "n", ["id", *CATALOG_VALUE_COLUMNS])}
"""

CATALOG_REPLICA_CATCH_UP = f"""
WITH {DELIVERY_CHANGES}
SELECT e.id, feed_entries,
    CASE WHEN NOT {differs("o", "n", ["id", *CATALOG_VALUE_COLUMNS])} THEN 'none'
        WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS net_op,
    {prefixed_columns("n", "", CATALOG_VALUE_COLUMNS)}
FROM (SELECT id, count(*) AS feed_entries FROM feed GROUP BY id) e
LEFT JOIN catalog_stored o ON o.id = e.id
LEFT JOIN {_FINAL_STATE} n ON n.id = e.id
"""
