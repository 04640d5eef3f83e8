"""SQL equivalents of the ``catalog_merges`` queries. ``t`` is the target row, ``s`` the source."""

from quietmerge.queries.sql_fragments import (
    STAGED,
    conditional_columns,
    differs,
    prefixed_columns,
)
from quietmerge.queries.tables import (
    CATALOG_COLUMNS,
    CATALOG_TEXT_COLUMNS,
    CATALOG_VALUE_COLUMNS,
)

_FULL_JOIN = "catalog_stored t FULL JOIN source s ON s.id = t.id"


def _outcome_sql(
    target_only_outcome: str, compare_columns: tuple[str, ...] = CATALOG_COLUMNS
) -> str:
    return f"""CASE WHEN t.id IS NULL THEN 'insert' WHEN s.id IS NULL THEN {target_only_outcome}
        WHEN {differs("t", "s", compare_columns)} THEN 'update' ELSE 'skip' END"""


CATALOG_CHANGE_FEED = f"""
WITH {STAGED}
SELECT coalesce(t.id, s.id) AS id, {_outcome_sql("'delete'")} AS op,
    {prefixed_columns("t", "old_", CATALOG_COLUMNS)}, {prefixed_columns("s", "new_", CATALOG_VALUE_COLUMNS)},
    CASE op WHEN 'insert' THEN s.modified WHEN 'update' THEN t.modified END AS new_modified
FROM {_FULL_JOIN}
WHERE op <> 'skip'
"""

CATALOG_MERGE_FULL = f"""
WITH {STAGED}
SELECT coalesce(t.id, s.id) AS id, {_outcome_sql("'delete'")} AS outcome,
    {conditional_columns("s.id IS NULL", "t", "s", CATALOG_VALUE_COLUMNS)},
    if(t.id IS NULL, s.modified, t.modified) AS modified
FROM {_FULL_JOIN}
"""

CATALOG_UPSERT = f"""
WITH {STAGED}
SELECT coalesce(t.id, s.id) AS id, {_outcome_sql("'untouched'")} AS outcome,
    {conditional_columns("s.id IS NULL", "t", "s", CATALOG_VALUE_COLUMNS)},
    if(t.id IS NULL, s.modified, t.modified) AS modified
FROM {_FULL_JOIN}
"""

CATALOG_UPSERT_STAMPED = f"""
WITH {STAGED}
SELECT coalesce(t.id, s.id) AS id, {_outcome_sql("'untouched'", CATALOG_VALUE_COLUMNS)} AS outcome,
    {conditional_columns("s.id IS NULL", "t", "s", CATALOG_VALUE_COLUMNS)},
    if(outcome IN ('insert', 'update'), TIMESTAMP '2024-03-01 04:00:00', t.modified) AS modified
FROM {_FULL_JOIN}
"""

CATALOG_SYNC_COLUMNS = f"""
WITH {STAGED}
SELECT t.id, {_outcome_sql("'untouched'", CATALOG_TEXT_COLUMNS)} AS outcome,
    {conditional_columns("s.id IS NULL", "t", "s", CATALOG_TEXT_COLUMNS)}, t.category, t.price, t.modified
FROM catalog_stored t LEFT JOIN source s ON s.id = t.id
"""

CATALOG_UPDATE_COLLATED = f"""
WITH {STAGED}
SELECT t.id,
    CASE WHEN lower(rtrim(t.field1, ' ')) IS DISTINCT FROM lower(rtrim(s.field1, ' '))
            OR lower(rtrim(t.field2, ' ')) IS DISTINCT FROM lower(rtrim(s.field2, ' '))
            OR {differs("t", "s", ["category", "price"])} THEN 'update'
        WHEN {differs("t", "s", CATALOG_TEXT_COLUMNS)} THEN 'cosmetic'
        ELSE 'skip' END AS outcome,
    {conditional_columns("outcome = 'update'", "s", "t", CATALOG_VALUE_COLUMNS)}
FROM catalog_stored t JOIN source s ON s.id = t.id
"""

CATALOG_SCOPED_SYNC = f"""
WITH {STAGED},
covered AS (SELECT DISTINCT category, true AS is_covered FROM source)
SELECT coalesce(t.id, s.id) AS id, {_outcome_sql("if(is_covered, 'delete', 'untouched')")} AS outcome,
    t.category AS old_category,
    if(outcome = 'untouched', t.category, s.category) AS new_category
FROM {_FULL_JOIN}
LEFT JOIN covered c ON c.category IS NOT DISTINCT FROM t.category
"""

CATALOG_PARTITION_REWRITE = f"""
WITH {STAGED},
changed AS (
    SELECT coalesce(t.id, s.id) AS changed_id FROM {_FULL_JOIN}
    WHERE {differs("t", "s", ["id", *CATALOG_COLUMNS])}
),
counted AS (
    SELECT category,
        count(*) FILTER (is_stored) AS rows_before,
        count(*) FILTER (NOT is_stored) AS rows_after,
        count(DISTINCT changed_id) AS changes
    FROM (
        SELECT id, category, true AS is_stored FROM catalog_stored
        UNION ALL SELECT id, category, false FROM source
    ) LEFT JOIN changed ON changed_id = id
    GROUP BY category
)
SELECT category,
    CASE WHEN rows_before = 0 THEN 'created' WHEN rows_after = 0 THEN 'removed'
        WHEN changes > 0 THEN 'rewritten' ELSE 'kept' END AS action,
    rows_before, rows_after, changes
FROM counted
"""

CATALOG_UPDATE_AUDIT = f"""
WITH {STAGED}
SELECT t.id, t.price AS old_price, s.price AS new_price, s.price - t.price AS price_delta,
    t.category IS DISTINCT FROM s.category AS moved, TIMESTAMP '2024-03-01 04:00:00' AS audited_at
FROM catalog_stored t JOIN source s ON s.id = t.id
WHERE {differs("t", "s", CATALOG_COLUMNS)}
"""

CATALOG_INSERT_STRICT = """
SELECT line_no, id,
    CASE WHEN id IS NULL THEN 'null_key'
        WHEN id IN (SELECT id FROM catalog_stored) THEN 'exists'
        WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'repeated'
        ELSE 'accepted' END AS verdict
FROM catalog_staged
"""

CATALOG_TABLE_WRITE_BACK = f"""
WITH changes AS ({CATALOG_CHANGE_FEED}),
written AS (
    SELECT old_category AS category FROM changes WHERE op <> 'insert'
    UNION SELECT new_category FROM changes WHERE op <> 'delete'
)
SELECT * EXCLUDE (outcome),
    EXISTS (FROM written WHERE written.category IS NOT DISTINCT FROM merged.category)
        AS partition_written
FROM ({CATALOG_MERGE_FULL}) merged WHERE outcome <> 'delete'
"""
