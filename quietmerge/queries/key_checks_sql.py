"""SQL equivalents of the ``key_checks`` queries."""


def _key_health_sql(table: str, *keys: str) -> str:
    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    return f"""SELECT '{table}' AS table_name, count(*) AS row_count,
        count(*) FILTER ({has_null}) AS null_key_rows,
        row_count - null_key_rows - count(DISTINCT [{", ".join(keys)}]) FILTER (NOT ({has_null}))
            AS surplus_rows
    FROM {table}"""


KEYED_TABLE_PREFLIGHT = f"""
SELECT table_name,
    CASE WHEN null_key_rows > 0 THEN 'null_key' WHEN surplus_rows > 0 THEN 'repeated_key'
        ELSE 'ok' END AS status,
    row_count, null_key_rows, surplus_rows
FROM (
    {_key_health_sql("catalog_stored", "id")}
    UNION ALL {_key_health_sql("catalog_staged", "id")}
    UNION ALL {_key_health_sql("notes", "note_id")}
    UNION ALL {_key_health_sql("stock_levels", "depot_id", "product_id")}
    UNION ALL {_key_health_sql("stock_writes", "depot_id", "product_id")}
)
UNION ALL SELECT 'source_feeds', 'no_key', NULL, NULL, NULL
UNION ALL SELECT 'retired_catalog', 'missing', NULL, NULL, NULL
"""

CATALOG_KEY_VIOLATIONS = """
SELECT delivered_at, id,
    CASE WHEN id IS NULL THEN 'null_key' WHEN variants > 1 THEN 'conflict' ELSE 'copy' END
        AS problem,
    row_count, variants, last_line_no
FROM (
    SELECT delivered_at, id, count(*) AS row_count, max(line_no) AS last_line_no,
        count(DISTINCT struct_pack(field1, field2, category, price, modified)) AS variants
    FROM catalog_snapshots GROUP BY delivered_at, id
)
WHERE id IS NULL OR row_count > 1
"""

COMPOUND_KEY_VIOLATIONS = """
SELECT l_orderkey, l_linenumber,
    if(l_orderkey IS NULL OR l_linenumber IS NULL, 'null_key', 'repeated') AS problem,
    count(*) AS row_count
FROM lineitem GROUP BY l_orderkey, l_linenumber
HAVING l_orderkey IS NULL OR l_linenumber IS NULL OR count(*) > 1
"""

CATALOG_NULL_VIOLATIONS = "\nUNION ALL ".join(
    f"SELECT line_no, '{name}' AS column_name, id FROM catalog_staged WHERE {name} IS NULL"
    for name in ("id", "field1", "price", "modified")
)
