"""Reference SQL for the ``source_feeds`` queries. ``t`` is the target and ``s`` the source."""

from quietmerge.queries.sql_fragments import conditional_columns, differs

_PRICE = r"""if(regexp_full_match(price_text, ' *-?[0-9]{1,9}(\.[0-9]+)? *'),
    TRY_CAST(trim(price_text, ' ') AS DECIMAL(12, 2)), NULL)"""

_FEED_RANK = (
    "CASE feed WHEN 'erp' THEN 1 WHEN 'portal' THEN 2 WHEN 'legacy' THEN 3 ELSE 4 END"
)

SOURCE_FEED_CONFORM = f"""
SELECT row_no, sku AS id, title AS field1, details AS field2, NULL::VARCHAR AS category,
    {_PRICE} AS price, NULL::TIMESTAMP AS modified,
    price_text IS NOT NULL AND price IS NULL AS bad_price
FROM source_feeds
"""

SOURCE_FEED_CONFLICTS = f"""
WITH latest AS (
    SELECT * FROM source_feeds WHERE sku IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sku, feed ORDER BY sent_at DESC NULLS LAST, row_no DESC) = 1
),
cells AS (
    SELECT *, first_value(feed) OVER ranked AS winner,
        first_value(cell) OVER ranked AS winning_value
    FROM (
        SELECT sku, feed, 'title' AS column_name, title AS cell FROM latest
        UNION ALL SELECT sku, feed, 'details', details FROM latest
    )
    WINDOW ranked AS (PARTITION BY sku, column_name ORDER BY {_FEED_RANK}, feed)
)
SELECT sku, column_name, count(*) AS feeds, count(DISTINCT [cell]) AS variants, winner,
    winning_value, count(*) FILTER (cell IS DISTINCT FROM winning_value) AS dissenters
FROM cells GROUP BY sku, column_name, winner, winning_value
HAVING variants > 1
"""

MULTI_SOURCE_SYNC = f"""
WITH source AS (
    SELECT sku AS id, feed, title AS field1, details AS field2, {_PRICE} AS price
    FROM source_feeds WHERE sku IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sku ORDER BY {_FEED_RANK}, sent_at DESC NULLS LAST, row_no DESC) = 1
)
SELECT coalesce(t.id, s.id) AS id,
    CASE WHEN t.id IS NULL THEN 'insert' WHEN s.id IS NULL THEN 'untouched'
        WHEN {differs("t", "s", ["field1", "field2", "price"])} THEN 'update'
        ELSE 'skip' END AS outcome,
    feed, {conditional_columns("s.id IS NULL", "t", "s", ["field1", "field2"])}, t.category,
    if(s.id IS NULL, t.price, s.price) AS price
FROM catalog_stored t FULL JOIN source s ON s.id = t.id
"""

CATALOG_SCHEMA_CHANGE = """
WITH source AS (
    SELECT * FROM source_feeds QUALIFY row_number() OVER (PARTITION BY sku ORDER BY row_no DESC) = 1
)
SELECT id,
    CASE WHEN sku IS NULL THEN 'untouched'
        WHEN title IS DISTINCT FROM t.field1 OR colour IS NOT NULL THEN 'update'
        ELSE 'skip' END AS outcome,
    if(sku IS NULL, t.field1, title) AS field1, colour, category,
    price::DECIMAL(14, 4) AS price, modified
FROM catalog_stored t LEFT JOIN source ON sku = id
"""
