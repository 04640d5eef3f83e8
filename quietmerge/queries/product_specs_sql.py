"""Reference SQL for the ``product_specs`` queries."""

_DIFFERENCES = ",\n".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER by_product, '{name}', NULL)"
    for name in ("tags", "attrs", "dims", "weight", "fragile", "launched", "thumb")
)

SPEC_CHANGE_GATE = f"""
SELECT product_id, revision, changed_columns <> '' AS changed, changed_columns
FROM (
    SELECT product_id, revision, concat_ws(',', {_DIFFERENCES}) AS changed_columns
    FROM (SELECT * REPLACE (list_sort(attrs) AS attrs) FROM spec_revisions)
    WINDOW by_product AS (PARTITION BY product_id ORDER BY revision)
    QUALIFY row_number() OVER by_product > 1
)
"""

TAG_LINKS_SYNC = """
WITH tagged AS (
    SELECT product_id, unnest(tags) AS tag, is_first, is_last
    FROM (
        SELECT *, revision = min(revision) OVER by_product AS is_first,
            revision = max(revision) OVER by_product AS is_last
        FROM spec_revisions WINDOW by_product AS (PARTITION BY product_id)
    )
)
SELECT product_id, tag,
    CASE WHEN NOT bool_or(is_first) THEN 'insert' WHEN NOT bool_or(is_last) THEN 'delete'
        ELSE 'skip' END AS outcome
FROM tagged WHERE tag IS NOT NULL AND (is_first OR is_last)
GROUP BY product_id, tag
"""
