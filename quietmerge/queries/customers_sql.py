"""SQL equivalents of the ``customers`` queries."""

# DuckDB's case mapping is one-to-one, whereas Unicode's default uppercase of ß is SS.
_UPPER_STATE = "upper(replace(state_abbrev, 'ß', 'SS'))"

CUSTOMER_STATE_UPPER = f"""
SELECT customer_id, fixed AS state_abbrev, fixed IS DISTINCT FROM stored AS changed, modified
FROM (SELECT *, state_abbrev AS stored, {_UPPER_STATE} AS fixed FROM customer_addresses)
"""

STATE_ROLLUP_AFTER_FIX = f"""
WITH counted AS (
    SELECT state_abbrev,
        count(*) FILTER (NOT is_fixed) AS old_customers,
        count(*) FILTER (is_fixed) AS new_customers,
        count(DISTINCT city) FILTER (NOT is_fixed) AS old_cities,
        count(DISTINCT city) FILTER (is_fixed) AS new_cities
    FROM (
        SELECT state_abbrev, city, false AS is_fixed FROM customer_addresses
        UNION ALL SELECT {_UPPER_STATE}, city, true FROM customer_addresses
    )
    WHERE state_abbrev IS NOT NULL GROUP BY state_abbrev
)
SELECT state_abbrev,
    CASE WHEN old_customers = 0 THEN 'insert' WHEN new_customers = 0 THEN 'delete'
        WHEN old_customers <> new_customers OR old_cities <> new_cities THEN 'update'
        ELSE 'skip' END AS outcome,
    old_customers, new_customers, old_cities, new_cities
FROM counted
"""
