"""SQL equivalents of the ``catalog_csv`` queries, parsing each archived record with one regex."""

from quietmerge.queries.sql_fragments import conditional_columns
from quietmerge.queries.tables import (
    CATALOG_COLUMNS,
    CATALOG_TEXT_COLUMNS,
    CATALOG_VALUE_COLUMNS,
)

_COLUMN_NAMES = ("id", *CATALOG_COLUMNS)
_RECORD_PATTERN = ",".join([r'("(?:[^"]|"")*"|[^,"\r\n]*)'] * len(_COLUMN_NAMES))


def _unquote_field_sql(name: str) -> str:
    return rf"""nullif(if(starts_with(field.{name}, '"'), replace(field.{name}[2:-2], '""', '"'),
        nullif(field.{name}, '')), '\N') AS {name}_text"""


_PARSED_CTE = rf"""texts AS (
    SELECT line_no, delivered_at, regexp_full_match(csv_text, '{_RECORD_PATTERN}') AS well_formed,
        {", ".join(map(_unquote_field_sql, _COLUMN_NAMES))}
    FROM (
        SELECT *, regexp_extract(csv_text, '^{_RECORD_PATTERN}$', {list(_COLUMN_NAMES)}) AS field FROM catalog_csv
    )
),
typed AS (
    SELECT *, field1_text AS field1, field2_text AS field2, category_text AS category,
        if(regexp_full_match(id_text, '-?[0-9]+'), TRY_CAST(id_text AS BIGINT), NULL) AS id,
        if(regexp_full_match(price_text, '-?[0-9]{{1,10}}(\.[0-9]{{1,2}})?'),
            TRY_CAST(price_text AS DECIMAL(12, 2)), NULL) AS price,
        if(strftime(TRY_CAST(modified_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = modified_text
            AND length(modified_text) = 19 AND modified_text >= '0001',
            TRY_CAST(modified_text AS TIMESTAMP), NULL) AS modified
    FROM texts
),
parsed AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'shape'
        WHEN id IS NULL THEN 'id'
        WHEN price IS NULL AND price_text IS NOT NULL THEN 'price'
        WHEN modified IS NULL AND modified_text IS NOT NULL THEN 'modified' END AS problem
    FROM typed
)"""

_DELIVERED_CTE = f"""{_PARSED_CTE},
delivered AS (
    SELECT delivered_at, dense_rank() OVER (ORDER BY delivered_at) AS step, {", ".join(_COLUMN_NAMES)}
    FROM parsed WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY delivered_at, id ORDER BY line_no DESC) = 1
)"""

CATALOG_CSV_LOAD = f"""
WITH {_PARSED_CTE}
SELECT line_no, delivered_at, problem,
    {", ".join(f"if(problem IS NULL, {name}, NULL) AS {name}" for name in _COLUMN_NAMES)}
FROM parsed
"""

_IS_UPDATE = "coalesce(t.field1 <> s.field1 OR t.field2 <> s.field2, false)"

CATALOG_CSV_SYNC = f"""
WITH RECURSIVE {_DELIVERED_CTE},
synced AS (
    SELECT 0::BIGINT AS step, id, field1, field2, 0::BIGINT AS updates FROM catalog_stored
    UNION ALL
    SELECT t.step + 1, t.id, {conditional_columns(_IS_UPDATE, "s", "t", CATALOG_TEXT_COLUMNS)},
        t.updates + {_IS_UPDATE}::BIGINT
    FROM synced t LEFT JOIN delivered s ON s.id = t.id AND s.step = t.step + 1
    WHERE t.step < (SELECT max(step) FROM delivered)
)
SELECT id, field1, field2, updates FROM synced QUALIFY step = max(step) OVER ()
"""

CATALOG_CSV_STREAM_SYNC = f"""
WITH {_DELIVERED_CTE},
offers AS (
    SELECT *, struct_pack({", ".join(CATALOG_VALUE_COLUMNS)}) AS offered,
        offered IS DISTINCT FROM lag(offered) OVER by_id AS is_change,
        first_value(modified) OVER by_id AS first_modified
    FROM (FROM delivered UNION ALL BY NAME SELECT *, 0 AS step FROM catalog_stored)
    WINDOW by_id AS (PARTITION BY id ORDER BY step)
)
SELECT id, {", ".join(CATALOG_VALUE_COLUMNS)}, first_modified AS modified,
    max(if(is_change, delivered_at, NULL)) OVER (PARTITION BY id) AS changed_at
FROM offers QUALIFY step = max(step) OVER (PARTITION BY id)
"""

CATALOG_CSV_ROUND_TRIP = f"SELECT {', '.join(_COLUMN_NAMES)} FROM catalog_stored"

_LENIENT_RECORD_PATTERN = (
    ",".join([r'("(?:[^"]|"")*"|[^,"\n]*)'] * len(_COLUMN_NAMES)) + r"\r?"
)

# A multiline record spans from a line with an odd number of quotes to the next such line.
# When consecutive candidates share a boundary line, only every other candidate is kept.
CATALOG_CSV_FILE_SPLIT = f"""
WITH lines AS (
    SELECT row_number() OVER (ORDER BY line_no) AS n, line_text FROM catalog_file_lines
),
edges AS (
    SELECT n AS first_line, lead(n) OVER (ORDER BY n) AS last_line,
        row_number() OVER (ORDER BY n) AS edge
    FROM lines WHERE (length(line_text) - length(replace(line_text, '"', ''))) % 2 = 1
),
candidates AS (
    SELECT first_line, count(*) AS line_count,
        string_agg(line_text, chr(10) ORDER BY n) AS csv_text,
        edge - row_number() OVER (ORDER BY edge) AS chain
    FROM (SELECT *, unnest(range(first_line, last_line + 1)) AS n FROM edges) JOIN lines USING (n)
    GROUP BY first_line, edge HAVING regexp_full_match(csv_text, '{_LENIENT_RECORD_PATTERN}')
),
records AS (
    FROM candidates QUALIFY row_number() OVER (PARTITION BY chain ORDER BY first_line) % 2 = 1
)
SELECT first_line, line_count, true AS well_formed, csv_text FROM records
UNION ALL
SELECT n, 1, regexp_full_match(line_text, '{_LENIENT_RECORD_PATTERN}'), line_text FROM lines
WHERE n NOT IN (SELECT unnest(range(first_line, first_line + line_count)) FROM records)
"""
