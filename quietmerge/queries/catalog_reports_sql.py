"""SQL equivalents of the ``catalog_reports`` queries. ``t`` is the target row, ``s`` the source."""

from quietmerge.queries.sql_fragments import STAGED, conditional_columns, differs
from quietmerge.queries.tables import (
    CATALOG_COLUMNS,
    CATALOG_TEXT_COLUMNS,
    CATALOG_VALUE_COLUMNS,
)

_AS_TEXT = dict.fromkeys(CATALOG_VALUE_COLUMNS, "CAST({} AS VARCHAR)") | {
    "modified": "strftime({}, '%Y-%m-%d %H:%M:%S.%f')"
}

_COMPARISONS = {
    "default": differs("t", "s", CATALOG_COLUMNS),
    "ignore_modified": differs("t", "s", CATALOG_VALUE_COLUMNS),
    "ignore_case": f"""(lower(t.field1) IS DISTINCT FROM lower(s.field1)
        OR lower(t.field2) IS DISTINCT FROM lower(s.field2)
        OR {differs("t", "s", ["category", "price", "modified"])})""",
    "plain_inequality": f"""coalesce(
        {" OR ".join(f"t.{name} <> s.{name}" for name in CATALOG_COLUMNS)}, false)""",
}


def _changed_cells_sql(name: str, cast_template: str) -> str:
    return f"""
SELECT t.id, '{name}' AS column_name,
    {cast_template.format(f"t.{name}")} AS old_value, {cast_template.format(f"s.{name}")} AS new_value
FROM catalog_stored t JOIN source s ON s.id = t.id
WHERE {differs("t", "s", [name])}
"""


def _null_transition_sql(name: str) -> str:
    return f"""CASE WHEN t.{name} IS NOT DISTINCT FROM s.{name} THEN 'same'
        WHEN s.{name} IS NULL THEN 'to_null' ELSE 'from_null' END AS {name}_change"""


def _dry_run_sql(setting: str, run: int) -> str:
    is_update = _COMPARISONS[setting]
    first_merge_sql = f"""(
    SELECT s.id, {conditional_columns(f"t.id IS NULL OR {is_update}", "s", "t", CATALOG_VALUE_COLUMNS)},
        if(t.id IS NULL, s.modified, t.modified) AS modified
    FROM source s LEFT JOIN catalog_stored t ON t.id = s.id
)"""
    return f"""
SELECT '{setting}' AS setting, {run} AS run,
    count(*) FILTER (t.id IS NULL) AS inserts,
    count(*) FILTER (t.id = s.id AND {is_update}) AS updates,
    count(*) FILTER (s.id IS NULL) AS deletes,
    count(*) FILTER (t.id = s.id AND NOT {is_update}) AS skips
FROM {"catalog_stored" if run == 1 else first_merge_sql} t FULL JOIN source s ON s.id = t.id
"""


CATALOG_CHANGED_CELLS = f"WITH {STAGED}" + "UNION ALL".join(
    _changed_cells_sql(name, cast_template) for name, cast_template in _AS_TEXT.items()
)

CATALOG_MISSED_NULL_CHANGES = f"""
WITH {STAGED}
SELECT t.id, {_null_transition_sql("field1")}, {_null_transition_sql("field2")}
FROM catalog_stored t JOIN source s ON s.id = t.id
WHERE {differs("t", "s", CATALOG_TEXT_COLUMNS)}
    AND (t.field1 <> s.field1 OR t.field2 <> s.field2) IS NOT TRUE
"""

CATALOG_MERGE_REPORT = f"WITH {STAGED}" + "UNION ALL".join(
    _dry_run_sql(setting, run) for setting in _COMPARISONS for run in (1, 2)
)
