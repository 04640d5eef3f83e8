"""Reference SQL for the ``notes`` queries. ``t`` is the target row and ``s`` the source row."""

from quietmerge.queries.sql_fragments import (
    conditional_columns,
    differs,
    prefixed_columns,
)

_ASSIGNED_COLUMNS = ("object_id", "column_id", "parent_note_id", "note")
_LAST_ID = "(SELECT coalesce(max(note_id), 0) FROM notes)"

_IMAGES_CTE = f"""old_ids AS (SELECT DISTINCT note_id FROM note_images WHERE side = 'deleted'),
new_images AS (FROM note_images WHERE side = 'inserted'),
proposed AS (
    FROM new_images QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY image_no DESC) = 1
),
inserts AS (
    SELECT *, {_LAST_ID} + row_number() OVER (ORDER BY image_no) AS new_id
    FROM new_images ANTI JOIN old_ids USING (note_id)
    WHERE created IS NOT NULL
)"""

NOTE_APPLY_STATEMENT = f"""
WITH {_IMAGES_CTE}
SELECT t.note_id, {conditional_columns("o.note_id IS NULL", "t", "s", _ASSIGNED_COLUMNS)}, t.created,
    CASE WHEN o.note_id IS NULL THEN 'untouched'
        WHEN {differs("t", "s", [*_ASSIGNED_COLUMNS, "created"])} THEN 'update' ELSE 'skip' END AS outcome
FROM notes t
LEFT JOIN old_ids o ON o.note_id = t.note_id
LEFT JOIN proposed s ON s.note_id = t.note_id
WHERE o.note_id IS NULL OR s.note_id IS NOT NULL
UNION ALL
SELECT new_id, object_id, column_id, parent_note_id, note, created, 'insert' FROM inserts
"""

NOTE_UPDATE_ONLY = f"""
WITH {_IMAGES_CTE}
SELECT t.note_id, {prefixed_columns("s", "", _ASSIGNED_COLUMNS)}, t.created,
    NOT {differs("t", "s", _ASSIGNED_COLUMNS)} AS audit_only
FROM notes t JOIN proposed s ON s.note_id = t.note_id
WHERE {differs("t", "s", [*_ASSIGNED_COLUMNS, "created"])}
"""

_CHANGED_NAMES = ", ".join(
    f"if({differs('t', 's', [name])}, '{name}', NULL)"
    for name in (*_ASSIGNED_COLUMNS, "created")
)

NOTE_STALE_IMAGES = f"""
SELECT image_no, s.note_id, if(t.note_id IS NULL, 'gone', 'changed') AS problem,
    if(t.note_id IS NULL, NULL, concat_ws(',', {_CHANGED_NAMES})) AS changed_columns
FROM note_images s LEFT JOIN notes t ON t.note_id = s.note_id
WHERE side = 'deleted' AND changed_columns IS DISTINCT FROM ''
"""

NOTE_INSERT_IDENTITY = f"""
SELECT {_LAST_ID} + row_number() OVER (ORDER BY sent_at NULLS LAST, row_no) AS note_id,
    sku AS object_id, NULL::BIGINT AS column_id, NULL::BIGINT AS parent_note_id, details AS note,
    TIMESTAMP '2024-03-02 00:00:00' AS created, row_no
FROM source_feeds
"""

NOTE_THREAD_IMPORT = f"""
WITH {_IMAGES_CTE},
drafts AS (SELECT note_id AS draft_id, min(new_id) AS real_id FROM inserts GROUP BY note_id),
linked AS (
    SELECT inserts.*, real_id,
        CASE WHEN parent_note_id IS NULL THEN 'none'
            WHEN parent_note_id IN (SELECT note_id FROM notes) THEN 'stored'
            WHEN real_id IS NOT NULL THEN 'new' ELSE 'dangling' END AS link
    FROM inserts LEFT JOIN drafts ON draft_id = parent_note_id
)
SELECT image_no, note_id AS draft_id, new_id AS note_id,
    if(link = 'new', real_id, parent_note_id) AS parent_note_id, link
FROM linked
"""

NOTE_DELETE_WHERE = """
SELECT note_id, object_id, column_id, parent_note_id, note, created FROM notes
WHERE (created < '2022-09-01' OR (note = '' AND created < '2023-09-01')) IS NOT TRUE
"""

NOTE_CASCADE_DELETE = f"""
WITH RECURSIVE {_IMAGES_CTE},
direct AS (
    SELECT note_id FROM notes SEMI JOIN old_ids USING (note_id) ANTI JOIN new_images USING (note_id)
),
removed AS (
    SELECT note_id, note_id AS cause_id, 0 AS distance FROM direct
    UNION ALL
    SELECT reply.note_id, cause_id, distance + 1
    FROM removed JOIN notes reply ON reply.parent_note_id = removed.note_id
    WHERE reply.note_id NOT IN (SELECT note_id FROM direct)
)
SELECT * FROM removed
"""

NOTE_THREAD_ROLLUP = """
WITH RECURSIVE reached AS (
    SELECT note_id, parent_note_id AS ancestor FROM notes
    UNION
    SELECT reached.note_id, parent_note_id FROM reached JOIN notes ON notes.note_id = ancestor
),
roots AS (
    SELECT note_id, if(parent_note_id IS NULL, 'thread', 'orphan') AS kind FROM notes
    WHERE parent_note_id IS NULL OR parent_note_id NOT IN (SELECT note_id FROM notes)
    UNION ALL
    SELECT note_id, 'cycle' FROM reached GROUP BY note_id HAVING min(ancestor) = note_id
),
members AS (
    SELECT note_id, note_id AS root_id, kind, 0 AS depth FROM roots
    UNION ALL
    SELECT reply.note_id, root_id, kind, depth + 1
    FROM members JOIN notes reply ON reply.parent_note_id = members.note_id
    WHERE reply.note_id <> root_id
)
SELECT root_id, kind, count(*) AS note_count, max(depth) AS max_depth, max(created) AS last_created
FROM members JOIN notes USING (note_id)
GROUP BY root_id, kind
"""

NOTE_IDENTITY_NO_REUSE = f"""
WITH {_IMAGES_CTE},
final AS (
    SELECT note_id, {", ".join(_ASSIGNED_COLUMNS)}, created FROM notes WHERE created < '2024-02-01'
    UNION ALL
    SELECT new_id + count(*) OVER (), {", ".join(_ASSIGNED_COLUMNS)}, created FROM inserts
)
SELECT *, coalesce(parent_note_id NOT IN (SELECT note_id FROM final), false) AS orphan FROM final
"""
