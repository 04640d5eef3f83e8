"""DuckDB reference queries for the parts of the corpus query results expressible in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

QUALITY_COUNTS = rf"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest(list_transform(range(1, len(words) - 6),
                                 lambda i: array_to_string(words[i:i + 7], ' '))) AS run
    FROM worded
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT position) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS position FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, {_WORDS} AS words
    FROM (SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                         'abcdefghijklmnopqrstuvwxyz') AS text FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(1, greatest(len(words) - 3, 2)),
                                 lambda i: array_to_string(words[i:i + 4], ' '))) AS run
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(run) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (run) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links ON one = doc_id
), components AS (
    SELECT doc_id, min(origin) AS component_id, count(*) AS component_size FROM reached GROUP BY ALL
)
SELECT doc_id, size AS n_shingles, component_id, component_size
FROM sizes JOIN components USING (doc_id)
"""
