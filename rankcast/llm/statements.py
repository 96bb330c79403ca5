"""Reference DuckDB SQL for two of the corpus queries, run against the ``documents`` table.

The queries are deliberately naive and do not scale. They are used to validate the Spark code.
"""

REPEATED_PASSAGES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (
    SELECT doc, place, word, size = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS recurs
    FROM windows
),
marked AS MATERIALIZED (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
),
runs AS (
    SELECT doc, {'start': min(place), 'end': max(place) + 1} AS span, count(*) AS size
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY doc ORDER BY place) AS run
        FROM marked
        WHERE removed
    )
    GROUP BY doc, run
),
gone AS (SELECT doc, sum(size) AS size, list(span ORDER BY span) AS spans FROM runs GROUP BY doc),
kept AS (
    SELECT doc, string_agg(word, ' ' ORDER BY place) AS text
    FROM marked
    WHERE NOT removed
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(size, 0)::BIGINT AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256, coalesce(spans, []) AS removed_spans
FROM docs
LEFT JOIN gone USING (doc)
LEFT JOIN kept USING (doc)
"""

NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
words AS (SELECT doc, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER ahead = 3 OR place = 0
),
sizes AS MATERIALIZED (SELECT doc, count(*) AS size FROM shingles GROUP BY doc),
shared AS (
    SELECT a.doc, b.doc AS other, count(*) AS common
    FROM shingles AS a
    JOIN shingles AS b ON a.shingle = b.shingle AND a.doc <> b.doc
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT shared.doc, other
    FROM shared
    JOIN sizes AS a ON a.doc = shared.doc
    JOIN sizes AS b ON b.doc = other
    WHERE 100 * common >= 90 * (a.size + b.size - common)
),
reached(doc, reached_id) AS (
    SELECT doc, doc_id FROM docs
    UNION
    SELECT other, reached_id FROM reached JOIN links USING (doc)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
       (SELECT min(reached_id) FROM reached WHERE reached.doc = docs.doc) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc = docs.doc) AS n_links
FROM docs
LEFT JOIN sizes USING (doc)
"""
