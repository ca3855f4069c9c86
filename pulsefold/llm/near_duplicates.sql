WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(
        translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '
    ) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM {{document_words}}
    QUALIFY place = 1 OR place + 3 <= n_words
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY one, other, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS member FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, n_shingles, min(member) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
