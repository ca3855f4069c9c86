WITH texts AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
passages AS (
    SELECT item_id, least(len(words), 10) AS width, unnest([
        array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))
    ]) AS passage
    FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
),
windows AS (
    SELECT doc_id, start, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, width ORDER BY start ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS passage
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts),
        (SELECT DISTINCT width FROM passages)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM windows JOIN passages USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
