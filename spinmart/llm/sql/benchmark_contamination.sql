-- The words of each document that lie in ten consecutive words of a benchmark item, or in the whole of a shorter one.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), items AS (
    SELECT item_id, words, least(len(words), 10) AS width FROM texts WHERE doc_id IS NULL AND len(words) > 0
), item_windows AS (
    SELECT item_id, unnest([words[place : place + width - 1] FOR place IN range(1, len(words) - width + 2)]) AS wording
    FROM items
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE doc_id IS NOT NULL
), document_windows AS (
    SELECT doc_id, place, width,
           list(word) OVER (PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
               AS wording
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM words)
    QUALIFY len(wording) = width
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT *, unnest(range(place, place + width)) AS hit FROM document_windows JOIN item_windows USING (wording))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
