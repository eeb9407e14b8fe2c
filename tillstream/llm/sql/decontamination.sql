WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sized AS (
    SELECT *, unnest(IF(doc_id IS NULL, [least(len(words), 10)],
        (SELECT list(DISTINCT least(len(words), 10)) FROM split WHERE doc_id IS NULL))) AS width
    FROM split
), windows AS (
    SELECT doc_id, item_id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM sized
    WHERE width > 0
), hits AS (
    SELECT d.doc_id, CAST(b.item_id AS VARCHAR) AS item, unnest(range(d.start, d.start + d.width)) AS place
    FROM windows AS d
    JOIN windows AS b ON b.phrase = d.phrase AND b.doc_id IS NULL AND d.doc_id IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split
LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
