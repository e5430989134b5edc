WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
), split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 13) AS width,
        unnest([array_to_string(words[i:i + least(len(words), 13) - 1], ' ')
            FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS run
    FROM split WHERE is_item AND len(words) > 0
), runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM split, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
        FROM runs JOIN windows USING (width, run)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
