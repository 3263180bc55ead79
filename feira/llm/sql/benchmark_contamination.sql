-- The words of each document that lie in ten consecutive words of a benchmark item, or in a whole shorter item.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, width, unnest(generate_series(1, len(words) - width + 1)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN generate_series(1, len(words) - width + 1)])
            AS phrase
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hit AS (
    SELECT own.id, item.id::VARCHAR AS item_id, unnest(range(own.place, own.place + own.width)) AS word
    FROM runs own JOIN runs item USING (phrase) WHERE item.is_item AND NOT own.is_item
), summed AS (
    SELECT id, count(DISTINCT word) AS hits, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hit GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits IS NOT NULL AS contaminated
FROM texts LEFT JOIN summed USING (id) WHERE NOT is_item
