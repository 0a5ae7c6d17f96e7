-- The columns of benchmark_overlap that rest on exact matches, for DuckDB.
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS place,
           unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS place
    FROM windows d JOIN windows i ON d.phrase = i.phrase AND i.is_item AND NOT d.is_item
), totals AS (
    SELECT id, count(DISTINCT place) AS hit, count(DISTINCT item) AS found,
           array_to_string(list_sort(list(DISTINCT item)), ',') AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(found, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE NOT is_item
