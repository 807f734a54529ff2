-- Every window of every item against every position of every document, without fingerprints.
WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), windows AS (
    SELECT DISTINCT id AS item_id, n, array_to_string(words[first:first + n - 1], ' ') AS passage
    FROM (SELECT id, words, least(13, len(words)) AS n, unnest(range(1, len(words) - n + 2)) AS first
          FROM texts WHERE kind = 'item' AND len(words) > 0)
), occurrences AS (
    SELECT id, item_id, first, n
    FROM (SELECT id, n, unnest(range(1, len(words) - n + 2)) AS first,
                 unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS passage
          FROM texts, (SELECT DISTINCT n FROM windows) WHERE kind = 'document')
    JOIN windows USING (n, passage)
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM (SELECT id, item_id, unnest(range(first, first + n)) AS place FROM occurrences) GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE kind = 'document'
