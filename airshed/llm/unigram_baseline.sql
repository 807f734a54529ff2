-- The columns of language_model_scores up to base_score. A line break stands for the end token.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), chr(10))) AS token
    FROM (
        -- CRC-32 of the id's digits, one bit at a time.
        SELECT *, xor(4294967295, list_reduce(
            flatten([[((ascii(digit) >> place) & 1)::BIGINT FOR place IN range(8)]
                     FOR digit IN string_split(doc_id::VARCHAR, '')]),
            lambda crc, next: xor(crc >> 1, 3988292384 * xor(crc & 1, next)), 4294967295)) % 7 = 2 AS held_out
        FROM documents)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
