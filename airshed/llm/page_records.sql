-- The columns of archived_pages that follow from the pages alone, with SHA-1 recoded from hexadecimal to base 32.
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, i, 5))::INT + 1, 1)
                        FOR i IN range(1, 160, 5)], '') AS payload_digest,
       CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response, page_id) AS refers_to, url, NULL::VARCHAR AS problem
FROM payloads
