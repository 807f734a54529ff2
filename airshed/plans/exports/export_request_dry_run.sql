SELECT
    request_id,
    coalesce(reason, IF(n IS NULL, 'empty', 'ok')) AS status,
    IF(reason IS NULL, coalesce(n, 0), NULL) AS n_rows
FROM checked_requests
LEFT JOIN (SELECT request_id, count(*) AS n FROM requested GROUP BY ALL) USING (request_id)
