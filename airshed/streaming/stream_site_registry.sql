SELECT
    site_id, longitude, latitude,
    min(received_at) AS first_received, max(received_at) AS last_received, count(*) AS n_rows,
    row_number() OVER (PARTITION BY site_id ORDER BY longitude DESC, latitude DESC) = 1 AS is_chosen
FROM readings
WHERE longitude IS NOT NULL AND latitude IS NOT NULL
GROUP BY site_id, longitude, latitude
