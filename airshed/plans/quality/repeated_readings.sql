SELECT
    site_id, parameter_code, poc, dateon,
    count(*) AS n_rows,
    count(DISTINCT (measurement, unit_label)) AS n_versions,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM readings
WHERE time_average = 'hourly' AND dateon IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
