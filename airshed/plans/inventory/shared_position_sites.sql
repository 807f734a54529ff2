SELECT parameter_code, longitude, latitude, list_sort(list(DISTINCT site_id)) AS site_ids, count(*) AS n_rows
FROM readings
WHERE longitude IS NOT NULL AND latitude IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT site_id) > 1
