WITH monthly AS (
    SELECT site_id, parameter_code, year, month(dateon) AS month, avg(ugm3) AS value FROM daily GROUP BY ALL
)
SELECT
    site_id, parameter_code, count(*) AS n_pairs,
    median((later.value - earlier.value) / (later.year - earlier.year)) AS slope_per_year
FROM monthly AS earlier
JOIN monthly AS later USING (site_id, parameter_code, month)
WHERE earlier.year < later.year
GROUP BY ALL
