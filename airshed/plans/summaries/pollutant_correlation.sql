SELECT
    site_id, a.parameter_code AS parameter_a, b.parameter_code AS parameter_b, count(*) AS n_hours,
    CASE
        WHEN max(a.value) - min(a.value) > 1e-9 AND max(b.value) - min(b.value) > 1e-9 THEN corr(a.value, b.value)
    END AS correlation
FROM site_hours AS a
JOIN site_hours AS b USING (site_id, clock_hour)
WHERE a.parameter_code < b.parameter_code
GROUP BY ALL
HAVING count(*) >= 24
