SELECT
    site_id, parameter_code, clock_hour::DATE AS obs_date,
    count(*) AS n_hours, avg(value) AS mean_value, max(value) AS max_value, count(*) >= 18 AS is_complete
FROM site_hours
GROUP BY ALL
