SELECT
    parameter_code, year, monitor_objective,
    count(*) AS n_monitors, avg(value) AS mean_value, median(value) AS median_value, max(value) AS max_value
FROM (SELECT site_id, parameter_code, poc, year, avg(ugm3) AS value FROM daily GROUP BY ALL)
LEFT JOIN objectives USING (site_id, parameter_code, poc)
GROUP BY ALL
