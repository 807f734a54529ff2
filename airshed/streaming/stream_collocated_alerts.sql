SELECT site_id, parameter_code, dateon, count(*) AS n_instruments, min(mean) AS low_value, max(mean) AS high_value
FROM (SELECT site_id, parameter_code, dateon, poc, avg(ugm3) AS mean FROM hourly GROUP BY ALL)
GROUP BY ALL
HAVING high_value - low_value > 0.2e0 * abs(high_value) + 1e-9
