SELECT parameter_code, site_id, longitude, latitude, dateon, monitor_objective, avg(ugm3) AS value
FROM located
JOIN objectives USING (site_id, parameter_code, poc)
WHERE time_average = 'hourly' AND monitor_objective IS NOT NULL
GROUP BY ALL
