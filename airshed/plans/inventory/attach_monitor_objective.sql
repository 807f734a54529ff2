SELECT site_id, parameter_code, poc, date_local, measurement AS value, unit_label, monitor_objective
FROM readings
LEFT JOIN objectives USING (site_id, parameter_code, poc)
WHERE time_average = 'daily'
