SELECT DISTINCT site_id, parameter_code, poc, dateon, measurement AS value, unit_label, monitor_objective
FROM readings
LEFT JOIN objectives USING (site_id, parameter_code, poc)
WHERE time_average = 'hourly' AND dateon IS NOT NULL
