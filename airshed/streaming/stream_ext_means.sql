SELECT parameter_code, site_id, dateon, dateoff, avg(ugm3) AS value, count(ugm3) AS n_values
FROM exportable
WHERE time_average = 'hourly'
GROUP BY ALL
