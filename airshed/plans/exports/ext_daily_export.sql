SELECT parameter_code, site_id, dateon, dateoff, avg(ugm3) AS value
FROM exportable
WHERE time_average = 'daily'
GROUP BY ALL
