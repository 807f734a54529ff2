SELECT parameter_code, site_id, longitude, latitude, dateon, poc, avg(ppb) AS value
FROM located
WHERE time_average = 'hourly' AND k_factor IS NOT NULL
GROUP BY ALL
