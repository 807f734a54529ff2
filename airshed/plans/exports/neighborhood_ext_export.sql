SELECT graph_name, parameter_code, site_id, dateon, dateoff, avg(ppb / 1000) AS value
FROM exportable
JOIN members ON member_fips = state_fips
WHERE time_average = 'hourly' AND k_factor IS NOT NULL AND abbr IN (SELECT abbr FROM state_codes WHERE fips = '45')
GROUP BY ALL
