SELECT
    parameter_code, longitude, latitude,
    strftime(dateon, '%m/%d/%Y %H:%M') AS dateon,
    strftime(dateoff, '%m/%d/%Y %H:%M') AS dateoff,
    pollutant_name AS poll, 'ug/m3' AS units, avg(ugm3) AS value, 'NA' AS qa
FROM located
WHERE time_average = 'daily'
GROUP BY ALL
