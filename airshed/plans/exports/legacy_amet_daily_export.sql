SELECT
    parameter_code, longitude, latitude,
    strftime(obs_date, '%m/%d/%Y 00:00') AS dateon,
    strftime(obs_date, '%m/%d/%Y 00:59') AS dateoff,
    pollutant_name AS poll, 'ug/m3' AS units, avg(IF(short_unit = 'ng/m3', measurement, ugm3)) AS value, 'NA' AS qa
FROM located
WHERE time_average = 'daily'
GROUP BY ALL
