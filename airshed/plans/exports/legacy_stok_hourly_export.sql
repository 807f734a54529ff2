SELECT
    parameter_code, site_id, longitude, latitude,
    year, month(dateon)::INT AS month, day(dateon)::INT AS day, hour(dateon)::INT AS hour,
    avg(IF(short_unit = 'ng/m3', measurement, ugm3)) AS value
FROM located
WHERE time_average = 'hourly'
GROUP BY ALL
