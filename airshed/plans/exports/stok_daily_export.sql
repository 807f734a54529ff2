SELECT
    parameter_code, site_id, chosen[1] AS longitude, chosen[2] AS latitude,
    year, month(dateon)::INT AS month, day(dateon)::INT AS day, hour(dateon)::INT AS hour,
    avg(ugm3) AS value
FROM (
    SELECT *, max([longitude, latitude]) OVER (PARTITION BY parameter_code, year, site_id) AS chosen
    FROM located
    WHERE time_average = 'daily'
)
GROUP BY ALL
