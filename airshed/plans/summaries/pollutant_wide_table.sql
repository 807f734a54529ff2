SELECT
    site_id,
    dateon,
    avg(ugm3) FILTER (parameter_code = '42101') AS co,
    avg(ugm3) FILTER (parameter_code = '42602') AS no2,
    avg(ugm3) FILTER (parameter_code = '42603') AS nox,
    avg(ugm3) FILTER (parameter_code = '44201') AS o3,
    avg(ugm3) FILTER (parameter_code = '42401') AS so2,
    avg(ugm3) FILTER (parameter_code = '88101') AS pm25_frm,
    avg(ugm3) FILTER (parameter_code = '88502') AS pm25_nonfrm,
    avg(ugm3) FILTER (parameter_code = '81102') AS pm10
FROM hourly
GROUP BY ALL
HAVING coalesce(co, no2, nox, o3, so2, pm25_frm, pm25_nonfrm, pm10) IS NOT NULL
