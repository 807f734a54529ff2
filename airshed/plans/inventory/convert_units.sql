SELECT
    site_id, parameter_code, poc, date_local, time_local, coalesce(short_unit, unit_label) AS short_unit,
    ugm3, ppb, ppb / 1000 AS ppm
FROM factored
WHERE time_average = 'hourly' AND pollutant_name IS NOT NULL
