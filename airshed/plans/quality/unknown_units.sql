SELECT time_average, parameter_code, unit_label, count(*) AS n_rows, count(DISTINCT site_id) AS n_sites
FROM factored
WHERE pollutant_name IS NOT NULL AND basis IS NULL
GROUP BY ALL
