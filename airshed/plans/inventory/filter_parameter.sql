SELECT
    pollutant, site_id, parameter_code, poc, date_local, measurement AS value, unit_label,
    coalesce(short_unit, unit_label) AS short_unit
FROM factored
JOIN (
    VALUES ('43218', 'BUTADIENE'), ('43502', 'FORMALDEHYDE'), ('43503', 'ACETALDEHYDE'), ('45201', 'BENZENE')
) AS toxics (parameter_code, pollutant) USING (parameter_code)
WHERE time_average = 'daily'
