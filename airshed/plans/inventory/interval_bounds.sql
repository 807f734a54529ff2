SELECT
    time_average, site_id, parameter_code, poc, dateon, dateoff,
    strftime(dateon, '%m/%d/%Y %H:%M') AS dateon_text,
    strftime(dateoff, '%m/%d/%Y %H:%M') AS dateoff_text,
    year, month(dateon)::INT AS month, day(dateon)::INT AS day, hour(dateon)::INT AS hour
FROM readings
WHERE dateon IS NOT NULL
