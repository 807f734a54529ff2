SELECT DISTINCT parameter_code, year, site_id, longitude, latitude
FROM exportable
WHERE time_average = 'daily'
