SELECT site_id, parameter_code, poc, date_local, measurement AS value, unit_label
FROM readings
WHERE time_average = 'daily' AND regexp_full_match(county_code, '0*(3|15|19)')
