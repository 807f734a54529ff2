SELECT
    site_id, parameter_code, isodow(clock_hour) >= 6 AS is_weekend, hour(clock_hour)::INT AS hour,
    count(*) AS n_days, avg(value) AS mean_value, median(value) AS median_value
FROM site_hours
GROUP BY ALL
