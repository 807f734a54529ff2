SELECT
    site_id, parameter_code, poc,
    lag(clock_hour) OVER (PARTITION BY site_id, parameter_code, poc ORDER BY clock_hour) + INTERVAL 1 HOUR AS gap_start,
    clock_hour - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', gap_start, clock_hour) AS missing_hours
FROM (
    SELECT DISTINCT site_id, parameter_code, poc, clock_hour
    FROM readings
    WHERE time_average = 'hourly' AND dateon IS NOT NULL AND measurement IS NOT NULL
)
QUALIFY missing_hours > 0
