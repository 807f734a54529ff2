WITH greatest_values AS (
    SELECT site_id, parameter_code, poc, clock_hour, max(measurement) AS value
    FROM readings
    WHERE time_average = 'hourly' AND dateon IS NOT NULL AND measurement IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT
        *,
        (lag(value) OVER in_time = value AND lag(clock_hour) OVER in_time = clock_hour - INTERVAL 1 HOUR)
            IS NOT TRUE AS begins
    FROM greatest_values
    WINDOW in_time AS (PARTITION BY site_id, parameter_code, poc ORDER BY clock_hour)
),
runs AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY site_id, parameter_code, poc ORDER BY clock_hour) AS run FROM marked
)
SELECT
    site_id, parameter_code, poc, min(clock_hour) AS run_start, max(clock_hour) AS run_end, count(*) AS n_hours, value
FROM runs
GROUP BY site_id, parameter_code, poc, run, value
HAVING count(*) >= 6
