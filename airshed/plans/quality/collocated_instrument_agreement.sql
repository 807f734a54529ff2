WITH instrument_hours AS (
    SELECT
        site_id, parameter_code, poc, clock_hour, avg(ugm3) AS value,
        min(poc) OVER (PARTITION BY site_id, parameter_code) AS lowest_poc
    FROM hourly
    GROUP BY site_id, parameter_code, poc, clock_hour
)
SELECT
    site_id, parameter_code, other.poc, main.poc AS primary_poc,
    count(*) AS n_hours,
    avg(main.value) AS primary_mean,
    avg(other.value) AS other_mean,
    sqrt(avg(pow(other.value - main.value, 2))) AS rms_difference
FROM instrument_hours AS main
JOIN instrument_hours AS other USING (site_id, parameter_code, clock_hour)
WHERE main.poc = main.lowest_poc AND other.poc <> main.poc
GROUP BY ALL
