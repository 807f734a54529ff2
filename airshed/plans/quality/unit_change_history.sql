WITH counts AS (
    SELECT site_id, parameter_code, poc, obs_date, short_unit, count(*) AS n
    FROM factored
    WHERE time_average = 'hourly' AND dateon IS NOT NULL AND short_unit IS NOT NULL
    GROUP BY ALL
),
dates AS (
    SELECT * FROM counts
    QUALIFY row_number() OVER (PARTITION BY site_id, parameter_code, poc, obs_date ORDER BY n DESC, short_unit) = 1
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY site_id, parameter_code, poc ORDER BY obs_date DESC) AS from_end,
        from_end - row_number() OVER (PARTITION BY site_id, parameter_code, poc, short_unit ORDER BY obs_date DESC)
            AS run
    FROM dates
)
SELECT
    site_id, parameter_code, poc, min(obs_date) AS first_date, max(obs_date) AS last_date, short_unit,
    count(*) AS n_days, min(from_end) = 1 AS is_current
FROM runs
GROUP BY site_id, parameter_code, poc, short_unit, run
