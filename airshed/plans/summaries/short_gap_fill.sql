WITH spans AS (
    SELECT
        *,
        lead(value) OVER in_time AS next_value,
        date_diff('hour', clock_hour, lead(clock_hour) OVER in_time) AS span
    FROM site_hours
    WINDOW in_time AS (PARTITION BY site_id, parameter_code ORDER BY clock_hour)
)
SELECT site_id, parameter_code, clock_hour AS dateon, value, false AS is_filled FROM site_hours
UNION ALL
SELECT site_id, parameter_code, clock_hour + to_hours(step), (value * (span - step) + next_value * step) / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM spans WHERE span BETWEEN 2 AND 4)
