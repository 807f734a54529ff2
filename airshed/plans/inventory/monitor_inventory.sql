SELECT
    site_id, parameter_code, poc,
    count(*) FILTER (time_average = 'hourly') AS hourly_rows,
    count(*) FILTER (time_average = 'daily') AS daily_rows,
    min(obs_date) AS first_date,
    max(obs_date) AS last_date,
    line_no IS NOT NULL AS has_record,
    monitor_objective
FROM readings
FULL JOIN objectives USING (site_id, parameter_code, poc)
GROUP BY ALL
