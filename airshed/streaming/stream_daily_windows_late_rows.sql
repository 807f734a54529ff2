SELECT
    state_fips AS state_code, parameter_code, obs_date,
    count(*) FILTER (on_time) AS n_on_time,
    count(*) FILTER (NOT on_time) AS n_late,
    avg(ugm3) FILTER (on_time) AS mean_value,
    max(ugm3) FILTER (on_time) AS max_value
FROM (SELECT *, coalesce(received_at <= obs_date + INTERVAL 48 HOUR, true) AS on_time FROM hourly)
GROUP BY ALL
