SELECT
    site_id, parameter_code, poc, month_start,
    sum(n_hours)::BIGINT AS hours_measured,
    count(*) FILTER (n_hours >= 18) AS complete_days,
    hours_measured / (24 * day(last_day(month_start))) AS capture
FROM (
    SELECT
        site_id, parameter_code, poc, obs_date, date_trunc('month', obs_date)::DATE AS month_start,
        count(DISTINCT clock_hour) FILTER (measurement IS NOT NULL) AS n_hours
    FROM readings
    WHERE time_average = 'hourly' AND dateon IS NOT NULL
    GROUP BY ALL
)
GROUP BY site_id, parameter_code, poc, month_start
