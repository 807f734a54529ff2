SELECT
    site_id, parameter_code, poc, obs_date, hourly_mean, daily_mean,
    CASE
        WHEN daily_mean IS NULL THEN 'hourly_only'
        WHEN hourly_mean IS NULL THEN 'daily_only'
        WHEN abs(hourly_mean - daily_mean) <= 0.05e0 * abs(daily_mean) + 1e-9 THEN 'agree'
        ELSE 'differ'
    END AS status
FROM (SELECT site_id, parameter_code, poc, obs_date, avg(ugm3) AS hourly_mean FROM hourly GROUP BY ALL)
FULL JOIN (
    SELECT site_id, parameter_code, poc, obs_date, avg(ugm3) AS daily_mean
    FROM daily
    SEMI JOIN hourly USING (site_id, parameter_code, poc)
    GROUP BY ALL
) USING (site_id, parameter_code, poc, obs_date)
