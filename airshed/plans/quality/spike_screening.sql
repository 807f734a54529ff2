SELECT
    site_id, parameter_code, poc, dateon, ugm3 AS value, month_median,
    median(abs(ugm3 - month_median)) OVER (PARTITION BY monitor_month) AS month_mad
FROM (
    SELECT
        *,
        (site_id, parameter_code, poc, year, month(dateon)) AS monitor_month,
        median(ugm3) OVER (PARTITION BY monitor_month) AS month_median,
        count(*) OVER (PARTITION BY monitor_month) AS n
    FROM hourly
)
QUALIFY n >= 24 AND month_mad > 1e-9 AND abs(ugm3 - month_median) > 6 * 1.4826e0 * month_mad
