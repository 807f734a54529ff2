WITH ozone AS (
    SELECT site_id, clock_hour, avg(ppb) AS value
    FROM factored
    WHERE time_average = 'hourly' AND parameter_code = '44201' AND dateon IS NOT NULL AND ppb IS NOT NULL
    GROUP BY ALL
),
valid_windows AS (
    SELECT site_id, clock_hour - to_hours(back) AS window_start, avg(value) AS mean
    FROM (SELECT *, unnest(range(8)) AS back FROM ozone)
    GROUP BY ALL
    HAVING count(*) >= 6
)
SELECT site_id, window_start::DATE AS obs_date, count(*) AS n_windows, max(mean) AS max_8h_ppb
FROM valid_windows
GROUP BY ALL
