WITH high AS (
    SELECT
        site_id, dateon, max(ppb) AS peak,
        dateon > lag(dateon) OVER (PARTITION BY site_id ORDER BY dateon) + INTERVAL 3 HOUR AS begins
    FROM factored
    WHERE time_average = 'hourly' AND parameter_code = '44201' AND dateon IS NOT NULL AND ppb - 70 > 1e-9
    GROUP BY site_id, dateon
)
SELECT site_id, min(dateon) AS first_start, max(dateon) AS last_start, count(*) AS n_hours, max(peak) AS peak_ppb
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY site_id ORDER BY dateon) AS episode FROM high)
GROUP BY site_id, episode
