WITH RECURSIVE passes AS (
    SELECT site_id, parameter_code, list(ugm3) AS kept, 0 AS pass FROM hourly GROUP BY site_id, parameter_code
    UNION ALL
    SELECT site_id, parameter_code, remaining, pass + 1
    FROM (
        SELECT *, [value FOR value IN kept IF abs(value - mean) <= reach] AS remaining
        FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 1e-9 AS reach FROM passes)
    )
    WHERE len(remaining) < len(kept)
)
SELECT
    site_id, parameter_code, max(len(kept)) AS n_readings, min(len(kept)) AS n_kept,
    arg_max(list_avg(kept), pass) AS baseline, max(pass) AS n_rounds
FROM passes
GROUP BY ALL
