WITH pairs AS (
    SELECT
        a.state_fips, a.value AS x, b.value AS y,
        regr_slope(y, x) OVER (PARTITION BY a.state_fips) AS slope,
        regr_intercept(y, x) OVER (PARTITION BY a.state_fips) AS intercept
    FROM site_days AS a
    JOIN site_days AS b USING (site_id, obs_date)
    WHERE a.parameter_code = '88502' AND b.parameter_code = '88101'
)
SELECT
    state_fips AS state_code, count(*) AS n_pairs, min(slope) AS slope, min(intercept) AS intercept,
    sqrt(avg(pow(y - pairs.slope * x - pairs.intercept, 2))) AS rmse
FROM pairs
GROUP BY ALL
HAVING count(*) >= 10 AND max(x) - min(x) > 1e-9
