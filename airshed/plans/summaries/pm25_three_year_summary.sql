WITH annual AS (
    SELECT
        site_id, year, count(*) AS n_days, avg(value) AS annual_mean,
        list(value ORDER BY value)[ceil(98 * count(*) / 100)::INT] AS p98,
        count(*) FILTER (value - 35 > 1e-9) AS high_days
    FROM site_days
    WHERE parameter_code = '88101'
    GROUP BY ALL
)
SELECT
    a.*,
    (a.annual_mean + b.annual_mean + c.annual_mean) / 3 AS mean_3y,
    (a.p98 + b.p98 + c.p98) / 3 AS p98_3y
FROM annual AS a
LEFT JOIN annual AS b ON b.site_id = a.site_id AND b.year = a.year - 1
LEFT JOIN annual AS c ON c.site_id = a.site_id AND c.year = a.year - 2
