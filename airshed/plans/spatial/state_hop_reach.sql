WITH RECURSIVE walks AS (
    SELECT abbr AS origin, abbr AS reached, 0 AS hops FROM state_codes
    UNION
    SELECT origin, member, hops + 1
    FROM walks
    JOIN members ON abbr = reached AND graph_name = 'strict'
    WHERE hops < (SELECT count(*) FROM state_codes)
),
state_sites AS (
    SELECT abbr AS reached, count(DISTINCT site_id) AS sites
    FROM state_codes
    LEFT JOIN readings ON state_fips = fips AND time_average = 'daily'
    GROUP BY ALL
)
SELECT
    origin AS abbr, hops, count(*) AS n_states, sum(sites)::BIGINT AS n_sites,
    sum(sum(sites)) OVER (PARTITION BY origin ORDER BY hops)::BIGINT AS sites_within
FROM (SELECT origin, reached, min(hops) AS hops FROM walks GROUP BY ALL)
JOIN state_sites USING (reached)
GROUP BY origin, hops
