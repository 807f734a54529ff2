WITH sites AS (
    SELECT DISTINCT ON (site_id) site_id, radians(longitude) AS east, radians(latitude) AS north
    FROM daily
    WHERE parameter_code = '88101' AND abs(longitude) <= 180 AND abs(latitude) <= 90
    ORDER BY longitude DESC, latitude DESC
),
nearest AS (
    SELECT
        a.site_id, b.site_id AS neighbor_id,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin((a.north - b.north) / 2), 2) + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2)
        ))) AS km
    FROM sites AS a
    JOIN sites AS b ON a.site_id <> b.site_id
    QUALIFY row_number() OVER (PARTITION BY a.site_id ORDER BY round(km, 6), b.site_id) <= 5
)
SELECT
    own.site_id, parameter_code, obs_date, own.value,
    count(*) AS n_neighbors, median(other.value) AS neighbor_median, own.value / neighbor_median AS ratio
FROM site_days AS own
JOIN site_days AS other USING (parameter_code, obs_date)
JOIN nearest ON nearest.site_id = own.site_id AND neighbor_id = other.site_id
WHERE parameter_code = '88101'
GROUP BY own.site_id, parameter_code, obs_date, own.value
HAVING n_neighbors >= 2 AND neighbor_median > 1e-9 AND ratio NOT BETWEEN 0.2e0 - 1e-9 AND 5 + 1e-9
