SELECT parameter_code, obs_date, cell_x, cell_y, count(*) AS n_sites, avg(site_mean) AS value
FROM (
    SELECT
        parameter_code, obs_date, floor(2 * longitude)::INT AS cell_x, floor(2 * latitude)::INT AS cell_y, site_id,
        avg(ugm3) AS site_mean
    FROM daily
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
    GROUP BY ALL
)
GROUP BY ALL
