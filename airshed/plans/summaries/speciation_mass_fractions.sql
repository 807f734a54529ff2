SELECT
    site_id, year,
    count(DISTINCT obs_date) AS n_days,
    avg(value) FILTER (parameter_code = '88101') AS mean_mass,
    IF(mean_mass > 1e-9, avg(value) FILTER (parameter_code = '88403') / mean_mass, NULL) AS sulfate_share,
    IF(mean_mass > 1e-9, avg(value) FILTER (parameter_code = '88305') / mean_mass, NULL) AS organic_share,
    IF(mean_mass > 1e-9, avg(value) FILTER (parameter_code = '88307') / mean_mass, NULL) AS elemental_share
FROM (
    SELECT * FROM site_days
    WHERE parameter_code IN ('88101', '88403', '88305', '88307')
    QUALIFY count(*) OVER (PARTITION BY site_id, obs_date) = 4
)
GROUP BY site_id, year
