SELECT
    state_fips AS state_code, parameter_code, year,
    row_number() OVER (
        PARTITION BY state_fips, parameter_code, year ORDER BY round(annual_mean, 9) DESC, site_id
    )::INT AS site_rank,
    site_id, annual_mean, n_days
FROM (
    SELECT state_fips, parameter_code, year, site_id, avg(value) AS annual_mean, count(*) AS n_days
    FROM site_days
    GROUP BY ALL
)
QUALIFY site_rank <= 5
