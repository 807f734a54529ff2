SELECT
    parameter_code, month_start, area_level, state_fips AS state_code, county_fips AS county_code, state_name,
    n_sites, n_site_days, mean_value, max_value
FROM (
    SELECT
        parameter_code, date_trunc('month', obs_date)::DATE AS month_start, state_fips, county_fips,
        CASE WHEN state_fips IS NULL THEN 'all' WHEN county_fips IS NULL THEN 'state' ELSE 'county' END AS area_level,
        count(DISTINCT site_id) AS n_sites, count(*) AS n_site_days, avg(value) AS mean_value, max(value) AS max_value
    FROM site_days
    GROUP BY parameter_code, month_start, ROLLUP (state_fips, county_fips)
)
LEFT JOIN state_codes ON fips = state_fips
