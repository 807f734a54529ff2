SELECT
    abbr, obs_date, count(*) AS region_sites, avg(value) AS region_mean,
    count(*) FILTER (member = abbr) AS own_sites, avg(value) FILTER (member = abbr) AS own_mean
FROM site_days
JOIN members ON member_fips = state_fips
WHERE parameter_code = '88101' AND graph_name = 'extended'
GROUP BY ALL
