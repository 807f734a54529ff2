SELECT
    graph_name,
    abbr,
    list(member ORDER BY place) AS abbrs,
    list(member_fips ORDER BY place) AS fips_codes,
    list(member_name ORDER BY place) AS state_names
FROM members
GROUP BY ALL
