SELECT
    site_id,
    row_number() OVER (PARTITION BY site_id ORDER BY longitude, latitude)::INT AS position_no,
    longitude,
    latitude,
    position_no = count(*) OVER (PARTITION BY site_id) AS is_chosen
FROM (SELECT DISTINCT site_id, longitude, latitude FROM readings WHERE longitude IS NOT NULL AND latitude IS NOT NULL)
QUALIFY position_no > 1
