WITH RECURSIVE positions AS (
    SELECT DISTINCT site_id, longitude, latitude FROM readings WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
),
links AS (
    SELECT DISTINCT a.site_id, b.site_id AS linked
    FROM positions AS a
    JOIN positions AS b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
    WHERE 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(a.latitude - b.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(a.longitude - b.longitude) / 2), 2)
    ))) <= 0.25
),
chains AS (
    SELECT DISTINCT site_id, site_id AS reached FROM readings
    UNION
    SELECT chains.site_id, linked FROM chains JOIN links ON links.site_id = reached
)
SELECT site_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM chains GROUP BY ALL
