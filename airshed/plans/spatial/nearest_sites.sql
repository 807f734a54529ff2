WITH sites AS (
    SELECT DISTINCT ON (parameter_code, site_id) parameter_code, site_id, longitude, latitude
    FROM readings
    WHERE time_average = 'daily' AND abs(longitude) <= 180 AND abs(latitude) <= 90
    ORDER BY longitude DESC, latitude DESC
),
distances AS (
    SELECT
        parameter_code, a.site_id, b.site_id AS neighbor_id,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(a.latitude - b.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(a.longitude - b.longitude) / 2), 2)
        ))) AS distance_km
    FROM sites AS a
    JOIN sites AS b USING (parameter_code)
    WHERE a.site_id <> b.site_id
)
SELECT
    parameter_code, site_id,
    row_number() OVER (PARTITION BY parameter_code, site_id ORDER BY round(distance_km, 6), neighbor_id)::INT
        AS neighbor_rank,
    neighbor_id, distance_km
FROM distances
QUALIFY neighbor_rank <= 3
