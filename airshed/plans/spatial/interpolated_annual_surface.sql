WITH sites AS (
    SELECT year, site_id, level, chosen[1] AS longitude, chosen[2] AS latitude
    FROM (
        SELECT
            year, site_id, avg(ugm3) AS level,
            max([longitude, latitude]) FILTER (abs(longitude) <= 180 AND abs(latitude) <= 90) AS chosen
        FROM daily
        WHERE parameter_code = '88101'
        GROUP BY ALL
    )
    WHERE chosen IS NOT NULL
),
meridians AS (
    SELECT
        year,
        unnest(generate_series(ceil(4 * min(longitude))::INT, floor(4 * max(longitude))::INT))::INT AS grid_x,
        generate_series(ceil(4 * min(latitude))::INT, floor(4 * max(latitude))::INT) AS parallels
    FROM sites
    GROUP BY year
),
grid AS (
    SELECT *, grid_x / 4 AS longitude, grid_y / 4 AS latitude
    FROM (SELECT year, grid_x, unnest(parallels)::INT AS grid_y FROM meridians)
),
closest AS (
    SELECT
        year, grid_x, grid_y, level,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(grid.latitude - sites.latitude) / 2), 2)
            + cos(radians(grid.latitude)) * cos(radians(sites.latitude))
            * pow(sin(radians(grid.longitude - sites.longitude) / 2), 2)
        ))) AS km
    FROM grid
    JOIN sites USING (year)
    QUALIFY row_number() OVER (PARTITION BY year, grid_x, grid_y ORDER BY round(km, 9), site_id) <= 8
)
SELECT year, grid_x, grid_y, weighted_avg(level, pow(greatest(km, 1), -2)) AS value, min(km) AS nearest_km
FROM closest
GROUP BY ALL
