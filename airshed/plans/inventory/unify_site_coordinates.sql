SELECT
    site_id, parameter_code, poc, chosen[1] AS longitude, chosen[2] AS latitude,
    date_local, measurement AS value, unit_label
FROM (
    SELECT
        *,
        max([longitude, latitude]) FILTER (longitude IS NOT NULL AND latitude IS NOT NULL)
            OVER (PARTITION BY site_id) AS chosen
    FROM readings
    WHERE time_average = 'daily'
)
