SELECT
    time_average,
    state_fips AS state_code,
    parameter_code,
    CASE
        WHEN pollutant_name IS NULL THEN 'unknown_parameter'
        WHEN dateon IS NULL THEN 'invalid_time'
        WHEN basis IS NULL THEN 'unknown_unit'
        WHEN NOT has_ugm3 THEN 'missing_factor'
        WHEN longitude IS NULL OR latitude IS NULL THEN 'no_position'
        WHEN measurement IS NULL THEN 'no_value'
        ELSE 'used'
    END AS outcome,
    count(*) AS n_rows
FROM factored
GROUP BY ALL
