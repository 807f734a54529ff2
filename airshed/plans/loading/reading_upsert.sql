SELECT site_id, parameter_code, poc, dateon, measurement AS value, unit_label, received_at
FROM readings
WHERE time_average = 'hourly' AND dateon IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site_id, parameter_code, poc, dateon
    ORDER BY received_at DESC, measurement DESC NULLS LAST, unit_label DESC NULLS LAST
) = 1
