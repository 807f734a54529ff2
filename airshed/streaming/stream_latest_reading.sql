SELECT site_id, parameter_code, poc, dateon, ugm3 AS value, received_at
FROM hourly
QUALIFY row_number() OVER (
    PARTITION BY site_id, parameter_code, poc ORDER BY dateon DESC, received_at DESC, ugm3 DESC
) = 1
