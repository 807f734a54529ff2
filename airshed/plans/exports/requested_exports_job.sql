SELECT
    request_id, longitude, latitude,
    strftime(dateon, '%m/%d/%Y %H:%M') AS dateon,
    strftime(dateoff, '%m/%d/%Y %H:%M') AS dateoff,
    pollutant_label AS poll,
    target_unit AS units,
    avg(CASE target_unit WHEN 'ug/m3' THEN ugm3 WHEN 'ppb' THEN ppb ELSE ppb / 1000 END) AS value,
    'NA' AS qa
FROM requested
WHERE IF(target_unit = 'ug/m3', has_ugm3, has_ppb) AND longitude IS NOT NULL AND latitude IS NOT NULL
GROUP BY ALL
