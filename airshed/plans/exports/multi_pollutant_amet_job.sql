SELECT
    longitude, latitude,
    strftime(dateon, '%m/%d/%Y %H:%M') AS dateon,
    strftime(dateoff, '%m/%d/%Y %H:%M') AS dateoff,
    poll, 'ug/m3' AS units, avg(ugm3) AS value, 'NA' AS qa
FROM located
JOIN (
    VALUES
        ('42101', 'CO'), ('42603', 'NOX'), ('43218', '13BUTADIENE'), ('43502', 'FORMALDEHYDE'),
        ('43503', 'ACETALDEHYDE'), ('43505', 'ACROLEIN'), ('45201', 'BENZENE'), ('88101', 'PM25_FRM'),
        ('88403', 'SO4'), ('88502', 'PM25_nonFRM')
) AS study (parameter_code, poll) USING (parameter_code)
WHERE time_average = 'hourly'
GROUP BY ALL
