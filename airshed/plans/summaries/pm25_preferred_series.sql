SELECT site_id, obs_date, parameter_code, value, count(*) OVER (PARTITION BY site_id, obs_date) AS n_methods
FROM site_days
JOIN (VALUES ('88101', 1), ('88502', 2), ('88501', 3)) AS methods (parameter_code, preference) USING (parameter_code)
QUALIFY preference = min(preference) OVER (PARTITION BY site_id, obs_date)
