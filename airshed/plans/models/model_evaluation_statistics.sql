SELECT
    parameter_code, site_id, count(*) AS n_days, count(m) AS n_pairs, avg(o) AS mean_obs, avg(m) AS mean_model,
    avg(m - o) AS mean_bias, avg(abs(m - o)) AS mean_error, sqrt(avg((m - o) * (m - o))) AS rmse,
    CASE WHEN mean_obs > 1e-9 THEN mean_bias / mean_obs END AS normalized_bias,
    CASE WHEN mean_obs > 1e-9 THEN mean_error / mean_obs END AS normalized_error,
    CASE WHEN max(o) - min(o) > 1e-9 AND max(m) - min(m) > 1e-9 THEN corr(o, m) END AS correlation
FROM (
    SELECT parameter_code, site_id, model_value AS m, CASE WHEN model_value IS NOT NULL THEN observed END AS o
    FROM observed_cells LEFT JOIN model_cells USING (parameter_code, obs_date, cell_x, cell_y)
)
GROUP BY parameter_code, site_id
