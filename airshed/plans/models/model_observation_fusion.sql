SELECT
    parameter_code, obs_date, cell_x, cell_y, model_value, count(residual) AS n_sites,
    greatest(model_value + coalesce(sum(residual / (1 + d2)) / sum(1 / (1 + d2)), 0), 0) AS fused_value
FROM (
    SELECT c.*, r.residual, (c.cell_x - r.cell_x) ** 2 + (c.cell_y - r.cell_y) ** 2 AS d2
    FROM model_cells AS c
    LEFT JOIN (
        SELECT *, observed - model_value AS residual
        FROM observed_cells JOIN model_cells USING (parameter_code, obs_date, cell_x, cell_y)
    ) AS r
        ON c.parameter_code = r.parameter_code AND c.obs_date = r.obs_date
        AND (c.cell_x - r.cell_x) ** 2 + (c.cell_y - r.cell_y) ** 2 <= 16
)
GROUP BY parameter_code, obs_date, cell_x, cell_y, model_value
