SELECT
    line_no, site_id, parameter_code, poc, monitor_objective,
    CASE WHEN n_fields < 8 THEN 'too_few_fields' WHEN poc IS NULL THEN 'bad_poc' END AS reason
FROM objective_records
