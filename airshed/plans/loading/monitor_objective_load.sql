SELECT site_id, parameter_code, poc, monitor_objective, line_no, n_records FROM objectives
