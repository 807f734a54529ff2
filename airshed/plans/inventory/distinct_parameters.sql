SELECT DISTINCT parameter_name, parameter_code FROM readings
