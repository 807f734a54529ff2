"""Schema definitions for the input tables."""

_MONITOR_SCHEMA = """
    state_code string, county_code string, site_num string, parameter_code string, poc int,
    latitude double, longitude double, parameter_name string"""
_REPORT_SCHEMA = (
    "unit_label string, method_name string, remark string, received_at timestamp_ntz"
)

HOURLY_OBS_SCHEMA = f"{_MONITOR_SCHEMA}, date_local string, time_local string, sample_measurement double, {_REPORT_SCHEMA}"
DAILY_OBS_SCHEMA = (
    f"{_MONITOR_SCHEMA}, date_local string, arithmetic_mean double, {_REPORT_SCHEMA}"
)
SOURCE_ARCHIVES_SCHEMA = (
    "archive_id bigint, file_path string, fetched_at timestamp_ntz, zip_bytes binary"
)
MONITOR_LINES_SCHEMA = "line_no bigint, line_text string"
POLLUTANTS_SCHEMA = (
    "parameter_code string, pollutant_name string, k_factor double, n_carbon int"
)
UNIT_LABELS_SCHEMA = (
    "unit_label string, short_unit string, basis string, multiplier double"
)
STATE_CODES_SCHEMA = "abbr string, fips string, state_name string"
ADJACENCY_LINES_SCHEMA = "line_no bigint, graph_name string, line_text string"
EXPORT_REQUESTS_SCHEMA = """
    request_id bigint, time_average string, year_list array<int>, state_list array<string>,
    county_list array<string>, parameter_code string, pollutant_label string, target_unit string"""
MODEL_OUTPUT_SCHEMA = "run_id bigint, parameter_code string, obs_date date, cell_x int, cell_y int, value double"

TABLE_SCHEMAS = {
    "hourly_obs": HOURLY_OBS_SCHEMA,
    "daily_obs": DAILY_OBS_SCHEMA,
    "source_archives": SOURCE_ARCHIVES_SCHEMA,
    "monitor_lines": MONITOR_LINES_SCHEMA,
    "pollutants": POLLUTANTS_SCHEMA,
    "unit_labels": UNIT_LABELS_SCHEMA,
    "state_codes": STATE_CODES_SCHEMA,
    "adjacency_lines": ADJACENCY_LINES_SCHEMA,
    "export_requests": EXPORT_REQUESTS_SCHEMA,
    "speciation_obs": DAILY_OBS_SCHEMA,
    "model_output": MODEL_OUTPUT_SCHEMA,
}
