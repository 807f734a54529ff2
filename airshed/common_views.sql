-- The views that the statements beside the jobs build on.
WITH observations AS NOT MATERIALIZED (
    SELECT 'hourly' AS time_average, * RENAME (sample_measurement AS measurement) FROM hourly_obs
    UNION ALL BY NAME
    SELECT 'daily' AS time_average, '00:00' AS time_local, * RENAME (arithmetic_mean AS measurement) FROM daily_obs
),
-- Every row, with padded codes, null for NaN, and a start that is null where the time is invalid.
readings AS NOT MATERIALIZED (
    SELECT
        * REPLACE (
            IF(isnan(measurement), NULL, measurement) AS measurement,
            IF(isnan(longitude), NULL, longitude) AS longitude,
            IF(isnan(latitude), NULL, latitude) AS latitude
        ),
        repeat('0', 2 - length(state_code)) || state_code AS state_fips,
        repeat('0', 3 - length(county_code)) || county_code AS county_fips,
        state_fips || county_fips || repeat('0', 4 - length(site_num)) || site_num AS site_id,
        CASE
            WHEN regexp_full_match(date_local, '\d{4}-\d\d-\d\d') AND date_local >= '0001'
                AND regexp_full_match(time_local, '([01]\d|2[0-3]):[0-5]\d')
            THEN try_cast(date_local || ' ' || time_local || ':00' AS TIMESTAMP)
        END AS dateon,
        dateon + to_minutes(IF(time_average = 'daily', 1439, 59)) AS dateoff,
        dateon::DATE AS obs_date,
        date_trunc('hour', dateon) AS clock_hour,
        year(dateon)::INT AS year
    FROM observations
),
-- Every row in ppb and ug/m3, and whether its unit and pollutant allow that at all.
factored AS NOT MATERIALIZED (
    SELECT
        *,
        CASE basis WHEN 'volume' THEN 1 WHEN 'carbon' THEN n_carbon ELSE k_factor END::DOUBLE AS per_ppb,
        measurement * multiplier / per_ppb AS ppb,
        IF(basis = 'mass', measurement * multiplier, ppb * k_factor) AS ugm3,
        basis IS NOT NULL AND per_ppb IS NOT NULL AS has_ppb,
        basis IS NOT NULL AND (basis = 'mass' OR per_ppb * k_factor IS NOT NULL) AS has_ugm3
    FROM readings
    LEFT JOIN pollutants USING (parameter_code)
    LEFT JOIN unit_labels USING (unit_label)
),
exportable AS NOT MATERIALIZED (
    SELECT * FROM factored WHERE pollutant_name IS NOT NULL AND dateon IS NOT NULL AND has_ugm3
),
located AS NOT MATERIALIZED (
    SELECT * FROM exportable WHERE longitude IS NOT NULL AND latitude IS NOT NULL
),
hourly AS NOT MATERIALIZED (SELECT * FROM exportable WHERE time_average = 'hourly' AND ugm3 IS NOT NULL),
daily AS NOT MATERIALIZED (SELECT * FROM exportable WHERE time_average = 'daily' AND ugm3 IS NOT NULL),
site_hours AS (SELECT site_id, parameter_code, clock_hour, avg(ugm3) AS value FROM hourly GROUP BY ALL),
site_days AS (
    SELECT state_fips, county_fips, site_id, parameter_code, year, obs_date, avg(ugm3) AS value
    FROM daily
    GROUP BY ALL
),
observed_cells AS (
    SELECT
        site_id, parameter_code, obs_date, avg(ugm3) AS observed,
        floor(2 * max([longitude, latitude])[1])::INT AS cell_x, floor(2 * max([longitude, latitude])[2])::INT AS cell_y
    FROM daily WHERE abs(longitude) <= 180 AND abs(latitude) <= 90 GROUP BY site_id, parameter_code, obs_date
),
model_cells AS (
    SELECT parameter_code, obs_date, cell_x, cell_y, avg(value) AS model_value
    FROM model_output SEMI JOIN pollutants USING (parameter_code) WHERE isfinite(value) AND value >= 0 GROUP BY ALL
),
objective_records AS (
    SELECT
        line_no,
        len(f) AS n_fields,
        repeat('0', 2 - length(f[3])) || f[3] || repeat('0', 3 - length(f[4])) || f[4]
            || repeat('0', 4 - length(f[5])) || f[5] AS site_id,
        f[6] AS parameter_code,
        CASE WHEN regexp_full_match(f[7], '\s*[+-]?\d+\s*') THEN try_cast(f[7] AS INT) END AS poc,
        nullif(f[8], '') AS monitor_objective
    FROM (SELECT line_no, string_split(line_text, '|') AS f FROM monitor_lines WHERE starts_with(line_text, 'ME|'))
),
objectives AS (
    SELECT site_id, parameter_code, poc, monitor_objective, line_no, count(*) OVER monitor AS n_records
    FROM objective_records
    WHERE n_fields >= 8 AND poc IS NOT NULL
    WINDOW monitor AS (PARTITION BY site_id, parameter_code, poc)
    QUALIFY line_no = min(line_no) OVER monitor
),
-- Each state with itself and the known states on its last line.
members AS (
    SELECT graph_name, listed.abbr, member, fips AS member_fips, state_name AS member_name, min(place) AS place
    FROM (
        SELECT graph_name, entries[1] AS abbr, unnest(entries) AS member, generate_subscripts(entries, 1) AS place
        FROM (
            SELECT graph_name, string_split(line_text, ',') AS entries
            FROM adjacency_lines
            QUALIFY line_no = max(line_no) OVER (PARTITION BY graph_name, split_part(line_text, ',', 1))
        )
        UNION ALL
        SELECT unnest(['extended', 'strict']), abbr, abbr, 1 FROM state_codes
    ) AS listed
    JOIN state_codes ON state_codes.abbr = member
    WHERE listed.abbr IN (SELECT abbr FROM state_codes)
    GROUP BY ALL
),
checked_requests AS (
    SELECT
        *,
        CASE
            WHEN (time_average IN ('hourly', 'daily')) IS NOT TRUE THEN 'bad_period'
            WHEN year_list IS NULL THEN 'bad_years'
            WHEN len([
                code FOR code IN list_concat(state_list, county_list)
                IF NOT regexp_full_match(coalesce(code, ''), '[0-9]{1,3}')
            ]) > 0 THEN 'bad_code'
            WHEN (parameter_code IN (SELECT parameter_code FROM pollutants)) IS NOT TRUE THEN 'unknown_parameter'
            WHEN pollutant_label IS NULL THEN 'no_label'
            WHEN (target_unit IN ('ug/m3', 'ppm', 'ppb')) IS NOT TRUE THEN 'bad_unit'
        END AS reason
    FROM export_requests
),
requested AS (
    SELECT *
    FROM checked_requests
    JOIN factored USING (time_average, parameter_code)
    WHERE reason IS NULL
        AND list_contains(year_list, year)
        AND (
            state_list IS NULL
            OR state_code <> '' AND list_contains([ltrim(code, '0') FOR code IN state_list], ltrim(state_code, '0'))
        )
        AND (
            county_list IS NULL
            OR county_code <> '' AND list_contains([ltrim(code, '0') FOR code IN county_list], ltrim(county_code, '0'))
        )
)
