-- Each record line in the source columns.
-- uses: split_lines, missing_spellings
WITH records AS (
    SELECT file_name, line_no, if(ok, 'ok', 'malformed') AS status,
        if(ok, fields, []) AS fields, names, unnest(list_append(names, 'fl_date')) AS column_name
    FROM split_lines WHERE is_record
), cells AS (
    SELECT file_name, line_no, status, column_name,
        fields[list_position(names, column_name)] AS field
    FROM records
), known AS (
    SELECT * REPLACE (CASE
        WHEN field NOT IN (SELECT spelling FROM missing_spellings WHERE kind = 'marker') THEN field
    END AS field)
    FROM cells
)
PIVOT known ON column_name IN (
    'fl_date', 'airline', 'airline_dot', 'airline_code', 'dot_code', 'fl_number', 'origin',
    'origin_city', 'dest', 'dest_city', 'crs_dep_time', 'dep_time', 'dep_delay', 'taxi_out',
    'wheels_off', 'wheels_on', 'taxi_in', 'crs_arr_time', 'arr_time', 'arr_delay', 'cancelled',
    'cancellation_code', 'diverted', 'crs_elapsed_time', 'elapsed_time', 'air_time', 'distance',
    'delay_due_carrier', 'delay_due_weather', 'delay_due_nas', 'delay_due_security',
    'delay_due_late_aircraft'
) USING max(field)
